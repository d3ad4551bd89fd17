"""Topic modelling jobs: embeddings, saved topic assignment, model fitting and curation tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.text import has_min_words, row_digest
from threadmill.operators import embeddings, terms, topic_tables
from threadmill.operators.density_topics import (
    MIN_TOPIC_SIZE,
    assign_dense_topics,
    dense_topics,
    density_model,
)
from threadmill.operators.encoding import SentenceModel
from threadmill.operators.kmeans_topics import TOPIC_COUNT, KMeansTopicModel
from threadmill.operators.labelling import LABEL_RESULT_COLUMNS
from threadmill.operators.neighbours import NEIGHBOURS, nearest_neighbours
from threadmill.operators.standing_topics import (
    TOPIC_LABEL_COLUMNS,
    assign_topics,
    refine_topics,
    with_topic_labels,
)
from threadmill.operators.summaries import CATEGORY, OCCUPATION
from threadmill.operators.topic_tables import NOISE_TOPIC
from threadmill.plans.workspace import LABELS, TOPICS, Workspace
from threadmill.session import run_concurrently
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.scratch import (
    materialize,
    materialize_step,
    scratch_cleanup,
    shuffle_cleanup,
)
from threadmill.sources.store import TableStore

KMEANS_FOLDER = "kmeans_topics"
DENSITY_FOLDER = "density_topics"
# A model may have any number of topics, and terms unique to one topic make the best topic names.
DEFAULT_MIN_TOPICS_PER_TERM = 1

TOPIC_LABELLED_COLUMNS = (
    "comment_id",
    "post_id",
    "subreddit",
    "score",
    "topic_id",
    *TOPIC_LABEL_COLUMNS,
    CATEGORY,
    OCCUPATION,
    "impact_severity",
    "sentiment_compound",
)


def write_topic_labelled_comments(
    labelled: DataFrame, vectors: DataFrame, work: Workspace, store: TableStore
) -> DataFrame:
    """Write ``topics``: labelled comments assigned to a saved topic by embedding, with their topic labels."""
    assignments = labelled.filter(embeddings.is_topic_candidate()).join(
        assign_topics(vectors, work.anchors), "comment_id"
    )
    return store.write(TOPICS, with_topic_labels(assignments, work.topic_labels))


def embed(
    comments: DataFrame,
    cache: DataFrame,
    encoded_table: KeyedTable,
    model: SentenceModel,
) -> DataFrame:
    """Return ``comment_id``, ``embedding`` and ``source``, encoding cache misses with ``model``.

    New embeddings are upserted into ``encoded_table`` and count as cache hits until the text or model changes.
    """
    digest = row_digest("comment_body", F.lit(model.version)).alias("digest")
    texts = comments.select("comment_id", "comment_body", digest).join(
        cache, "comment_id", "left"
    )
    if encoded_table.exists():
        joined = texts.join(
            encoded_table.read().withColumnRenamed("embedding", "saved"),
            ["comment_id", "digest"],
            "left",
        )
        texts = joined.withColumn("embedding", F.coalesce("embedding", "saved")).drop(
            "saved"
        )
    cache_miss_columns = {
        name: F.when(F.col("embedding").isNull(), F.col(name))
        for name in ("comment_body", "digest")
    }
    texts = materialize(texts.withColumns(cache_miss_columns), "texts-to-embed")
    encoded = encoded_table.upsert(
        model.encode(texts.filter("embedding IS NULL"), keep=["comment_id", "digest"])
    )
    cached = texts.filter("embedding IS NOT NULL").selectExpr(
        "comment_id", "embedding", "'cache' AS source"
    )
    return cached.union(encoded.selectExpr("comment_id", "embedding", "'model'"))


def get_kmeans_assignments(
    work: Workspace, labelled: DataFrame | None = None
) -> DataFrame:
    """Read the k-means ``comment_topics`` table from the output folder, fitting the model if it is missing.

    Pass all clean, labelled comments as ``labelled`` to avoid cleaning and labelling them again for the fit.
    """
    store = work.store.folder(KMEANS_FOLDER)
    if not store.has("comment_topics"):
        _fit_kmeans(work, TOPIC_COUNT, DEFAULT_MIN_TOPICS_PER_TERM, labelled)
    return store.read("comment_topics")


def write_topic_info(
    assignments: DataFrame, stop_words: DataFrame, store: TableStore, min_topics: int
) -> DataFrame:
    """Write ``topic_info``, building topic names from terms that occur in at least ``min_topics`` topics."""
    top_terms = terms.top_terms(terms.term_counts(assignments, stop_words, min_topics))
    return store.write(
        "topic_info",
        topic_tables.topic_overview(assignments, top_terms).orderBy("size_rank"),
    )


def write_topic_tables(
    assigned_comments: DataFrame,
    stop_words: DataFrame,
    store: TableStore,
    min_topics: int,
) -> DataFrame:
    """Write new topic assignments to ``comment_topics``, plus the tables used to review and label the topics.

    These are ``topic_info``, ``topic_summary``, ``representative_comments`` and ``topic_anchors``.
    To promote the new topics to saved topics, replace the ``topic_anchors`` input table with this one.
    """
    assignments = store.write("comment_topics", assigned_comments)
    inliers = assignments.filter(F.col("topic_id") != NOISE_TOPIC)

    def write_anchors_and_representatives() -> None:
        centroids = store.write("topic_anchors", topic_tables.topic_centres(inliers))
        store.write(
            "representative_comments",
            topic_tables.representatives(inliers, centres=centroids),
        )

    run_concurrently(
        store.spark,
        [
            lambda: write_topic_info(assignments, stop_words, store, min_topics),
            lambda: store.write(
                "topic_summary", topic_tables.topic_profiles(assignments)
            ),
            write_anchors_and_representatives,
        ],
    )
    return assignments


def embedding_cache_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the embedding cache with the comments and write those that need encoding to ``to_encode``."""
    work = Workspace(spark, data_dir, output_dir)
    gaps = materialize(
        embeddings.cache_gaps(work.topic_candidates(), work.vector_cache()),
        "cache-gaps",
    )
    work.store.write("to_encode", gaps.filter("status != 'unneeded'").drop("status"))
    return gaps.select("comment_id", "status")


def encode_sentence_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return an embedding for every comment of at least eight words, encoding only cache misses.

    Loads the model from ``model_dir`` if given, otherwise from the ``sentence_model`` table; fails without either.
    New vectors are saved to ``encoded_vectors`` for reuse by later runs and the topic jobs.
    """
    work = Workspace(spark, data_dir, output_dir)
    return embed(
        work.topic_candidates(),
        work.cached_vectors,
        work.encoded_vectors,
        work.sentence_model(model_dir),
    )


def text_term_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute TF-IDF vectors from the comment text, for topic modelling when no encoder is available."""
    work = Workspace(spark, data_dir, output_dir)
    return terms.term_vectors(work.topic_candidates(), work.stop_words)


def reduce_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the embeddings onto the five principal components used for topic clustering."""
    vectors = _load_candidate_embeddings(Workspace(spark, data_dir, output_dir))
    coordinate_exprs = [
        f"coordinates[{index}] AS c{index + 1}"
        for index in range(embeddings.COMPONENTS)
    ]
    return (
        embeddings.PcaProjection.fit(vectors)
        .transform(vectors)
        .selectExpr("comment_id", *coordinate_exprs)
    )


def approx_comment_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Find each comment's approximate nearest neighbours in embedding space."""
    return nearest_neighbours(
        _load_candidate_embeddings(Workspace(spark, data_dir, output_dir)), neighbours
    )


def fit_kmeans_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = TOPIC_COUNT,
    min_topics_per_term: int = DEFAULT_MIN_TOPICS_PER_TERM,
) -> DataFrame:
    """Cluster all comments with k-means and write the topic tables and model to ``kmeans_topics/``.

    Runs until convergence. Topic names use terms that occur in at least ``min_topics_per_term`` topics.
    """
    assignments = _fit_kmeans(
        Workspace(spark, data_dir, output_dir), topics, min_topics_per_term
    )
    return topic_tables.with_topic_size(assignments.select("comment_id", "topic_id"))


@scratch_cleanup()
def assign_fitted_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every cached vector, including new ones, to a topic using the k-means model in ``output_dir``.

    Without ``output_dir``, a model is fitted to the clean comments first.
    """
    work = Workspace(spark, data_dir, output_dir)
    store = work.store.folder(KMEANS_FOLDER)
    if not output_dir:
        KMeansTopicModel.fit(_load_candidate_embeddings(work)).save(store, "model")
    return KMeansTopicModel.load(store, "model").assign(work.vectors).drop("embedding")


def fit_density_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_size: int = MIN_TOPIC_SIZE,
    min_topics_per_term: int = DEFAULT_MIN_TOPICS_PER_TERM,
) -> DataFrame:
    """Cluster comments by density, mark unclustered ones as noise (-1) and write to ``density_topics/``.

    Topic names use terms that occur in at least ``min_topics_per_term`` topics.
    """
    work = Workspace(spark, data_dir, output_dir)
    store = work.store.folder(DENSITY_FOLDER)
    with scratch_cleanup():
        assignments = _write_density_fit(
            _prepare_clustering_input(work, [store]),
            work,
            min_size,
            min_topics_per_term,
        )
    return topic_tables.with_topic_size(assignments.select("comment_id", "topic_id"))


def assign_density_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every cached vector, including new ones, to a topic or noise (-1) using the saved density model.

    An existing model in ``output_dir`` is not modified; if there is none, one is fitted first.
    """
    work = Workspace(spark, data_dir, output_dir)
    model = _load_or_fit(work, DENSITY_FOLDER, fit_density_topics, "model")
    with shuffle_cleanup(spark):
        return materialize_step(
            partial(assign_dense_topics, work.vectors, model), "assigned"
        )


@scratch_cleanup()
def compare_topic_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the saved k-means and density models on noise, topic sizes and cohesion, fitting any that are missing.

    The fits share one input table and run sequentially to limit disk usage from intermediate files.
    """
    work = Workspace(spark, data_dir, output_dir)
    stores = {
        "kmeans": work.store.folder(KMEANS_FOLDER),
        "density": work.store.folder(DENSITY_FOLDER),
    }
    fit_functions = {"density": _write_density_fit, "kmeans": _write_kmeans_fit}
    if missing := [
        method for method in fit_functions if not stores[method].has("comment_topics")
    ]:
        comments = _prepare_clustering_input(
            work, [stores[method] for method in missing]
        )
        for method in missing:
            fit_functions[method](comments, work)
    kmeans_metrics, density_metrics = (
        topic_tables.fit_quality(store.read("comment_topics")).select(
            F.lit(method).alias("method"), "*"
        )
        for method, store in stores.items()
    )
    return kmeans_metrics.union(density_metrics)


def assign_saved_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every comment of at least eight words to the nearest saved topic, without refitting."""
    work = Workspace(spark, data_dir, output_dir)
    return _join_saved_topics(work.topic_candidates(text=False), work).select(
        "comment_id", "topic_id", "similarity"
    )


def refine_topic_centres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the saved topics to the current comments, preserving topic IDs, and write ``topic_centres``."""
    work = Workspace(spark, data_dir, output_dir)
    assignments, centroids = refine_topics(
        _load_candidate_embeddings(work), work.anchors
    )
    work.store.write("topic_centres", centroids.to_table(spark))
    return topic_tables.with_topic_size(materialize(assignments, "refined-topics"))


@scratch_cleanup()
def attach_topic_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``topics``: all comment features plus topic labels, used by the models and the dashboard."""
    work = Workspace(spark, data_dir, output_dir)
    return work.store.write(TOPICS, work.assign_members()).select(
        *TOPIC_LABELLED_COLUMNS
    )


def topic_term_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count unigrams and bigrams per saved topic, excluding stop words and rare terms."""
    work = Workspace(spark, data_dir, output_dir)
    assignments = work.stored(TOPICS) or _join_saved_topics(
        work.topic_candidates(), work
    )
    return terms.term_counts(assignments, work.stop_words)


def topic_top_terms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most distinctive terms for each saved topic."""
    return terms.top_terms(topic_term_counts(spark, data_dir, output_dir))


@scratch_cleanup()
def topic_info(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``topic_info``: each saved topic's size, top terms and a name built from those terms."""
    work = Workspace(spark, data_dir, output_dir)
    assignments = work.topic_members(["comment_id", "comment_body"])
    return write_topic_info(
        assignments, work.stop_words, work.store, terms.MIN_TOPICS_PER_TERM
    )


@scratch_cleanup()
def topic_representatives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``representative_comments``: the five comments closest to each saved topic's centroid."""
    work = Workspace(spark, data_dir, output_dir)
    assignments = work.topic_members(["comment_id", "comment_body", "embedding"])
    return work.store.write(
        "representative_comments", topic_tables.representatives(assignments)
    )


def topic_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mark the comments least similar to their saved topic's centroid as noise (-1)."""
    return topic_tables.mark_outliers(
        Workspace(spark, data_dir, output_dir).topic_members(
            ["comment_id", "embedding"]
        )
    )


@scratch_cleanup()
def topic_profile_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``topic_summary``: each saved topic's size, scores, severity and most frequent labels."""
    work = Workspace(spark, data_dir, output_dir)
    assignments = work.topic_members(
        ["score", "impact_severity", *topic_tables.PROFILE_MODES.values()]
    )
    return work.store.write("topic_summary", topic_tables.topic_profiles(assignments))


def _join_saved_topics(candidates: DataFrame, work: Workspace) -> DataFrame:
    """Join candidates to their saved topics, assigning topics first to avoid shuffling embeddings."""
    return candidates.join(assign_topics(work.vectors, work.anchors), "comment_id")


def _load_candidate_embeddings(work: Workspace) -> DataFrame:
    """Materialize ``comment_id`` and ``embedding`` for the comments eligible for topic modelling."""
    ids = work.topic_candidates(text=False).select("comment_id")
    return materialize(ids.join(work.vectors, "comment_id"), "embedded")


def _load_or_fit(
    work: Workspace, folder: str, fit_job: Callable[..., DataFrame], table: str
) -> DataFrame:
    """Read ``table`` from ``folder``, running ``fit_job`` first if the table does not exist."""
    if not work.store.folder(folder).has(table):
        fit_job(work.spark, work.inputs.folder, work.store.root)
    return work.store.folder(folder).read(table)


@scratch_cleanup()
def _fit_kmeans(
    work: Workspace,
    topics: int,
    min_topics_per_term: int,
    labelled: DataFrame | None = None,
) -> DataFrame:
    comments = _prepare_clustering_input(
        work, [work.store.folder(KMEANS_FOLDER)], labelled
    )
    return _write_kmeans_fit(comments, work, topics, min_topics_per_term)


def _write_kmeans_fit(
    comments: DataFrame,
    work: Workspace,
    topics: int = TOPIC_COUNT,
    min_topics_per_term: int = DEFAULT_MIN_TOPICS_PER_TERM,
) -> DataFrame:
    store = work.store.folder(KMEANS_FOLDER)
    model = KMeansTopicModel.fit(comments, topics)
    model.save(store, "model")
    store.report(
        "fit", topics=len(model.centres), iterations_to_converge=model.iterations
    )
    return write_topic_tables(
        model.assign(comments), work.stop_words, store, min_topics_per_term
    )


def _write_density_fit(
    comments: DataFrame,
    work: Workspace,
    min_size: int = MIN_TOPIC_SIZE,
    min_topics_per_term: int = DEFAULT_MIN_TOPICS_PER_TERM,
) -> DataFrame:
    """Fit and write density topics, clustering only IDs so the neighbour graph is freed before joining the text."""
    store = work.store.folder(DENSITY_FOLDER)
    ids = comments.select("comment_id").distinct()
    with scratch_cleanup(), shuffle_cleanup(work.spark):
        clusters = materialize_step(
            lambda: dense_topics(
                ids, nearest_neighbours(comments, as_lists=True), min_size
            ),
            "dense-topics",
        )
        assignments = write_topic_tables(
            comments.join(clusters, "comment_id"),
            work.stop_words,
            store,
            min_topics_per_term,
        )
        store.write("model", density_model(assignments))
    return assignments


def _prepare_clustering_input(
    work: Workspace,
    stores: Sequence[TableStore],
    labelled_comments: DataFrame | None = None,
) -> DataFrame:
    """Return labelled comments that meet the minimum length and have an embedding; report used and total counts.

    Ineligible rows are materialized with large columns nulled out, so they can be counted without recomputing cleaning.
    """
    precomputed = labelled_comments or work.stored(LABELS)
    meets_min_words = has_min_words(F.col("comment_body"), embeddings.MIN_TOPIC_WORDS)
    is_eligible = (
        embeddings.is_topic_candidate() if precomputed else meets_min_words
    ) & F.col("embedding").isNotNull()
    joined = (
        (precomputed or work.clean())
        .join(work.vectors, "comment_id", "left")
        .withColumn("_used", is_eligible)
    )
    large_columns = [
        name
        for name in ("comment_body", "post_title", "embedding")
        if name in joined.columns
    ]
    masked = joined.withColumns(
        {name: F.when(F.col("_used"), F.col(name)) for name in large_columns}
    )
    columns = [
        "comment_id",
        "post_id",
        "subreddit",
        "comment_body",
        "score",
        *LABEL_RESULT_COLUMNS,
        "embedding",
    ]
    labelled = (masked if precomputed else work.with_labels(masked)).select(
        *columns, "_used"
    )
    with shuffle_cleanup(work.spark):
        all_comments = materialize(labelled, "topic-input")
        eligible = all_comments.filter("_used").drop("_used")
        row_counts = {
            "rows_available": all_comments.select("comment_id").distinct().count(),
            "rows_used": eligible.count(),
        }
    for store in stores:
        store.report("input", **row_counts)
    return eligible
