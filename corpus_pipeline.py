"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. Every stage
except the last preserves its input columns, regardless of their names. An empty corpus produces an empty result;
see the operators' docstrings for how null ids, null texts and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm import queries
from threadmill.llm.decontamination import drop_contaminated
from threadmill.llm.packing import pack_pieces
from threadmill.llm.quality import MIN_QUALITY_SCORE, fit_quality_model
from threadmill.llm.secret_samples import generate_bootstrap_samples
from threadmill.llm.secret_scan import fit_secret_model, redact_secrets
from threadmill.llm.simhash import drop_near_duplicates
from threadmill.sources.scratch import materialize, shuffle_cleanup


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text is scored as empty; without labels, keep all rows."""
    model = fit_quality_model(docs, queries.read_trusted(spark, sf_dir))
    return docs.filter(model.score("text") >= MIN_QUALITY_SCORE)


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash group. Duplicate rows collapse to one, as do all null or blank texts."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.read_benchmark(spark, sf_dir))


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. All rows are kept; null text is unchanged."""
    redacted = redact_secrets(docs, fit_secret_model(generate_bootstrap_samples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per tokenized piece with its sequence position. Null or empty text yields only an EOS token."""
    pieces = queries.build_training_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    packed = pack_pieces(pieces, queries.SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("secret_scan", redact_documents),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    with shuffle_cleanup(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
