"""Tests for topic jobs that cannot be expressed in SQL, using brute-force NumPy reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparing import run_sql
from threadmill.functions.vectors import DIMENSIONS_CONFIG_KEY
from threadmill.operators.embeddings import filter_valid_embeddings
from threadmill.operators.standing_topics import assign_topics, load_anchors
from threadmill.plans import topics, topics_sql

EMBEDDINGS_SCHEMA = "comment_id string, embedding array<float>"


@pytest.fixture(scope="module")
def points(medium_dir) -> pd.DataFrame:
    """Return the L2-normalized embeddings of all topic members, indexed by comment ID."""
    members = run_sql(
        f"SELECT comment_id, vector FROM ({topics_sql.TOPIC_MEMBERS_SQL}) ORDER BY 1",
        medium_dir,
    ).to_pandas()
    return pd.DataFrame(
        l2_normalize(np.stack(members["vector"])), index=members["comment_id"]
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(float)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def collect_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("comment_id").sort_index()


def reference_pca(points: pd.DataFrame) -> np.ndarray:
    centred = (points - points.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False).Vh[:5]
    return (
        centred
        @ np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in components]
        ).T
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    labels = None
    for _ in range(max_iterations):
        previous_labels, labels = labels, squared_distances(points, centres).argmin(
            axis=1
        )
        centres = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else centre
                for k, centre in enumerate(centres)
            ]
        )
        if np.array_equal(labels, previous_labels):
            break
    return labels, centres


def check_neighbour_recall(result: pd.DataFrame, points: pd.DataFrame) -> float:
    """Return recall@15 and assert the row invariants shared by exact and approximate search."""
    cosines = points.to_numpy() @ points.to_numpy().T
    np.fill_diagonal(cosines, -2)
    result = result.sort_values(
        ["comment_id", "similarity", "neighbour_id"], ascending=[True, False, True]
    )
    query_idx = points.index.get_indexer(result["comment_id"])
    neighbour_idx = points.index.get_indexer(result["neighbour_id"])
    np.testing.assert_allclose(
        result["similarity"], cosines[query_idx, neighbour_idx], atol=1e-9
    )
    assert (
        result.groupby("comment_id").cumcount() + 1 == result["neighbour_rank"]
    ).all()
    assert (
        result["neighbour_rank"].max() <= 15
        and not result.duplicated(["comment_id", "neighbour_id"]).any()
    )
    top_k_threshold = np.sort(cosines, axis=1)[:, -15]
    return (
        cosines[query_idx, neighbour_idx] >= top_k_threshold[query_idx] - 1e-6
    ).sum() / (15 * len(points))


def test_reduced_embeddings_match_reference_pca(spark, medium_dir, points):
    result = collect_by_id(topics.reduce_embeddings(spark, medium_dir))
    assert result.index.equals(points.index)
    np.testing.assert_allclose(result, reference_pca(points), atol=1e-9)


def test_refined_topics_match_reference_kmeans(spark, medium_dir, points, store):
    anchors = (
        pq.read_table(medium_dir / "topic_anchors.parquet")
        .sort_by("topic_id")
        .to_pandas()
    )
    labels, centres = reference_kmeans(
        points.to_numpy(), l2_normalize(np.stack(anchors["anchor"])), 20
    )
    result = collect_by_id(topics.refine_topic_centres(spark, medium_dir, store.root))
    assert result["topic_id"].tolist() == anchors["topic_id"][labels].tolist()
    assert result["topic_size"].tolist() == np.bincount(labels)[labels].tolist()
    np.testing.assert_allclose(
        [row.anchor for row in sorted(store.read("topic_centres").collect())], centres
    )


def test_kmeans_topics_are_compact_sorted_by_size_and_reusable(
    spark, medium_dir, points, store
):
    result = collect_by_id(topics.fit_kmeans_topics(spark, medium_dir, store.root))
    assert result.index.equals(points.index)
    topic_stats = (
        result.reset_index().groupby("topic_id")["comment_id"].agg(["size", "min"])
    )
    assert topic_stats.sort_values(
        ["size", "min"], ascending=[False, True]
    ).index.tolist() == list(range(45))

    coordinates = reference_pca(points)
    rng = np.random.default_rng(0)
    means = (
        pd.DataFrame(coordinates)
        .groupby(result["topic_id"].to_numpy())
        .mean()
        .to_numpy()
    )
    assert (
        squared_distances(coordinates, means).argmin(axis=1) == result["topic_id"]
    ).mean() >= 0.95
    reference_fits = [
        reference_kmeans(coordinates, rng.choice(coordinates, 45, replace=False), 300)
        for _ in range(5)
    ]
    best_inertia = min(
        ((coordinates - centres[labels]) ** 2).sum()
        for labels, centres in reference_fits
    )
    assert ((coordinates - means[result["topic_id"]]) ** 2).sum() <= 1.3 * best_inertia

    reassigned = collect_by_id(
        topics.assign_fitted_topics(spark, medium_dir, store.root)
    )
    assert len(reassigned) > len(result) and reassigned["topic_id"][
        result.index
    ].equals(result["topic_id"])
    assert collect_by_id(topics.assign_fitted_topics(spark, medium_dir)).equals(
        reassigned
    )
    output_store = store.folder(topics.KMEANS_FOLDER)
    expected_counts = {
        "topic_info": 45,
        "topic_summary": 45,
        "topic_anchors": 45,
        "representative_comments": 225,
    }
    assert {
        name: output_store.read(name).count() for name in expected_counts
    } == expected_counts
    assert len(load_anchors(output_store.read("topic_anchors")).topic_ids) == 45


def test_kmeans_with_few_topics_yields_distinct_names_and_reports_convergence(
    spark, small_dir, store
):
    topics.fit_kmeans_topics(spark, small_dir, store.root, topics=5)
    output_store = store.folder(topics.KMEANS_FOLDER)
    top_terms = [
        term
        for row in output_store.read("topic_info").collect()
        for term in row.terms[:4]
    ]
    assert len(top_terms) == 20 and len(set(top_terms)) >= 15
    assert output_store.read_json("reports/fit")["iterations_to_converge"] > 0


def test_assign_topics_handles_large_anchor_set(table):
    vectors = np.random.default_rng(4).normal(size=(20_001, 32)).tolist()
    anchors = load_anchors(
        table("topic_id bigint, anchor array<float>", *enumerate(vectors))
    )
    assert (
        assign_topics(table(EMBEDDINGS_SCHEMA, ("last", vectors[-1])), anchors)
        .first()
        .topic_id
        == 20_000
    )


def test_density_topics_agree_with_anchor_topics(spark, medium_dir, points, store):
    result = collect_by_id(topics.fit_density_topics(spark, medium_dir, store.root))
    assert result.index.equals(points.index)
    anchor_topic_ids = (
        run_sql(topics_sql.ASSIGNED_TOPICS_SQL, medium_dir)
        .to_pandas()
        .set_index("comment_id")["topic_id"]
    )
    clustered = result[result["topic_id"] >= 0]
    assert clustered["topic_size"].min() >= 40 and len(clustered) > len(result) / 2
    assert pd.crosstab(clustered["topic_id"], anchor_topic_ids[clustered.index]).max(
        axis=1
    ).sum() >= 0.9 * len(clustered)
    output_store = store.folder(topics.DENSITY_FOLDER)
    assert {
        row.topic_id for row in output_store.read("representative_comments").collect()
    } == set(clustered["topic_id"])

    saved_at = output_store.finished_at("model")
    assigned = collect_by_id(
        topics.assign_density_topics(spark, medium_dir, store.root)
    )
    assert len(assigned) > len(result) and assigned["topic_id"][result.index].equals(
        result["topic_id"]
    )

    metrics = {
        row.method: row
        for row in topics.compare_topic_models(spark, medium_dir, store.root).collect()
    }
    centres = l2_normalize(
        points.loc[clustered.index]
        .groupby(clustered["topic_id"])
        .transform("mean")
        .to_numpy()
    )
    mean_similarity = (
        (centres * points.loc[clustered.index].to_numpy()).sum(axis=1).mean()
    )
    noise_count = len(result) - len(clustered)
    sizes = clustered["topic_size"]
    assert metrics["density"][1:] == pytest.approx(
        (
            len(result),
            noise_count,
            noise_count / len(result),
            clustered["topic_id"].nunique(),
            sizes.min(),
            sizes.max(),
            mean_similarity,
        )
    )
    assert (
        metrics["kmeans"][1:5] == (len(result), 0, 0.0, 45)
        and output_store.finished_at("model") == saved_at
    )


def test_missing_embedding_cache_is_treated_as_empty(spark, small_dir, tmp_path, store):
    (tmp_path / "raw_comments.parquet").write_bytes(
        (small_dir / "raw_comments.parquet").read_bytes()
    )
    cache_misses = collect_by_id(
        topics.embedding_cache_gaps(spark, tmp_path, store.root)
    )
    assert set(cache_misses["status"]) == {"missing"} and collect_by_id(
        store.read("to_encode")
    ).index.equals(cache_misses.index)


def test_anchor_ties_resolve_to_lowest_id_with_custom_dimensions(spark, table):
    anchors = table(
        "topic_id bigint, anchor array<float>",
        (9, [2.0, 0]),
        (4, [5.0, 0]),
        (7, [0, 1.0]),
        (1, [0, 0]),
    )
    embeddings = table(
        EMBEDDINGS_SCHEMA,
        ("along", [3.0, 0.0]),
        ("between", [1.0, 1.0]),
        ("up", [-1.0, 0.0]),
        ("short", [1.0]),
    )
    spark.conf.set(DIMENSIONS_CONFIG_KEY, "2")
    try:
        result = collect_by_id(
            assign_topics(filter_valid_embeddings(embeddings), load_anchors(anchors))
        )
    finally:
        spark.conf.unset(DIMENSIONS_CONFIG_KEY)
    assert result["topic_id"].to_dict() == {"along": 4, "between": 4, "up": 7}
