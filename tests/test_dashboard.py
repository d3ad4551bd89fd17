from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests.comparing import assert_same_table
from threadmill.operators.dashboard import (
    PRIVATE_COLUMNS,
    REMOVED_TEXT,
    validate_no_private_columns,
)
from threadmill.operators.views import EXPLORER_COLUMNS, View
from threadmill.plans import dashboard
from threadmill.plans.dashboard import (
    DATA_MODES,
    PUBLIC_FEATURES,
    PUBLIC_SAMPLE,
    load_dashboard,
    write_dashboard,
)
from threadmill.plans.views import Pages
from threadmill.sources.store import TableStore


@pytest.fixture(scope="module")
def output(spark, medium_dir, tmp_path_factory) -> TableStore:
    """Return a store containing the private dashboard dataset."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("dashboard")))
    dashboard.build_dashboard_dataset(spark, medium_dir, store.root)
    return store


def read_csv_records(directory: str) -> list[dict]:
    records = []
    for part in sorted(Path(directory).glob("*.csv")):
        with part.open(newline="") as file:
            records += csv.DictReader(file)
    return records


def test_job_writes_both_datasets_and_ranked_summaries(output):
    report = output.read_json("reports/dashboard")
    assert (
        report["rows"]
        == output.read("dashboard").count()
        < output.read("dashboard_with_hidden_topics").count()
    )
    for name in dashboard.SUMMARIES:
        ranks = [row.volume_rank for row in output.read(f"summaries/{name}").collect()]
        assert ranks == list(range(1, len(ranks) + 1)) and ranks


def test_public_sample_is_representative_and_loads_into_pages(
    spark, medium_dir, output
):
    sample = (
        dashboard.export_public_sample(spark, medium_dir, output.root)
        .toPandas()
        .set_index("comment_id")
    )
    full_dataset = (
        output.read("dashboard").toArrow().to_pandas().set_index("comment_id")
    )
    assert len(sample) == 1000 and sample.index.is_unique
    assert sample["comment_excerpt"].equals(
        full_dataset["comment_body"][sample.index].str[:120]
    )
    for column in ("subreddit", "primary_disruption_category"):
        proportions = [
            df[column].value_counts(normalize=True) for df in (sample, full_dataset)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.07

    records = read_csv_records(output.path(PUBLIC_SAMPLE))
    assert len(records) == 1000 and records[0].keys().isdisjoint(PRIVATE_COLUMNS)
    pages = Pages(
        load_dashboard(output, {"sample": PUBLIC_SAMPLE}),
        [View(1, sort_by="comment_length_words")],
    )
    display_texts = pages.search().toPandas().set_index("comment_id")["display_text"]
    assert len(display_texts) == 200 and display_texts.equals(
        sample["comment_excerpt"][display_texts.index]
    )
    assert pages.topic_figures().count() == 1


def test_public_features_and_private_dataset_produce_same_topic_table(
    spark, medium_dir, output
):
    dashboard.export_public_features(spark, medium_dir, output.root)
    assert (
        read_csv_records(output.path(PUBLIC_FEATURES))[0]
        .keys()
        .isdisjoint(PRIVATE_COLUMNS)
    )
    views = [View(1), View(2, severity_min=4, high_engagement_only=True)]
    private_pages = Pages(load_dashboard(output), views)
    public_pages = Pages(load_dashboard(output, {"public": PUBLIC_FEATURES}), views)
    assert private_pages.dataset.first().data_mode == "Full local dataset"
    assert_same_table(
        public_pages.topic_table().toArrow(), private_pages.topic_table().toArrow()
    )


def test_single_view_filters_are_pushed_down(output, capsys):
    Pages(load_dashboard(output), [View(1, severity_min=4)]).impact_rankings().explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(impact_severity,4)" in plan and "comment_body" not in plan
    )


def test_exports_contain_all_matches_in_order_across_files(spark, output):
    views = [
        View(1),
        View(
            2,
            search_term=r"\n|\"",
            sort_by="comment_hours_after_post",
            sort_ascending=True,
        ),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exported_df = Pages(output.read("dashboard"), views).export(output).toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for view in views:
        records = read_csv_records(output.path(f"view_exports/view_id={view.view_id}"))
        expected = exported_df[exported_df["view_id"] == view.view_id].sort_values(
            "list_position"
        )["comment_body"]
        assert len(records) > 200 and tuple(records[0]) == EXPLORER_COLUMNS
        assert [record["comment_body"] for record in records] == expected.tolist()


def test_load_reads_malformed_values_as_null_and_fills_missing_columns(store):
    sample_path = Path(store.path(PUBLIC_SAMPLE))
    sample_path.parent.mkdir(parents=True)
    sample_path.write_text(
        "comment_id,score,comment_created_datetime,comment_excerpt\na,lots,never,First\nb,7,,Second\n"
    )
    first, second = load_dashboard(store).collect()
    assert (first.score, first.comment_created_datetime) == (None, None)
    assert (first.high_engagement, second.high_engagement) == (0, 1)
    assert (first.display_text, first.comment_body, first.use_in_dashboard) == (
        "First",
        REMOVED_TEXT,
        "yes",
    )
    assert first.data_mode == "Public sample dataset"


def test_missing_dataset_error_lists_all_searched_paths(store):
    with pytest.raises(FileNotFoundError, match=".*".join(DATA_MODES.values())):
        load_dashboard(store)


def test_write_defaults_missing_sentiment_and_omits_other_missing_columns(table, store):
    schema = "comment_id string, author string, score double, use_in_dashboard string"
    df = table(schema, ("shown", "x", 1.0, None), ("hidden", "y", 9.0, "Yes"))
    assert [row.asDict() for row in write_dashboard(df, store).collect()] == [
        {
            "comment_id": "shown",
            "score": 1.0,
            "high_engagement": 0,
            "use_in_dashboard": None,
            "sentiment_label": "unknown",
            "sentiment_compound": 0.0,
        }
    ]


def test_validation_rejects_private_columns(table):
    with pytest.raises(ValueError, match="Author"):
        validate_no_private_columns(table("comment_id string, Author string"))
