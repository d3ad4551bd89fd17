"""Jobs must handle empty inputs (comments, rules, words, topics, views); only a directory with no files is an error."""

from __future__ import annotations

import pytest

from tests import datasets
from tests.running import run_jobs_in_background
from threadmill.plans import dashboard, labelling, topics, views


@pytest.fixture(scope="module")
def without_comments(request, spark, small_dir, tmp_path_factory):
    input_dir = datasets.copy_with_empty_tables(
        small_dir, tmp_path_factory.mktemp("empty"), datasets.DATA_TABLES
    )
    yield from run_jobs_in_background(request, lambda job: job(spark, input_dir))


@pytest.fixture(scope="module")
def without_settings(request, spark, small_dir, tmp_path_factory):
    input_dir = datasets.copy_with_empty_tables(
        small_dir, tmp_path_factory.mktemp("unset"), datasets.CONFIG_TABLES
    )
    yield from run_jobs_in_background(request, lambda job: job(spark, input_dir))


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        (
            labelling.weak_label_comments,
            "primary_disruption_category",
            {"general_discussion"},
        ),
        (labelling.keyword_label_comments, "occupation_bucket", {"unknown"}),
        (labelling.keyword_label_comments, "sentiment_label", {"neutral"}),
        (labelling.rule_hit_coverage, "rule_id", set()),
        (topics.refine_topic_centres, "topic_id", set()),
        (topics.fit_kmeans_topics, "topic_id", set(range(45))),
        (dashboard.build_dashboard_dataset, "comment_id", set()),
        (views.view_overview_kpis, "view_id", set()),
        (views.view_filtered_export, "view_id", set()),
    ],
)
def test_job_handles_empty_config_tables(job, column, values, without_settings):
    assert set(without_settings[job].result()[column].to_pylist()) == values
