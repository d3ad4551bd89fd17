from __future__ import annotations

from tests.forum import write_inputs
from threadmill.plans import topics
from threadmill.plans.workspace import Workspace


def test_comparison_labels_input_once_when_fitting_both_models(
    spark, store, monkeypatch
):
    labelling_calls = []
    original_with_labels = Workspace.with_labels

    def spy_with_labels(workspace, comments):
        labelling_calls.append(comments)
        return original_with_labels(workspace, comments)

    monkeypatch.setattr(Workspace, "with_labels", spy_with_labels)
    comparison_df = topics.compare_topic_models(spark, write_inputs(store), store.root)
    assert dict(comparison_df.select("method", "comments").collect()) == {
        "kmeans": 12,
        "density": 12,
    }
    assert len(labelling_calls) == 1
    for folder in map(store.folder, (topics.KMEANS_FOLDER, topics.DENSITY_FOLDER)):
        assert folder.has("topic_info") and folder.read_json("reports/input") == {
            "rows_available": 12,
            "rows_used": 12,
        }
