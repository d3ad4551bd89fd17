from __future__ import annotations

from unittest import mock

from tests.forum import write_inputs
from threadmill.plans import views
from threadmill.sources.csv_tables import read_csv


def test_pages_do_not_copy_private_dataset_or_rank_export_rows(
    spark, store, monkeypatch
):
    monkeypatch.delattr(views.views, "all_comments")
    with mock.patch.object(views, "Pages", wraps=views.Pages) as pages_spy:
        views.write_dashboard_pages(spark, write_inputs(store))
    (dataset_dir,) = {
        path.rsplit("/", 1)[0] for path in pages_spy.call_args.args[0].inputFiles()
    }
    assert dataset_dir.endswith("/dashboard")
    assert (
        read_csv(
            spark, dataset_dir.removesuffix("dashboard") + "pages/view_exports"
        ).count()
        == 12
    )
