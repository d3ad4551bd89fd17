from __future__ import annotations

from unittest import mock

from tests.forum import write_inputs
from threadmill.plans import views


def test_public_dashboard_prunes_unused_columns(spark, store):
    with mock.patch.object(views, "Pages", wraps=views.Pages) as pages_spy:
        panels_df = views.run_public_dashboard(spark, write_inputs(store), store.root)
    assert "comment_created_datetime" not in pages_spy.call_args.args[0].columns
    assert panels_df.filter("panel = 'explorer'").count() == 12
