from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

from threadmill.operators import views
from threadmill.plans.views import Pages


@pytest.mark.parametrize("ids", ["abc", "aab", [None, "a", "b"]])
def test_export_row_numbering_excludes_text_when_ids_are_unique_and_non_null(
    table, store, ids
):
    df = table(
        "comment_id string, score double, comment_body string",
        *zip(ids, [1.0, 3.0, 2.0], "xyz"),
    )
    missing_columns = {*views.EXPLORER_COLUMNS, *views.SORT_COLUMNS} - set(df.columns)
    dataset = df.withColumns(
        {name: F.lit("any" if name in views.FACETS else 1) for name in missing_columns}
    )
    with mock.patch.object(
        views, "all_comments", wraps=views.all_comments
    ) as all_comments_spy:
        exported_df = Pages(
            dataset, [views.View(1), views.View(2, sort_ascending=True)]
        ).export(store)
    assert (
        "".join(row.comment_body for row in sorted(exported_df.collect())) == "yzxxzy"
    )
    assert ("comment_body" in all_comments_spy.call_args.args[2]) == (ids != "abc")
