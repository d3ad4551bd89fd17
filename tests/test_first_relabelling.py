from __future__ import annotations

from unittest import mock

from tests.forum import write_inputs
from threadmill.plans import labelling


def test_newly_labelled_comments_are_not_reprocessed(spark, store):
    with mock.patch.object(
        labelling, "renew_labels", wraps=labelling.renew_labels
    ) as renew_spy:
        labelling.relabel_changed_comments(spark, write_inputs(store), store.root)
    assert [call.args[1].count() for call in renew_spy.call_args_list] == [12, 2]
    occupations = {
        row.comment_id: row.occupation_bucket
        for row in renew_spy.call_args.args[0].read().collect()
    }
    assert len(occupations) == 13 and {
        comment_id for comment_id in occupations if occupations[comment_id] == "health"
    } == {"c11", "c12"}
