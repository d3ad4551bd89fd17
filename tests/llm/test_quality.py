from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose, words
from threadmill.llm.quality import estimate_prior, fit_quality_model, score_quality

# Generators of synthetic low-quality text.
TEXT_CORRUPTIONS = (
    lambda tokens: " ".join(f"{word.upper()}!!!" for word in tokens),
    lambda tokens: " ~@~ ".join(tokens),
    lambda tokens: " ".join(word for word in tokens[:10] for _ in range(12)),
)


@pytest.fixture
def corpus(table):
    """Return documents and trusted ids. Every fourth document is low quality; a third of the rest are trusted."""
    good = [(i, generate_prose(60 + i % 90, i)) for i in range(1_200) if i % 4]
    bad = [
        (i, TEXT_CORRUPTIONS[i % 3](words(60 + i % 90, i))) for i in range(0, 1_200, 4)
    ]
    return table(DOCUMENTS_SCHEMA, *good, *bad), table(
        "doc_id bigint", *((doc_id,) for doc_id, _ in good[::3])
    )


@pytest.mark.parametrize("max_training_rows", [20_000, 200])
def test_rejects_low_quality_documents_without_negative_labels(
    corpus, max_training_rows
):
    scored = score_quality(*corpus, max_training_rows=max_training_rows).collect()
    assert len(scored) == 1_200
    assert sum(row.predicted == (row.doc_id % 4 != 0) for row in scored) >= 1_188


def test_prior_matches_fraction_of_good_documents(corpus, table):
    model = fit_quality_model(*corpus)
    assert model.prior == pytest.approx(0.75, abs=0.02)
    unseen = table(
        "text string", (generate_prose(80, -1),), (TEXT_CORRUPTIONS[1](words(80, -2)),)
    )
    good_score, bad_score = (
        row[0] for row in unseen.select(model.score("text")).collect()
    )
    assert good_score > 0.9 and bad_score < 0.1


def test_prior_is_estimated_from_score_bins_above_bad_documents():
    trusted_counts = np.array([0, 0, 2_000, 8_000])
    bad_counts = np.array([9_000, 1_000, 0, 0])
    assert estimate_prior(
        trusted_counts, 6 * trusted_counts + 4 * bad_counts
    ) == pytest.approx(0.6)


def test_scores_all_edge_case_rows(corpus, table):
    docs, trusted = corpus
    text_with_corrupt_tail = (
        f"{generate_prose(2_000, 1)} {TEXT_CORRUPTIONS[0](words(200_000, 2))}"
    )
    edge_cases = table(
        DOCUMENTS_SCHEMA,
        (-1, None),
        (-2, ""),
        (None, generate_prose(50, 1)),
        (-3, text_with_corrupt_tail),
        (-4, "x"),
        (-4, "x"),
    )
    docs = docs.union(edge_cases).withColumns(
        {"features": F.lit("mine"), "score": F.lit(7)}
    )
    scored = score_quality(
        docs, trusted.union(trusted).union(table("doc_id bigint", (None,)))
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 1_206 and all(0 <= score <= 1 for score in scores.values())
    assert scores[-1] == scores[-2] and scores[-3] < 0.3 < scores[None]


def test_accepts_all_documents_in_clean_corpus(corpus):
    docs, trusted = corpus
    assert (
        score_quality(docs.filter("doc_id % 4 != 0"), trusted)
        .filter("predicted = 0")
        .count()
        == 0
    )


def test_accepts_all_with_too_few_trusted_documents(corpus):
    docs, trusted = corpus
    assert score_quality(docs, trusted.limit(5)).select(
        "score"
    ).distinct().collect() == [(0.5,)]


def test_accepts_all_without_trusted_documents(table):
    empty_trusted = table("doc_id bigint")
    assert [
        tuple(row)
        for row in score_quality(
            table(DOCUMENTS_SCHEMA, (1, "a b")), empty_trusted
        ).collect()
    ] == [(1, 0.5, 1)]
    assert score_quality(table(DOCUMENTS_SCHEMA), empty_trusted).collect() == []
