from __future__ import annotations

from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose, words
from threadmill.llm.minhash import MinHash, as_hex, fingerprint_documents


def jaccard(left, right):
    a, b = (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in (left, right)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(table, pairs, scheme):
    df = table("a string, b string", *((" ".join(a), " ".join(b)) for a, b in pairs))
    return [
        row[0]
        for row in df.select(
            scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
        ).collect()
    ]


# With 12 words, nearly every bin is empty and filled by densification; with 3,000, none is.
@pytest.mark.parametrize("length", [12, 150, 3_000])
@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=512, bits=1)])
def test_similarity_is_unbiased_jaccard_estimate(table, length, scheme):
    shared = 3 * length // 4
    pairs = [
        (
            words(length, seed),
            words(shared, seed) + words(length - shared, 1_000 + seed),
        )
        for seed in range(40)
    ]
    errors = [
        estimate - jaccard(*pair)
        for pair, estimate in zip(pairs, estimate_similarities(table, pairs, scheme))
    ]
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.17


def test_unrelated_texts_have_low_similarity_even_when_short(table):
    pairs = [
        (
            [f"a{seed}", *words(seed % 30, seed)],
            [f"b{seed}", *words(seed % 30, 500 + seed)],
        )
        for seed in range(90)
    ]
    assert max(estimate_similarities(table, pairs, MinHash())) < 0.08


def test_handles_edge_case_rows(table):
    long_text = generate_prose(100_000, 1)
    texts = [
        None,
        "",
        " \n",
        "a b c",
        "a\tb  c ",
        "a b",
        long_text,
        long_text,
        f"{long_text} {generate_prose(50_000, 2)}",
    ]
    docs = table(DOCUMENTS_SCHEMA, *((None, text) for text in texts)).withColumn(
        "fingerprint", F.lit("stale")
    )
    fingerprints = [
        row[0]
        for row in fingerprint_documents(docs).select(as_hex("fingerprint")).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        6,
        8,
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {256}
    assert fingerprint_documents(table(DOCUMENTS_SCHEMA)).collect() == []


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError):
        MinHash(bins=100)
