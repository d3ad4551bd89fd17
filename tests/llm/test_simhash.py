from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose
from threadmill.llm.components import connected_components
from threadmill.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    """Map each key to the smallest key in its connected component, linking fingerprints within Hamming distance 4."""
    roots = {}
    for start in sorted(fingerprints):
        stack = [start]
        while stack:
            if (key := stack.pop()) not in roots:
                roots[key] = start
                stack += [
                    other
                    for other in fingerprints
                    if ((fingerprints[key] ^ fingerprints[other]) % 2**64).bit_count()
                    <= 4
                ]
    return roots


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_fingerprints_match_reference_simhash(table):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a b c",
        "A b\x0bc\r\nd",
        "a b c d e",
        "É\xa0é",
        "x " * 70_000,
        generate_prose(300, 1),
    ]
    rows = table("text string", *zip(texts)).select(fingerprint("text")).collect()
    assert [row[0] for row in rows] == [
        to_signed_int64(reference_simhash(text)) for text in texts
    ]


@pytest.mark.parametrize("cell_rows", [2_048, 40])
def test_near_duplicate_components_match_brute_force(table, cell_rows):
    rng = random.Random(1)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(150)]
    values += [flip_random_bits(value, 4 + i % 2) for i, value in enumerate(values)]
    values += [flip_random_bits(values[0], 3) for _ in range(120)]
    for _ in range(30):
        values.append(flip_random_bits(values[-1], 4))
    fingerprints = {to_signed_int64(value): value for value in values}
    edges = find_near_duplicate_edges(
        table("fingerprint bigint", *zip(fingerprints), (None,)), cell_rows=cell_rows
    )
    roots = dict(connected_components(edges).collect())
    assert {key: roots.get(key, key) for key in fingerprints} == reference_components(
        fingerprints
    )


def test_components_of_chain_and_star_graphs_with_salted_joins(table, large_data_paths):
    chain = [(n, n + 1) for n in range(9)]
    star = [(500, n) for n in range(100, 160)]
    roots = connected_components(
        table("a bigint, b bigint", *chain, *star, *star, (7, 7), (900, None))
    )
    assert sorted(map(tuple, roots.collect())) == [(n, 0) for n in range(1, 10)] + [
        (n, 100) for n in [*range(101, 160), 500]
    ]


def test_grouping_and_deduplication_handle_edge_cases(table):
    article = generate_prose(3_000, 1)
    rows = [
        (9, article),
        (4, article.encode().upper().decode()),
        (None, f"{article} more"),
    ]
    rows += [(20, None), (21, ""), (22, " ")]
    rows += [
        (30, generate_prose(40, 2)),
        (30, generate_prose(40, 2)),
        (30, generate_prose(40, 3)),
        (None, generate_prose(40, 4)),
        (None, generate_prose(40, 4)),
    ]
    docs = table(DOCUMENTS_SCHEMA, *rows).withColumns(
        {name: F.lit(name) for name in ("rank", "root", "fingerprint", "row")}
    )
    groups = sorted(
        (
            (row.doc_id or -1, row.component_id)
            for row in find_near_duplicate_groups(docs).collect()
        ),
        key=str,
    )
    assert groups == sorted(
        [
            (9, 4),
            (4, 4),
            (-1, 4),
            (20, 20),
            (21, 20),
            (22, 20),
            *[(30, 30)] * 3,
            *[(-1, None)] * 2,
        ],
        key=str,
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row.doc_id or -1, row.rank) for row in deduped_df.collect()) == [
        (n, "rank") for n in (-1, 4, 20, 30, 30)
    ]


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicate_groups(table(DOCUMENTS_SCHEMA)).collect() == []
    assert drop_near_duplicates(table(DOCUMENTS_SCHEMA)).collect() == []
