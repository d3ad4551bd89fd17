from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose, words
from threadmill.llm.repeats import remove_repeats
from threadmill.llm.suffix_sort import BASES, remove_repeated_bytes, sort_suffixes
from threadmill.llm.suffix_trees import build_tree, remove_repeated_passages

# Production defaults; many blocks with long prefixes; and groups so small that most anchors are hot keys.
PARTITION_CONFIGS = [
    {},
    {"block_bytes": 300, "group_suffixes": 200},
    {"block_bytes": 5_000, "group_suffixes": 2},
]


def remove_repeats_brute_force(rows, window, on_words):
    """Return a Counter of each row's (doc_id, length, removed spans, remaining symbols)."""
    texts = [(text or "").encode() for _, text in rows]
    symbols = [tuple(text.split()) if on_words else text for text in texts]

    def iter_windows(row_index):
        doc_id = rows[row_index][0]
        doc_symbols = symbols[row_index]
        for start in range(len(doc_symbols) - window + 1):
            yield doc_symbols[start : start + window], start, (
                doc_id is None,
                doc_id or 0,
                0 if on_words else start,
            )

    min_ranks = {}
    for row_index in range(len(rows)):
        for content, _, rank in iter_windows(row_index):
            min_ranks[content] = min(rank, min_ranks.get(content, rank))
    results = Counter()
    for row_index, doc_symbols in enumerate(symbols):
        removed_mask = np.zeros(len(doc_symbols) + 1, bool)
        for content, start, rank in iter_windows(row_index):
            removed_mask[start : start + window] |= min_ranks[content] < rank
        spans = np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2)
        remaining = tuple(
            symbol for symbol, removed in zip(doc_symbols, removed_mask) if not removed
        )
        results[
            rows[row_index][0],
            len(doc_symbols),
            tuple(map(tuple, spans.tolist())),
            remaining,
        ] += 1
    return results


def collect_passage_results(result):
    rows = result.collect()
    return Counter(
        (
            r.doc_id,
            r.n_words,
            tuple(map(tuple, r.removed)),
            tuple(r.text.encode().split()),
        )
        for r in rows
    )


def collect_byte_results(result):
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), tuple(r.kept))
        for r in result.collect()
    )


def make_edge_case_corpus():
    passage = generate_prose(70, 1)
    article = generate_prose(400, 2)
    edited = article.split(" ")
    edited[120] = edited[290] = "changed"
    rows = [
        (10 + i, f"{generate_prose(30, 10 + i)} {passage} {generate_prose(25, 50 + i)}")
        for i in range(25)
    ]
    rows += [
        (5, article),
        (3, article),
        (90, " ".join(edited)),
        (91, article.replace(" ", " \t\n")),
    ]
    rows += [
        (92, "spam " * 300),
        (93, "spam " * 80),
        (94, f"{generate_prose(60, 3)} {generate_prose(60, 3)}"),
        (95, "é" * 400),
    ]
    rows += [
        (96, " ".join(words(49, 4))),
        (97, " ".join(words(50, 4))),
        (98, " ".join(words(51, 4))),
    ]
    rows += [
        (-1, None),
        (0, ""),
        (1, " \n "),
        (None, passage),
        (None, generate_prose(80, 5)),
    ]
    return rows + [
        (99, generate_prose(90, 6)),
        (99, generate_prose(90, 6)),
        (100, f"{passage} x {passage} y {passage}"),
    ]


def make_two_symbol_corpus(seed, separator):
    rng = random.Random(seed)
    return [
        (rng.randrange(60), separator.join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(70)
    ]


@pytest.mark.parametrize("layout", PARTITION_CONFIGS)
def test_passages_match_brute_force(table, layout):
    rows = make_edge_case_corpus()
    docs = table(DOCUMENTS_SCHEMA, *rows).withColumns(
        {"block": F.lit("x"), "removed": F.lit(1)}
    )
    assert collect_passage_results(
        remove_repeated_passages(docs, **layout)
    ) == remove_repeats_brute_force(rows, 50, on_words=True)


@pytest.mark.parametrize("layout", PARTITION_CONFIGS)
def test_bytes_match_brute_force(table, layout):
    rows = make_edge_case_corpus()
    docs = table(DOCUMENTS_SCHEMA, *rows).withColumns(
        {"block": F.lit("x"), "kept": F.lit(1)}
    )
    assert collect_byte_results(
        remove_repeated_bytes(docs, **layout)
    ) == remove_repeats_brute_force(rows, 100, on_words=False)


@pytest.mark.parametrize("group_suffixes", [40, 6_000, 20_000])
def test_dense_random_repeats_match_brute_force(table, group_suffixes):
    word_rows = make_two_symbol_corpus(1, " ")
    byte_rows = make_two_symbol_corpus(2, "")
    result = remove_repeated_passages(
        table(DOCUMENTS_SCHEMA, *word_rows), 12, 400, group_suffixes
    )
    assert collect_passage_results(result) == remove_repeats_brute_force(
        word_rows, 12, on_words=True
    )
    result = remove_repeated_bytes(
        table(DOCUMENTS_SCHEMA, *byte_rows), 13, 400, group_suffixes
    )
    assert collect_byte_results(result) == remove_repeats_brute_force(
        byte_rows, 13, on_words=False
    )


def test_group_size_is_bounded_when_passage_appears_in_every_block(table):
    class BoundedSearch:
        """Search stub that compares single-window segments and fails on groups far above the target size of 40."""

        window, prefix_lengths, on_words, within_documents = 3, [3], True, False

        def repeated_windows(self, texts, lead, prefix, rank):
            if len(texts) > 160:
                raise MemoryError(f"A group of {len(texts)} stretches")
            first_ranks = {}
            return np.array(
                [
                    [first_ranks.setdefault(text, r) < r]
                    for text, r in zip(texts.to_pylist(), rank)
                ]
            )

    docs = table(DOCUMENTS_SCHEMA, *((i // 2, "the same passage") for i in range(400)))
    result = remove_repeats(
        docs, BoundedSearch(), block_bytes=1, group_suffixes=40
    ).collect()
    assert len(result) == 400 and [row.doc_id for row in result if row.kept] == [0, 0]


def test_finds_repeats_at_end_of_long_document(table):
    rows = [
        (1, generate_prose(60, 1)),
        (2, f"{generate_prose(70_000, 2)} {'z' * 250_000} {generate_prose(60, 1)}"),
    ]
    docs = table(DOCUMENTS_SCHEMA, *rows)
    assert collect_passage_results(
        remove_repeated_passages(docs)
    ) == remove_repeats_brute_force(rows, 50, on_words=True)
    assert collect_byte_results(
        remove_repeated_bytes(docs)
    ) == remove_repeats_brute_force(rows, 100, on_words=False)


def test_preserves_whitespace_around_removed_passage(table):
    docs = table(DOCUMENTS_SCHEMA, (1, "a b c"), (2, "Title\n\na  b\tc\nend"))
    assert (
        remove_repeated_passages(docs, window=3).filter("doc_id = 2").first().text
        == "Title\n\n\nend"
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeated_passages(table(DOCUMENTS_SCHEMA)).collect() == []
    assert remove_repeated_bytes(table(DOCUMENTS_SCHEMA)).collect() == []


def test_suffix_tree_internal_nodes_match_branching_repeats():
    text = "banana"
    tree = build_tree(
        np.array([ord(letter) for letter in text]), np.arange(6), np.full(6, 6)
    )
    nodes = {
        text[tree.leaves[first] :][:depth]: sorted(tree.leaves[first : first + size])
        for depth, first, size in zip(tree.depth, tree.first, tree.size)
    }
    assert nodes == {
        "": [0, 1, 2, 3, 4, 5],
        "a": [1, 3, 5],
        "ana": [1, 3],
        "na": [2, 4],
    }


def test_suffix_sort_retries_with_next_base_on_hash_collision():
    text = bytes(random.Random(3).choices(b"ab", k=200))
    starts = np.arange(len(text))
    suffixes = (
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        np.zeros(len(text)),
    )
    # With base 1 a hash is the sum of the bytes, so all anagrams collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(*suffixes, bases=[1])
    assert sort_suffixes(*suffixes, bases=[1, BASES[0]]).order.tolist() == sorted(
        starts, key=lambda i: text[i:]
    )
