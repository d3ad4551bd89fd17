from __future__ import annotations

import os
import random
import struct
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose
from threadmill.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    improve_by_swaps,
    pack_pieces,
)
from threadmill.llm.tokenizing import tokenize_into_pieces


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def unpack_token_ids(ids):
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))


def check_sequence_lengths(rows):
    """Assert that each sequence is contiguous from offset 0 and return the sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer_output(table, name):
    rng = random.Random(1)
    fragments = [
        *"   \n\t\r\x0b\x1c\xa0\x85\u2003\u3000",
        "a",
        "é",
        "'s",
        "1",
        ".",
        "語",
        "<|endoftext|>",
        "<",
    ]
    fragments += ["it", "'", "ll", "!", "|>"]
    texts = [
        None,
        "",
        generate_prose(30_000, 1),
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    pieces = (
        tokenize_into_pieces(
            table(DOCUMENTS_SCHEMA, *enumerate(texts)),
            get_tokenizer_path(name),
            16,
            end_id=2,
        )
        .sort("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    ids_by_doc = defaultdict(list)
    for row in pieces:
        assert (
            row.start == len(ids_by_doc[row.doc_id]) and row.length == len(row.ids) // 4
        )
        assert row.length == 16 or (row.piece == 0 and row.length > 0)
        ids_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    assert ids_by_doc == dict(
        enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            for text in texts
        )
    )


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial = best_fit_decreasing(lengths, 10)
    assert initial == [[4, 4], [3, 3, 3], [3]]
    assert [sorted(contents) for contents in improve_by_swaps(initial, 10)] == [
        [3, 3, 4],
        [3, 3, 4],
    ]


def test_swaps_two_pieces_for_one():
    assert sorted(map(sorted, improve_by_swaps([[2, 2, 15], [5, 13]], 20))) == [
        [2, 2, 13],
        [5, 15],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_local_search_preserves_pieces_and_never_worsens_packing(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(15 * seed, 120) for _ in range(600)]
    initial = best_fit_decreasing(lengths, 250)
    improved = improve_by_swaps(initial, 250)
    assert Counter(length for contents in improved for length in contents) == Counter(
        lengths
    )
    assert max(map(sum, improved)) <= 250 and len(improved) <= len(initial)
    assert sum(sum(contents) ** 2 for contents in improved) >= sum(
        sum(contents) ** 2 for contents in initial
    )


def test_sharded_packing_is_close_to_unsharded_and_beats_best_fit(table):
    rng = random.Random(2)
    lengths = [rng.randint(20, 45) for _ in range(3_000)] + [100] * 50
    packed = pack_pieces(
        table("length bigint", *zip(lengths)), 100, shard_pieces=700
    ).collect()
    sequence_lengths = check_sequence_lengths(packed)
    assert Counter(row.length for row in packed) == Counter(lengths)
    best_fit = best_fit_decreasing(lengths, 100)
    assert max(sequence_lengths) == 100 and len(sequence_lengths) <= min(
        1.01 * len(improve_by_swaps(best_fit, 100)), 0.97 * len(best_fit)
    )


def test_invalid_lengths_get_null_sequence_id(table):
    pieces = table(
        "length bigint, number string",
        (None, "a"),
        (11, "b"),
        (-1, "c"),
        (0, "d"),
        (5, "e"),
        (5, "e"),
    )
    packed = pack_pieces(pieces.withColumn("offset", F.lit("stale")), 10)
    assert packed.columns == ["length", "number", "sequence_id", "offset"]
    assert sorted(
        row.number for row in packed.filter("sequence_id IS NULL").collect()
    ) == ["a", "b", "c"]
    assert check_sequence_lengths(
        packed.filter("sequence_id IS NOT NULL").collect()
    ) == [10]


def test_sequences_decode_to_original_texts(table):
    rows = [(i, generate_prose(3 + i % 9, i)) for i in range(40)] + [
        (None, "no id"),
        (7, "x"),
        (7, "x"),
    ]
    pieces = tokenize_into_pieces(
        table(DOCUMENTS_SCHEMA, *rows), get_tokenizer_path(), 64, end_id=50256
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    decoded_counts = Counter()
    for sequence in assemble_sequences(pack_pieces(pieces, 64)).collect():
        ids = unpack_token_ids(sequence.ids)
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        ):
            decoded_counts[doc_id, tokenizer.decode(ids[start:end])] += 1
    assert decoded_counts == Counter(rows)


def test_empty_table_produces_no_pieces(table):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                table(DOCUMENTS_SCHEMA), get_tokenizer_path(), 8, end_id=2
            ),
            8,
        ).collect()
        == []
    )
