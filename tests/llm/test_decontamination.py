from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose, words
from threadmill.llm.decontamination import (
    SeedConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def find_overlaps_brute_force(text, items):
    """Slide each benchmark item over the text and merge the 13-word windows with at most 2 substitutions."""
    matches = list(re.finditer(r"[^\W_]+", text.lower()))
    doc_words = [match[0] for match in matches]
    overlaps = []
    for item_id, item in items:
        item_words = re.findall(r"[^\W_]+", item.lower())
        covered = set()
        for start in range(len(doc_words) - 12):
            for item_start in range(len(item_words) - 12):
                if (
                    sum(
                        a != b
                        for a, b in zip(
                            doc_words[start : start + 13], item_words[item_start:]
                        )
                    )
                    <= 2
                ):
                    covered.update(range(start, start + 13))
        span_starts, span_ends = (
            sorted(i for i in covered if i + step not in covered) for step in (-1, 1)
        )
        overlaps += [
            (matches[a].start(), matches[b].end(), b - a + 1, item_id)
            for a, b in zip(span_starts, span_ends)
        ]
    return sorted(overlaps)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_overlaps_match_brute_force_for_any_shard_count(table, shard_bytes):
    rng = random.Random(1)
    items = [
        (item_id, " ".join(rng.choices(["é", "b"], k=rng.randint(13, 25))))
        for item_id in range(8)
    ]
    texts = [
        ", ".join(rng.choices(["É", "é", "b", "B"], k=rng.randrange(60)))
        for _ in range(40)
    ]
    result = find_contamination(
        table(DOCUMENTS_SCHEMA, *enumerate(texts)),
        table(BENCHMARK_SCHEMA, *items),
        shard_bytes=shard_bytes,
    )
    expected = {
        doc_id: find_overlaps_brute_force(text, items)
        for doc_id, text in enumerate(texts)
    }
    assert {
        row.doc_id: list(map(tuple, row.overlaps)) for row in result.collect()
    } == expected
    assert any(expected.values()) and not all(expected.values())


def test_tolerates_two_substitutions_at_any_position_but_not_three(table):
    item = words(13, 1)
    edit_positions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    edited = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in edit_positions
    ]
    docs = table(
        DOCUMENTS_SCHEMA,
        *(
            (doc_id, f"{generate_prose(20, 2)} {text} {generate_prose(20, 3)}")
            for doc_id, text in enumerate(edited)
        ),
    )
    result = find_contamination(
        docs, table(BENCHMARK_SCHEMA, (1, " ".join(item)))
    ).collect()
    assert {row.doc_id: row.contaminated for row in result} == {
        n: len(positions) == 2 for n, positions in enumerate(edit_positions)
    }


def test_handles_edge_case_rows_and_short_items(table):
    long_item = " ".join(words(30, 1))
    short_words = words(9, 2)
    tiny_item = " ".join(words(4, 3))
    benchmark = table(
        BENCHMARK_SCHEMA,
        (1, long_item),
        (1, long_item),
        (None, " ".join(short_words)),
        (3, tiny_item),
        (4, None),
        (5, ""),
    )
    docs = table(
        DOCUMENTS_SCHEMA,
        (1, None),
        (2, ""),
        (3, f"{generate_prose(200_000, 4)} “{long_item.upper().replace(' ', '—')}”"),
        (4, f"Before {' '.join(short_words)} after"),
        (5, " ".join([*short_words[:8], "other"])),
        (None, tiny_item),
        (None, tiny_item),
        (6, " ".join(long_item.split()[:10])),
        (7, " ".join(long_item.split()[10:20])),
    ).withColumns({"overlaps": F.lit("mine"), "row": F.lit(1)})
    contaminated = (
        find_contamination(docs.coalesce(1), benchmark).filter("contaminated").collect()
    )
    assert {
        row.doc_id: [(overlap.words, overlap.item_id) for overlap in row.overlaps]
        for row in contaminated
    } == {
        3: [(30, 1)],
        4: [(9, None)],
    }
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert [(row.doc_id, row.overlaps) for row in clean_docs.collect()] == [
        (n, "mine") for n in (1, 2, 5, None, None, 6, 7)
    ]


def test_multiple_shards_materialize_matches_without_copying_corpus(
    spark, table, large_data_paths
):
    items = [(item_id, " ".join(words(20, item_id))) for item_id in range(3)]
    rows = [
        *items,
        *items,
        (None, items[0][1]),
        (None, None),
        (1, generate_prose(30, 9)),
        (1, generate_prose(30, 9)),
    ]
    docs = table(DOCUMENTS_SCHEMA, *rows).withColumn(
        "digest", F.create_map(F.lit("kind"), F.lit("mine"))
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    clean_rows = drop_contaminated(
        docs, table(BENCHMARK_SCHEMA, *items), shard_bytes=100
    ).collect()
    assert Counter((row.doc_id, row.text) for row in clean_rows) == Counter(rows[-3:])
    assert all(row.digest == {"kind": "mine"} for row in clean_rows)
    written_schemas = [
        str(pq.read_schema(path))
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    ]
    assert written_schemas and not any(
        "text: string" in schema for schema in written_schemas
    )


def test_handles_empty_tables(table):
    assert (
        find_contamination(
            table(DOCUMENTS_SCHEMA), table(BENCHMARK_SCHEMA, (1, generate_prose(20, 1)))
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            table(DOCUMENTS_SCHEMA, (1, generate_prose(20, 1))), table(BENCHMARK_SCHEMA)
        )
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedConfig(masks=("111111",))
