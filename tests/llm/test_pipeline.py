from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose, words
from tests.llm.test_packing import (
    check_sequence_lengths,
    unpack_token_ids,
    get_tokenizer_path,
)

BENCHMARK_ITEM = " ".join(words(25, -1))
CLEAN_DOCS = {number: generate_prose(80 + number, number) for number in range(240)}
# The password is a dummy test value.
DIRTY_DOCS = {
    **{
        300 + number: " ".join(f"{word}$$$" for word in words(90, number))
        for number in range(40)
    },
    400: CLEAN_DOCS[7],
    401: CLEAN_DOCS[230].replace("\n", "  ").encode().lower().decode(),
    402: f"{generate_prose(100, -2)} {BENCHMARK_ITEM} {generate_prose(100, -3)}",
    403: f"{generate_prose(200, -4)} password=hunter2hunter2 {generate_prose(200, -5)}",
}
CONFLICTING_COLUMNS = (
    "score",
    "features",
    "row",
    "rank",
    "digest",
    "copy",
    "overlaps",
    "findings",
    "length",
    "offset",
    "a.b",
)


@pytest.fixture
def corpus_dir(table, tmp_path):
    docs = table(DOCUMENTS_SCHEMA, *(CLEAN_DOCS | DIRTY_DOCS).items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    tables = {
        "documents": docs,
        "benchmark": table("item_id bigint, text string", (1, BENCHMARK_ITEM)),
        "labels": table(
            "doc_id bigint, quality int",
            *((doc_id, 1) for doc_id in range(0, 240, 2)),
            (5, None),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_packed_output_reflects_every_stage(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).sort("piece").collect()
    ids_by_doc = defaultdict(list)
    for row in pieces:
        ids_by_doc[row.doc_id] += unpack_token_ids(row.ids)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        403: DIRTY_DOCS[403].replace("hunter2hunter2", "[SECRET]")
    }
    assert max(check_sequence_lengths(pieces)) == 1024


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_tables(
    spark, table, corpus_dir, name, stage
):
    duplicate_doc = (900, generate_prose(90, -6))
    long_doc = (901, generate_prose(60_000, -7))
    docs = table(
        DOCUMENTS_SCHEMA,
        *CLEAN_DOCS.items(),
        duplicate_doc,
        duplicate_doc,
        long_doc,
        (None, generate_prose(90, -8)),
        (902, None),
        (903, ""),
    )
    docs = docs.withColumns(
        {
            "n_chars": F.lit(None).cast("long"),
            **{column: F.lit("mine") for column in CONFLICTING_COLUMNS},
        }
    )
    result = stage(spark, docs, corpus_dir)
    rows = result.collect()
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids.count(900) == (1 if name == "simhash_near_dedup" else 2) and {
        None,
        *CLEAN_DOCS,
    } <= set(doc_ids)
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes and {
            row[column] for row in rows for column in CONFLICTING_COLUMNS
        } == {"mine"}
    if name == "secret_scan":
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []
