"""Validate the queries on the sample corpus against SQL, brute-force references and held-out labels."""

from __future__ import annotations

import hashlib
import html
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_table, run_sql
from tests.llm.test_packing import check_sequence_lengths, get_tokenizer_path
from tests.llm.test_repeats import remove_repeats_brute_force
from tests.llm.test_secret_scan import find_pattern_matches
from tests.llm.test_simhash import reference_simhash, reference_components
from threadmill.llm import queries, queries_sql


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(data_dir / f"{table_name}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(medium_dir):
    return read_column_by_id(medium_dir, "documents", "text")


def collect_by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_substring_dedup_matches_sql(spark, medium_dir):
    result = queries.substring_dedup(spark, medium_dir).toArrow()
    assert_same_table(
        result, run_sql(queries_sql.WORDS_AFTER_SUBSTRING_DEDUP, medium_dir)
    )
    assert sum(result["n_removed"].to_pylist()) > 0


def test_suffix_array_dedup_matches_brute_force(spark, small_dir):
    rows = list(read_column_by_id(small_dir, "documents", "text").items())
    assert collect_by_id(queries.suffix_array_dedup(spark, small_dir)) == {
        doc_id: (
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(bytes(remaining_bytes)).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in remove_repeats_brute_force(
            rows, 100, on_words=False
        )
    }


def test_simhash_groups_match_brute_force(spark, medium_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_components(fingerprints)
    assert collect_by_id(queries.simhash_near_dedup(spark, medium_dir)) == {
        doc_id: (f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    }


def test_flags_exactly_the_documents_quoting_benchmark_items(spark, medium_dir, texts):
    def normalize(text, max_words=None):
        return " ".join(re.findall(r"[^\W_]+", text.lower())[:max_words])

    prefixes = [
        normalize(item, 13)
        for item in read_column_by_id(medium_dir, "benchmark", "text").values()
    ]
    expected_ids = {
        doc_id
        for doc_id, text in zip(texts, map(normalize, texts.values()))
        if any(prefix in text for prefix in prefixes)
    }
    result = queries.benchmark_decontamination(spark, medium_dir)
    assert (
        expected_ids
        and {row.doc_id for row in result.filter("contaminated").collect()}
        == expected_ids
    )


def test_secret_digests_match_brute_force_and_prose_is_not_flagged(
    spark, medium_dir, texts
):
    for doc_id, (*counts, digest, spans) in collect_by_id(
        queries.secret_scan(spark, medium_dir)
    ).items():
        matches = find_pattern_matches(texts[doc_id])
        assert counts == [
            sum(kind == match_kind for match_kind, *_ in matches)
            for kind in ("assign", "access", "hex")
        ]
        assert (
            digest
            == hashlib.sha256(
                ",".join(":".join(map(str, span)) for span in matches).encode()
            ).hexdigest()
        )
        assert bool(spans) == bool(matches)


def test_packed_pieces_match_document_tokens_with_high_utilization(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = read_column_by_id(small_dir, "documents", "text")
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    pieces = queries.best_fit_packing(spark, small_dir).collect()
    for row in pieces:
        token_ids = ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *token_ids))
    sequence_lengths = check_sequence_lengths(pieces)
    assert (
        sum(sequence_lengths)
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len(sequence_lengths)
        and max(sequence_lengths) == 1024
    )


def test_quality_classifier_is_accurate_on_held_out_fold(spark, medium_dir):
    labels = read_column_by_id(medium_dir, "labels", "quality")
    scored = queries.quality_classifier(spark, medium_dir).collect()
    held_out = {
        row.doc_id for row in scored if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert {row.doc_id for row in scored if row.held_out} == held_out
    assert held_out.isdisjoint(
        row.doc_id for row in queries.read_trusted(spark, medium_dir).collect()
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_extracted_text_matches_article_element(spark, medium_dir):
    def parse_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_column_by_id(medium_dir, "pages", "html")
    result = queries.html_extraction(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in result} == {
        page_id: parse_article(page) for page_id, page in pages.items()
    }
