"""Tests for sentence encoding, using a stub model that maps each token to a fixed embedding."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import encode_unbatched, run_sql
from threadmill.functions.vectors import DIMENSIONS_CONFIG_KEY
from threadmill.operators.encoding import SentenceModel
from threadmill.plans import topics
from threadmill.plans.cleaning_sql import CLEAN_FEATURES
from threadmill.sources.keyed_table import KeyedTable

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = {"[UNK]": 0, "early": 1, "late": 2}
TOKEN_VECTORS = np.eye(3, dtype=np.float32)


def message(*fields: tuple[int, int | bytes]) -> bytes:
    """Serialize ``(field number, value)`` pairs as a protobuf message."""

    def varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + varint(value >> 7)
        )

    return b"".join(
        (
            varint(field << 3) + varint(data)
            if isinstance(data, int)
            else varint(field << 3 | 2) + varint(len(data)) + data
        )
        for field, data in fields
    )


def build_lookup_model() -> bytes:
    """Build a serialized ONNX model with one Gather node that maps ``input_ids`` to rows of ``TOKEN_VECTORS``."""
    node = message((1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather"))
    weights = message(
        (1, 3), (1, 3), (2, 1), (8, b"table"), (9, TOKEN_VECTORS.tobytes())
    )
    graph_input = message((1, b"input_ids"), (2, message((1, message((1, 7))))))
    graph_output = message((1, b"states"), (2, message((1, message((1, 1))))))
    graph = message(
        (1, node), (2, b"lookup"), (5, weights), (11, graph_input), (12, graph_output)
    )
    return message((1, 8), (7, graph), (8, message((2, 13))))


@pytest.fixture
def model_dir(tmp_path) -> str:
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(VOCABULARY, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(build_lookup_model())
    return str(tmp_path)


@pytest.fixture
def three_dimensions(spark):
    spark.conf.set(DIMENSIONS_CONFIG_KEY, "3")
    yield
    spark.conf.unset(DIMENSIONS_CONFIG_KEY)


@pytest.fixture
def only_comments(small_dir, tmp_path):
    (tmp_path / "raw_comments.parquet").write_bytes(
        (small_dir / "raw_comments.parquet").read_bytes()
    )
    return tmp_path


def test_text_longer_than_context_window_is_not_truncated(
    spark, table, model_dir, three_dimensions
):
    bodies = {"long": "early " * 30 + "late " * 40, "short": "late"}
    df = table("comment_id string, comment_body string", *bodies.items())
    embeddings = dict(
        SentenceModel.from_folder(spark, model_dir, window_tokens=8)
        .encode(df.coalesce(1))
        .collect()
    )
    assert embeddings == {"long": pytest.approx([0, 0.6, 0.8]), "short": [0, 0, 1]}


def test_embeddings_are_persisted_and_backfill_cache(
    spark, only_comments, store, model_dir, three_dimensions
):
    for expected_source in ("model", "cache"):
        embeddings_df = topics.encode_sentence_embeddings(
            spark, only_comments, store.root, model_dir
        )
        assert {row.source for row in embeddings_df.collect()} == {expected_source}
    assert topics.embedding_cache_gaps(spark, only_comments, store.root).count() == 0


def test_edited_text_is_reencoded(spark, table, store, model_dir, three_dimensions):
    model = SentenceModel.from_folder(spark, model_dir)
    vector_table = KeyedTable(store, "vectors", ["comment_id"])
    cache_df = table(
        "comment_id string, embedding array<float>", ("given", [1.0, 0.0, 0.0])
    )
    for body in ("early", "late"):
        df = table(
            "comment_id string, comment_body string",
            ("given", "x"),
            ("same", "early"),
            ("edited", body),
        )
        actual = {
            row.comment_id: row[1:]
            for row in topics.embed(df, cache_df, vector_table, model).collect()
        }
    assert actual == {
        "given": ([1, 0, 0], "cache"),
        "same": ([0, 1, 0], "cache"),
        "edited": ([0, 0, 1], "model"),
    }


def test_embedding_dimension_mismatch_fails_before_write(
    spark, small_dir, store, model_dir
):
    with pytest.raises(Exception, match="vectors have 3 numbers"):
        topics.encode_sentence_embeddings(spark, small_dir, store.root, model_dir)
    assert not KeyedTable(store, "encoded_vectors", ["comment_id"]).exists()


def test_missing_model_raises_file_not_found(spark, only_comments):
    with pytest.raises(FileNotFoundError, match="sentence_model"):
        topics.encode_sentence_embeddings(spark, only_comments)


def test_model_from_input_table_matches_unbatched_encoding(spark, small_dir):
    bodies = dict(
        run_sql(f"SELECT comment_id, comment_body FROM ({CLEAN_FEATURES})", small_dir)
        .to_pandas()
        .values
    )
    encoded_rows = (
        topics.encode_sentence_embeddings(spark, small_dir)
        .where("source = 'model'")
        .collect()
    )
    assert encoded_rows
    expected = encode_unbatched(
        small_dir, [bodies[row.comment_id] for row in encoded_rows]
    )
    np.testing.assert_allclose(
        [row.embedding for row in encoded_rows], expected, atol=1e-5
    )
