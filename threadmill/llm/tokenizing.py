"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import arrays
from threadmill.llm.arrays import Sequences

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICE_BYTES = 4 << 20
_CACHED_WORDS = 500_000
_CACHED_WORD_BYTES = 40
_WORDS_PER_STRING = 64


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of ``max_tokens`` tokens.

    Any remainder forms the document's first piece. ``tokenizer_file`` is the path to a ``tokenizer.json`` on the
    driver. Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.

    Null or empty text produces one piece containing only ``end_id``. Null document ids are preserved, duplicate
    rows each produce their own pieces, and empty input returns no rows.
    """
    tokenizer_json = tokenizers.Tokenizer.from_file(tokenizer_file).to_str()
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if not (encode := broadcast_state.value.get("encoder")):
            encode = broadcast_state.value["encoder"] = _build_encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for row_slice in arrays.slices_by_size(batch["text"], _SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    max_tokens,
                    end_id,
                )

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Sequences, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    token_counts = np.diff(token_ids.offsets) + 1
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = arrays.expand_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
    )
    lengths = np.minimum(ends, max_tokens)
    data = (
        np.insert(token_ids.values, token_ids.offsets[1:], end_id)
        .astype("<u4", copy=False)
        .view(np.uint8)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": arrays.to_binary_array(
                Sequences(data, 4 * arrays.lengths_to_offsets(lengths))
            ),
        }
    )


def _build_encoder(tokenizer_json: str) -> Callable[[pa.Array], Sequences]:
    """Build the function a task uses to encode texts as token ids."""
    # Disable tokenizer parallelism by default because Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    config = json.loads(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _splits_at_words(config):
        return _WordCache(
            tokenizer, [token["content"] for token in config["added_tokens"]]
        ).encode
    return partial(_encode_uncached, tokenizer)


def _splits_at_words(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer whose tokens are lossless and never cross word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        [pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and not config["normalizer"]
        and model["type"] == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "end_of_word_suffix", "continuing_subword_prefix")
        )
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"].split() == [token["content"]]
            and token["content"].isascii()
            for token in added_tokens
        )
    )


def _encode_uncached(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> Sequences:
    strings = texts.cast(pa.large_string()).fill_null("").to_pylist()
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    return Sequences(
        np.fromiter(chain.from_iterable(token_ids), np.uint32),
        arrays.lengths_to_offsets(list(map(len, token_ids))),
    )


class _WordCache:
    """Caching wrapper for a byte-level tokenizer that returns identical ids but encodes most words only once.

    These tokenizers always start a new token at the last whitespace before a word and at punctuation after a letter,
    so text can be split at those boundaries and the segments encoded independently.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer, added_tokens: list[str]):
        self.tokenizer = tokenizer
        self.token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )
        self.opens_word = np.arange(256) > 0x20
        # Exclude the leading bytes of non-ASCII whitespace and of added tokens, which are matched before pre-tokenization.
        self.opens_word[
            [0xC2, 0xE1, 0xE2, 0xE3, *(ord(token[0]) for token in added_tokens)]
        ] = False
        self.is_mark = _byte_flags(set(string.punctuation).difference(*added_tokens))
        self.is_letter = _byte_flags(string.ascii_letters)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Sequences:
        data, offsets = arrays.texts_to_bytes(texts)
        is_boundary = self._safe_cuts(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = arrays.to_binary_array(
            Sequences(data, boundaries)
        ).dictionary_encode()
        words = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self.known.get, words), object, len(words))
        if len(cache_misses := np.flatnonzero(np.equal(encoded, None))):
            encoded[cache_misses] = self._encode_new(
                arrays.texts_to_bytes(segments.dictionary.take(cache_misses))
            )
            if len(self.known) < _CACHED_WORDS:
                self.known.update(
                    entry
                    for entry in zip(words[cache_misses], encoded[cache_misses])
                    if len(entry[0]) <= _CACHED_WORD_BYTES
                )
        token_ids = arrays.texts_to_bytes(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return Sequences(
            token_ids.values.view(np.uint32),
            token_ids.offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = arrays.is_space(data[:-1]) & self.opens_word[data[1:]]
        # Do not split at a text's final whitespace byte: the word after it belongs to the next text.
        is_boundary[offsets - 1] = False
        punctuation_offsets = np.flatnonzero(self.is_mark[data])
        is_boundary[
            punctuation_offsets[self.is_letter[data[punctuation_offsets - 1]]]
        ] = True
        return is_boundary

    def _encode_new(self, words: Sequences) -> np.ndarray:
        """Return each word's token ids as bytes. Words are concatenated where safe to reduce per-call overhead."""
        data, offsets = words
        is_break = ~self._safe_cuts(data, offsets)[offsets]
        is_break[::_WORDS_PER_STRING] = True
        token_ids = _encode_uncached(
            self.tokenizer, arrays.to_binary_array(Sequences(data, offsets[is_break]))
        ).values
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self.token_bytes[token_ids]), offsets
        )
        return arrays.to_binary_array(
            Sequences(token_ids.view(np.uint8), 4 * token_offsets)
        ).to_numpy(zero_copy_only=False)


def _byte_flags(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))
