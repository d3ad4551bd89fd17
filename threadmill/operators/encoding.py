"""Encode ``comment_body`` into ``embedding`` with a pretrained sentence model."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.vectors import (
    DIMENSIONS_CONFIG_KEY,
    get_embedding_dimensions,
    to_vectors,
    l2_normalize_rows,
)
from threadmill.sources import files

WINDOW_TOKENS = 256
# Target number of tokens per inference batch, including padding. A longer sequence gets its own batch.
BATCH_TOKENS = 8_192


@dataclass(frozen=True)
class SentenceModel:
    """A ``tokenizer.json`` and an ONNX network that takes at most ``window_tokens`` at a time, or any number."""

    tokenizer: str
    network: bytes
    window_tokens: int | None = None

    @classmethod
    def from_table(cls, models: DataFrame) -> SentenceModel:
        """Load the model with the highest ``model_id``, with no sequence length limit."""
        if not (row := models.orderBy(models["model_id"].desc()).first()):
            raise ValueError("The table of sentence models is empty")
        return cls(row.tokenizer, bytes(row.network))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, window_tokens: int = WINDOW_TOKENS
    ) -> SentenceModel:
        """The model in a folder's ``tokenizer.json`` and ``model.onnx``."""
        tokenizer = files.read_bytes(
            spark, files.join(folder, "tokenizer.json")
        ).decode()
        return cls(
            tokenizer,
            files.read_bytes(spark, files.join(folder, "model.onnx")),
            window_tokens,
        )

    @property
    def version(self) -> str:
        """Hash of everything that affects the embeddings: the window size, tokenizer and ONNX model."""
        return hashlib.sha256(
            f"{self.window_tokens}{self.tokenizer}".encode() + self.network
        ).hexdigest()

    def encode(
        self, comments: DataFrame, keep: Sequence[str] = ("comment_id",)
    ) -> DataFrame:
        """Return the ``keep`` columns and a mean-pooled, L2-normalized ``embedding`` for each comment.

        Text longer than the model's window is split into multiple windows instead of being truncated. Fails before
        returning any vectors if the model's embedding dimension does not match the session config.
        """
        spark = comments.sparkSession
        window_tokens = self.window_tokens
        broadcast_model = spark.sparkContext.broadcast((self.tokenizer, self.network))
        dimensions = get_embedding_dimensions(spark)

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            encoder = _Encoder(*broadcast_model.value, window_tokens, dimensions)
            for batch in filter(len, batches):
                vectors = encoder.embed(batch["comment_body"].fill_null("").to_pylist())
                yield batch.select(keep).append_column("embedding", to_vectors(vectors))

        schema = comments.selectExpr(
            *keep, "CAST(NULL AS array<float>) AS embedding"
        ).schema
        return comments.select(*dict.fromkeys([*keep, "comment_body"])).mapInArrow(
            encode_partition, schema
        )


class _Encoder:
    """Tokenizer and ONNX inference session, loaded once per Spark task."""

    def __init__(
        self, tokenizer: str, network: bytes, window_tokens: int | None, dimensions: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        self.dimensions = dimensions
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        if window_tokens:
            self.tokenizer.enable_truncation(window_tokens)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.network = onnxruntime.InferenceSession(network, options)

    def embed(self, texts: list[str]) -> np.ndarray:
        encodings = map(self.tokenizer.encode, texts)
        windows = [
            (row, chunk.ids)
            for row, enc in enumerate(encodings)
            for chunk in (enc, *enc.overflowing)
        ]
        windows.sort(key=lambda window: -len(window[1]))
        totals = np.zeros((len(texts), self.dimensions))
        offset = 0
        while offset < len(windows):
            rows, token_ids = zip(
                *windows[
                    offset : offset + 1 + BATCH_TOKENS // (len(windows[offset][1]) + 1)
                ]
            )
            np.add.at(totals, list(rows), self._sum_token_vectors(token_ids))
            offset += len(rows)
        return l2_normalize_rows(totals).astype(np.float32)

    def _sum_token_vectors(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(np.int64)
        token_ids = np.zeros_like(mask)
        token_ids[mask == 1] = np.concatenate(windows)
        inputs = {
            "input_ids": token_ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(mask),
        }
        vectors = self.network.run(
            None, {spec.name: inputs[spec.name] for spec in self.network.get_inputs()}
        )[0]
        if (output_dim := vectors.shape[-1]) != self.dimensions:
            raise ValueError(
                f"The model's vectors have {output_dim} numbers, but {DIMENSIONS_CONFIG_KEY} is {self.dimensions}"
            )
        return (vectors * mask[:, :, None]).sum(axis=1)
