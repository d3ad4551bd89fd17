"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import onnxruntime
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in ``data_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def encode_unbatched(data_dir: Path, texts: list[str]) -> np.ndarray:
    """Embed each full text with the sentence model in ``data_dir``, without batching or padding."""
    (model,) = pq.read_table(data_dir / "sentence_model.parquet").to_pylist()
    tokenizer = Tokenizer.from_str(model["tokenizer"])
    session = onnxruntime.InferenceSession(model["network"])
    input_ids = (np.array([tokenizer.encode(text).ids]) for text in texts)
    states = (
        session.run(None, {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0][0]
        for ids in input_ids
    )
    pooled = np.array([state.mean(axis=0) for state in states])
    return pooled / np.linalg.norm(pooled, axis=1, keepdims=True)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, allowing for floating-point error."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _values_close(a, b)
        }
        assert not mismatches, f"{mismatches} in the row {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    non_float_indices = [
        i for i, column in enumerate(columns) if not pa.types.is_floating(column.type)
    ]
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: repr([row[i] for i in non_float_indices]))


def _values_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
