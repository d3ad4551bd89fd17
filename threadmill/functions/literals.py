"""Helpers for embedding small lookup tables in the query plan as literals."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: object, schema: str) -> Column:
    """Convert a list or dict to a single literal of type ``schema``, avoiding one expression per entry."""
    return F.from_json(F.lit(json.dumps(value)), F.lit(schema))


def look_up(mapping: Mapping[str, object], value_type: str, key: Column) -> Column:
    """Return the value for a string key, or null if the key is missing.

    Spark map lookups are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets: list[dict[str, object]] = [{} for _ in range(len(mapping) + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    bucket_index = (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    return nested_literal(buckets, f"array<map<string, {value_type}>>")[bucket_index][
        key
    ]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return F.transform(F.array(value), func)[0]
