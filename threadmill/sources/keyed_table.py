"""Merge-on-read upserts for Parquet tables.

Each upsert writes only the changed rows to a new directory, and readers select the latest row per
key across the committed directories. Upserts are therefore atomic: an interrupted write leaves either
the old or the new table. Changes are periodically compacted into a full snapshot, after which earlier
directories are no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.text import row_digest
from threadmill.operators.ranking import first_row_per_group
from threadmill.sources import files
from threadmill.sources.store import TableStore

CHANGES_PER_SNAPSHOT = 32


class KeyedTable:
    """A versioned table with one row per key, using null-safe key equality. Concurrent writers are not supported."""

    def __init__(self, store: TableStore, name: str, keys: Sequence[str]):
        self._store = store.folder(name)
        self._keys = list(keys)

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, considering only those earlier than ``before`` if given."""
        return bool(self._live_folders(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just prior to version ``before``."""
        version_dirs = self._live_folders(before)
        if not version_dirs:
            raise FileNotFoundError(f"No finished table at {self._store.root}")
        snapshot_path, *change_paths = map(self._store.path, version_dirs)
        df = self._store.spark.read.parquet(snapshot_path)
        if change_paths:
            changes_df = self._store.spark.read.schema(df.schema).parquet(*change_paths)
            df = self._overlay(
                df, first_row_per_group(changes_df, self._keys, [F.desc("_version")])
            )
        return df.drop("_version")

    def laid_over(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` merged with this table, if it exists. This table takes precedence on matching keys."""
        return (
            self._overlay(rows, self.read().select(*rows.columns))
            if self.exists()
            else rows
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. See ``upsert`` for ``version``."""
        self._write(
            rows, self._next_version() if version is None else version, "snapshot"
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them read back from storage.

        Streaming queries pass the batch ID as ``version``, so a replayed batch overwrites
        its previous attempt.
        """
        version = self._next_version() if version is None else version
        previous_dirs = self._live_folders(version)
        stored_df = self._write(
            rows, version, "changes" if previous_dirs else "snapshot"
        )
        if len(previous_dirs) > CHANGES_PER_SNAPSHOT:
            self._write(
                self._overlay(self.read(version), stored_df), version, "snapshot"
            )
        return stored_df

    def upsert_changed(self, rows: DataFrame) -> None:
        """Upsert only new or changed rows, detected by comparing row hashes."""
        row_hash = row_digest(*rows.columns)
        stored_hashes = self.read().select(row_hash.alias("_stored"))
        self.upsert(rows.join(stored_hashes, row_hash == F.col("_stored"), "left_anti"))

    def _write(self, rows: DataFrame, version: int, kind: str) -> DataFrame:
        versioned_df = rows.withColumn("_version", F.lit(version).cast("long"))
        return self._store.write(f"{version:012d}-{kind}", versioned_df).drop(
            "_version"
        )

    def _overlay(self, rows: DataFrame, updates: DataFrame) -> DataFrame:
        updated_keys = updates.select(
            *[F.col(key).alias(f"_new_{key}") for key in self._keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in self._keys
        ]
        return rows.join(updated_keys, join_condition, "left_anti").unionByName(updates)

    def _next_version(self) -> int:
        version_dirs = self._live_folders()
        return _parse_version(version_dirs[-1]) + 1 if version_dirs else 0

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List the directories of the latest committed snapshot and subsequent committed changes, oldest first."""
        version_dirs: list[str] = []
        for name in reversed(
            files.list_child_names(self._store.spark, self._store.root)
        ):
            if (
                name[0].isdigit()
                and (before is None or _parse_version(name) < before)
                and self._store.has(name)
            ):
                version_dirs.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return version_dirs


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])
