"""A merge-on-read table that supports upserts and deletes by key.

A merge writes only the changed rows to a new versioned directory, so its cost scales with the change set rather
than the table. Reads apply these deltas to the latest snapshot. When there are too many directories, the newest are
compacted into one. An older directory is included only once the newer ones together reach its size, so small changes
never trigger a rewrite of a large table. Committed directories are immutable, so an interrupted merge leaves the
previous version readable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcoder.operators.joins import broadcast_if_small
from chartcoder.operators.ordering import first_per_key
from chartcoder.sources import files
from chartcoder.sources.store import MissingTableError, TableStore

DELETED_COLUMN = "is_deleted"

# When directories share a version, the one whose kind sorts last takes precedence.
_CHANGES = "changes"
_FOLDED = "folded"
_SNAPSHOT = "snapshot"
_BUCKET, _N_BUCKETS = "_bucket", 4096


def _format_version_dir(version: int, kind: str) -> str:
    return f"{version:010d}-{kind}"


def _parse_version(version_dir: str) -> int:
    return int(version_dir.partition("-")[0])


@dataclass(frozen=True)
class KeyedTable:
    """A table in ``store`` whose primary key is the non-null columns ``keys``.

    If ``lookup_keys`` is set to a subset of the keys, files are sorted by a hash bucket of those columns, which
    lets ``read_matching`` skip data in other buckets.

    Set ``wide_rows`` for large rows with numeric keys. Reads then count the changed keys and broadcast them if
    they are small enough, applying the deltas without shuffling the snapshot.
    """

    store: TableStore
    keys: list[str]
    lookup_keys: Sequence[str] = ()
    max_folders: int = 32
    wide_rows: bool = False

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been written."""
        live_dirs = self.live_folders()
        return _parse_version(live_dirs[-1]) if live_dirs else -1

    def live_folders(self) -> list[str]:
        """Return the directories that make up the current version, oldest first. All others can be expired."""
        live_dirs, min_covered_version = [], None
        for name in reversed(files.list_names(self.store.spark, self.store.root)):
            if (
                min_covered_version is None
                or _parse_version(name) < min_covered_version
            ) and self.store.manifest(name):
                live_dirs.insert(0, name)
                min_covered_version = self._first_version(name)
        return live_dirs

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table by writing ``df`` as a new snapshot."""
        self._write(_format_version_dir(self.version + 1, _SNAPSHOT), df)

    def merge(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert one row per key; a row whose optional ``is_deleted`` column is true deletes its key instead.

        Pass ``version`` to make retries idempotent: a version that is already committed is not written again.
        Returns the persisted changes.
        """
        version_dir = _format_version_dir(
            self.version + 1 if version is None else version, _CHANGES
        )
        if not self.store.manifest(version_dir):
            self._write(
                version_dir,
                (
                    changes_df
                    if DELETED_COLUMN in changes_df.columns
                    else changes_df.withColumn(DELETED_COLUMN, F.lit(False))
                ),
            )
            if len(live_dirs := self.live_folders()) > self.max_folders:
                self._fold_newest(live_dirs)
        return self.store.read(version_dir).drop(_BUCKET)

    def read(self) -> DataFrame:
        """Read the current version. Later merges do not affect the returned DataFrame."""
        return self._read_where(F.lit(True))

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return the rows whose ``lookup_keys`` appear in ``lookup_df``, which should be materialized."""
        buckets = [
            bucket for (bucket,) in lookup_df.select(self._bucket).distinct().collect()
        ]
        bucket_filter = (
            F.expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
            if buckets
            else F.lit(False)
        )
        keys_df = lookup_df.select(*self.lookup_keys).distinct()
        return self._read_where(bucket_filter).join(
            keys_df, keys_df.columns, "left_semi"
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self.lookup_keys), F.lit(_N_BUCKETS))

    def _first_version(self, version_dir: str) -> int:
        return (
            0
            if version_dir.endswith(_SNAPSHOT)
            else self.store.manifest(version_dir).get(
                "since", _parse_version(version_dir)
            )
        )

    def _write(self, version_dir: str, df: DataFrame, **metadata: int) -> None:
        if self.lookup_keys:
            df = df.withColumn(_BUCKET, self._bucket)
            df = (
                df.sortWithinPartitions(_BUCKET)
                if version_dir.endswith(_CHANGES)
                else df.sort(_BUCKET, *self.keys)
            )
        self.store.write(version_dir, df, **metadata)

    def _fold_newest(self, live_dirs: list[str]) -> None:
        sizes = [
            files.get_total_size(self.store.spark, self.store.path(name))
            for name in live_dirs
        ]
        start, version = len(live_dirs) - 2, _parse_version(live_dirs[-1])
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if start:
            compacted_df = self._newest_changes(
                [self.store.read(name).drop(_BUCKET) for name in live_dirs[start:]]
            )
            self._write(
                _format_version_dir(version, _FOLDED),
                compacted_df,
                since=self._first_version(live_dirs[start]),
            )
        else:
            self._write(_format_version_dir(version, _SNAPSHOT), self.read())

    def _newest_changes(self, delta_dfs: list[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        ranked_dfs = [
            df.withColumn("_age", F.lit(age))
            for age, df in enumerate(reversed(delta_dfs))
        ]
        return first_per_key(
            reduce(DataFrame.unionByName, ranked_dfs), self.keys, ["_age"]
        ).drop("_age")

    def _read_where(self, condition: Column) -> DataFrame:
        live_dirs = self.live_folders()
        if not live_dirs:
            raise MissingTableError(f"nothing has been written to {self.store.root}")
        version_dfs = [
            self.store.read(name).filter(condition).drop(_BUCKET) for name in live_dirs
        ]
        snapshot_df = version_dfs.pop(0) if live_dirs[0].endswith(_SNAPSHOT) else None
        if not version_dfs:
            return snapshot_df
        changes_df = self._newest_changes(version_dfs)
        upserts_df = changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        if snapshot_df is None:
            return upserts_df
        changed_keys_df = changes_df.select(*self.keys)
        unchanged_df = snapshot_df.join(
            broadcast_if_small(changed_keys_df) if self.wide_rows else changed_keys_df,
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(upserts_df).select(*snapshot_df.columns)
