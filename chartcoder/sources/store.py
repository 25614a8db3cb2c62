"""Named Parquet tables under a common root directory.

A table is committed once its manifest exists. The manifest is written last, so partial output from an interrupted
job is never read. Writes overwrite only tables previously created by a store, never unrelated directories.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartcoder.session import new_scratch_path
from chartcoder.settings import SPLITS
from chartcoder.sources import files

MANIFEST_FILE = "_manifest.json"


class MissingTableError(FileNotFoundError):
    """Raised when a required table was never written or its write was not committed."""


def split_table_name(name: str, split: str) -> str:
    """Return the name under which one split of a table is stored."""
    if split not in SPLITS:
        raise ValueError(f"unknown split {split!r}; choose one of {', '.join(SPLITS)}")
    return f"{name}/split={split}"


@dataclass(frozen=True)
class TableStore:
    """Reads and writes tables under ``root``, which can be any path or URI that Spark can write to."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> TableStore:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def child(self, name: str) -> TableStore:
        return TableStore(self.spark, self.path(name))

    def manifest(self, name: str) -> dict[str, Any]:
        """Return a table's manifest (schema, write ID and custom metadata), or an empty dict if uncommitted."""
        try:
            return json.loads(
                files.read_text(self.spark, self.path(f"{name}/{MANIFEST_FILE}"))
            )
        except json.JSONDecodeError:
            return {}

    def require(self, name: str) -> dict[str, Any]:
        """Return a table's manifest, raising ``MissingTableError`` if the table is not committed."""
        manifest = self.manifest(name)
        if not manifest:
            raise MissingTableError(
                f"no finished table {name!r} under {self.root}; run the stage that saves it first"
            )
        return manifest

    def read(self, name: str) -> DataFrame:
        return self._scan(name, StructType.fromJson(self.require(name)["schema"]))

    def write(self, name: str, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the new files. ``notes`` are saved in the manifest."""
        self._claim(name)
        self.retract(name)
        df.write.mode("overwrite").parquet(self.path(name))
        self._mark_finished(name, df.schema, notes)
        return self._scan(name, df.schema)

    def write_splits(self, name: str, df: DataFrame) -> None:
        """Overwrite a table in a single pass, partitioned by its ``split`` column."""
        self._claim(name)
        for split in SPLITS:
            self.retract(split_table_name(name, split))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("split").parquet(self.path(name))
        schema = df.drop("split").schema
        for split in SPLITS:
            self._mark_finished(split_table_name(name, split), schema, {})

    def read_split(self, name: str, split: str) -> DataFrame:
        """Read one split without listing or opening the other partitions."""
        return self.read(split_table_name(name, split)).withColumn(
            "split", F.lit(split)
        )

    def read_splits(self, name: str) -> DataFrame:
        """Read all splits of a table. Every split must be committed."""
        manifests = [self.require(split_table_name(name, split)) for split in SPLITS]
        return self._scan(
            name, StructType.fromJson(manifests[0]["schema"]).add("split", "string")
        )

    def retract(self, name: str) -> None:
        """Invalidate a table until it is rewritten. Call this before the table or its inputs change."""
        if self.manifest(name):
            files.write_text(self.spark, self.path(f"{name}/{MANIFEST_FILE}"), "")

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _claim(self, name: str) -> None:
        """Write an ownership marker next to the table directory, so even a partial write is recognized as the store's."""
        table_dir = self.path(name)
        marker_path = posixpath.join(
            posixpath.dirname(table_dir), f".{posixpath.basename(table_dir)}.claimed"
        )
        if files.exists(self.spark, marker_path):
            return
        if files.exists(self.spark, table_dir) and not files.exists(
            self.spark, f"{table_dir}/{MANIFEST_FILE}"
        ):
            raise FileExistsError(
                f"{table_dir} was not written by this library and will not be replaced"
            )
        files.write_text(self.spark, marker_path, "")

    def _mark_finished(
        self, name: str, schema: StructType, notes: dict[str, Any]
    ) -> None:
        manifest = {"write_id": uuid.uuid4().hex, "schema": schema.jsonValue(), **notes}
        files.write_text(
            self.spark, self.path(f"{name}/{MANIFEST_FILE}"), json.dumps(manifest)
        )
