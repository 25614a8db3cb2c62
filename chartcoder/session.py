"""Spark session configuration, shared scratch storage, and helpers for partitioning and concurrent jobs."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import accumulate
from typing import Any, Self
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chartcoder.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_KEY = "spark.chartcoder.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Spark's default lower and upper bounds on the size of a file split.
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20

_MAX_CONCURRENT_JOBS = 16
_SETTINGS_LOCK = threading.Lock()
_SCOPED_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def session_builder(app_name: str = "chartcoder") -> SparkSession.Builder:
    """Return a session builder with the project defaults; master, memory and partitions are left to the caller."""
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A lock serializes concurrent callers."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes of a dictionary or embedding to broadcast; the remainder is joined."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can read and write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartcoder-"))
        checkpoint_dir = sc.getCheckpointDir()
    path = f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _SCOPED_FOLDERS.get()) is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a shared scratch table and read it back, so it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchScope:
    """Context manager that, on exit, deletes only the scratch directories created within its scope.

    DataFrames needed afterwards must be saved inside the block or passed through ``keep``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        self._outside = copy_context()
        self._token = _SCOPED_FOLDERS.set(self._folders)
        return self

    def __exit__(self, *_: object) -> None:
        _SCOPED_FOLDERS.reset(self._token)
        for path in self._folders:
            fs, hadoop_path = files.resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)

    def keep(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` to a scratch table that outlives this scope, owned by the enclosing scope if any."""
        return self._outside.run(materialize, rows, *partition_by)


def ensure_parallelism(rows: DataFrame, heavy: bool = False) -> DataFrame:
    """Repartition an input that Spark would read with fewer tasks than cores; larger inputs are not shuffled.

    Set ``heavy`` before compute-intensive work such as model inference, where the shuffle pays off for much larger
    inputs.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    threshold_bytes = n_cores * (_MAX_SPLIT_BYTES if heavy else _MIN_SPLIT_BYTES)
    paths = rows._jdf.inputFiles()
    sizes = (files.get_total_size(spark, unquote(path)) for path in paths)
    if len(paths) >= n_cores or any(
        total >= threshold_bytes for total in accumulate(sizes)
    ):
        return rows
    return rows.repartition(n_cores)


class JobThreadPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags, scheduler pool and scratch scope."""

    def __init__(self, spark: SparkSession, n_threads: int):
        super().__init__(n_threads)
        self._spark = spark

    def submit(self, action: Callable[..., Any], /, *args: Any) -> Future:
        return super().submit(
            copy_context().run, inheritable_thread_target(self._spark)(action), *args
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with JobThreadPool(spark, _MAX_CONCURRENT_JOBS) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
