"""Run streaming jobs over directories of incoming Parquet files, and backfill them from stored tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartcoder.session import ScratchScope, run_concurrently, default_settings
from chartcoder.sources import files
from chartcoder.sources.keyed_table import KeyedTable
from chartcoder.sources.store import TableStore
from chartcoder.sources.tables import SCHEMAS, read_table

# Maximum input per core in one micro-batch, regardless of backlog size.
BATCH_BYTES_PER_CORE = 128 * 2**20

REPLAY_BATCHES = 3

_DEDUP_SALT_BUCKETS = 256

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files arriving under a directory, using the schema of the given input table."""
    max_batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(source_dir, recursiveFileLookup=True)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``. Rows with equal keys must be exact duplicates.

    Streaming deduplication shuffles all duplicates of a row to one task. To limit skew, first deduplicate with a
    salt derived from the input partition, so at most one row per key and salt reaches the final deduplication.
    """
    salted_df = df.withColumn("_salt", F.spark_partition_id() % _DEDUP_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )


def merge_batch(table: KeyedTable, changes: DataFrame, number: int) -> DataFrame:
    """Idempotently merge the changes from the micro-batch with ID ``number``, and return the persisted changes."""
    if table.version >= number:
        # A replayed batch is not rewritten, but it must still be consumed for Spark to commit its state.
        changes.write.format("noop").mode("append").save()
    return table.merge(changes, number)


@dataclass(frozen=True)
class StreamJob:
    """A stream of updates, a handler that applies each micro-batch to stored tables, and a reader for the result.

    Offsets and state are checkpointed in ``store``. After a failure, Spark replays the last micro-batch with the
    same batch ID. ``apply`` uses that ID as its merge version, which gives exactly-once results.
    """

    store: TableStore
    updates: DataFrame
    apply: Callable[[DataFrame, int], Any]
    result: Callable[[], DataFrame]

    @classmethod
    def upserting(
        cls, store: TableStore, updates_df: DataFrame, table_name: str, keys: list[str]
    ) -> Self:
        """Create a job that upserts the updates directly into ``table_name`` and uses that table as its result."""
        table = KeyedTable(store.child(table_name), keys)
        return cls(store, updates_df, partial(merge_batch, table), table.read)

    def start(self, **trigger_options: Any) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint. Accepts the arguments of ``DataStreamWriter.trigger``."""
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            self._apply_batch
        )
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        spark = self.store.spark
        # State partitions are fixed at first start and never coalesced, so default to the cluster's parallelism.
        shuffle_config = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
        }
        with default_settings(spark, _STATE_STORE_CONFIG | shuffle_config):
            return writer.option(
                "checkpointLocation", self.store.path("progress")
            ).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_batch(self, batch_df: DataFrame, number: int) -> None:
        with ScratchScope(self.store.spark):
            self.apply(batch_df, number)


def backfill(
    store: TableStore,
    data_dir: str,
    tables: Sequence[str],
    job_factory: Callable[..., StreamJob],
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Backfill a job from stored tables and return its result.

    Each table is hash-partitioned into ``n_batches`` batches in one pass, regardless of its size or file count. For
    each batch, the job is recreated with ``job_factory(store, *streams)``, resumes from its checkpoint, and stops
    once it has caught up. To stream a directory in place instead, pass the job ``read_table_stream`` of that directory.
    """
    spark = store.spark
    assigned_batch = F.pmod(
        F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(n_batches)
    )

    def stage_batches(table: str) -> None:
        df = read_table(spark, data_dir, table).withColumn("due", assigned_batch)
        df.write.partitionBy("due").parquet(store.path(f"undelivered/{table}"))
        files.make_directory(spark, store.path(f"feeds/{table}"))

    def publish_batch(table: str, number: int) -> None:
        staged_path = store.path(f"undelivered/{table}/due={number}")
        published_path = store.path(f"feeds/{table}/{number}")
        if files.exists(spark, staged_path):
            files.move_path(spark, staged_path, published_path)
        else:
            read_table(spark, data_dir, table).limit(0).write.parquet(published_path)

    run_concurrently(spark, *(partial(stage_batches, table) for table in tables))
    for number in range(n_batches):
        for table in tables:
            publish_batch(table, number)
        job = job_factory(
            store,
            *(
                read_table_stream(spark, store.path(f"feeds/{table}"), table)
                for table in tables
            ),
        )
        job.catch_up()
    return job.result()
