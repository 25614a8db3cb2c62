"""DataFrame utilities shared by several operators."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.session import (
    ScratchScope,
    get_broadcast_limit,
    default_settings,
    materialize,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Estimated size of a row with a few numeric columns in a broadcast hash table, including build overhead.
_BROADCAST_ROW_BYTES = 128


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context that deletes shuffle files as soon as each query ends. Use it for queries that run once."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def materialise(
    df: DataFrame, write: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Compute ``df`` once and write it to the cluster's shared storage, so it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return write(df)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized in this context on exit, except those written by the yielded function."""
    with ScratchScope(spark) as scope:
        yield lambda df: materialise(df, scope.keep)


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Add a broadcast join hint to a materialized table if its estimated size is within the broadcast limit.

    Otherwise both sides of the join are shuffled. Because a materialized table is a plain scan, adaptive query
    execution can then split skewed partitions. ``extra_bytes`` is the size of a row beyond a few numeric columns.
    """
    estimated_bytes = (
        df.agg(F.sum(F.lit(extra_bytes).cast("long") + _BROADCAST_ROW_BYTES)).first()[0]
        or 0
    )
    return (
        F.broadcast(df)
        if estimated_bytes <= get_broadcast_limit(df.sparkSession)
        else df
    )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, serializing its classes by value.

    A plain broadcast would pickle the classes by reference.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. The executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def deduplicate_by_id(df: DataFrame, id_column: str, *order_by: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, ordered by the ``order_by`` columns.

    Only the id column is read and shuffled unless there are duplicates.
    """
    id_col = quoted_col(id_column)
    df = df.filter(id_col.isNotNull())
    if df.groupBy(id_col.alias("id")).count().filter(F.col("count") > 1).count() == 0:
        return df
    first_row = F.min_by(
        F.struct(*map(quoted_col, df.columns)), F.struct(*map(quoted_col, order_by))
    )
    return (
        df.groupBy(id_col.alias("id")).agg(first_row.alias("first")).select("first.*")
    )


def select_unique_texts(
    docs_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select the ``id`` (long) and ``text`` columns, deduplicated by id."""
    texts_df = docs_df.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(text_column).cast("string").alias("text"),
    )
    return deduplicate_by_id(texts_df, "id", "text")


def hash_sample(
    df: DataFrame, key: Column, row_count: int, sample_size: int
) -> DataFrame:
    """Deterministically sample about ``sample_size`` of the ``row_count`` rows, or all rows if there are fewer."""
    return df.filter(
        F.pmod(F.xxhash64(key, F.lit(sample_size)), F.lit(max(row_count, 1)))
        < sample_size
    )
