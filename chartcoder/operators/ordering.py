"""Order-dependent operators that avoid moving an entire table or skewed group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.session import materialize

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 2**33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order, nulls first. Supports streaming.

    Partial aggregation reduces each input partition to at most one row per key before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_first")).select(*keys, "_first.*")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive, globally ordered row numbers from ``start``. Rows that tie on ``order_by`` must be duplicates.

    Each range partition of the sorted table numbers its own rows. The partitions are materialized before their
    offsets are computed, because sorting again would produce different partition boundaries.
    """
    # Breaking ties by source partition lets a large group of duplicates span several range partitions.
    sorted_df = df.withColumn("_source", F.spark_partition_id()).orderBy(
        *order_by, "_source"
    )
    local_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    partitioned = materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            local_index.alias(output_col)
        )
    )
    # This collects and broadcasts only one row per shuffle partition.
    partition_sizes = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offset_data = {
        "_range": list(partition_sizes),
        "_start": list(accumulate(partition_sizes.values(), initial=start))[:-1],
    }
    offsets = df.sparkSession.createDataFrame(
        pa.table(offset_data), "_range int, _start bigint"
    )
    row_number = F.col("_start") + F.col(output_col)
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    band: Column,
    amounts: dict[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each of ``amounts`` within ``keys``, including the current row.

    ``band`` splits a group into buckets of bounded size and must be non-decreasing along ``order_by``. Each band
    is summed independently, starting from an extra offset row that holds the total of the preceding bands.
    """
    banded = df.withColumns({"_band": band, "_is_entry": F.lit(True), **amounts})
    band_totals = banded.groupBy(*keys, "_band").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = band_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in amounts}
    )
    # Spark's sort is fastest when the leading sort column has high cardinality.
    running_window = (
        Window.partitionBy("_band", *keys)
        .orderBy("_is_entry", *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        banded.unionByName(
            band_offsets.withColumn("_is_entry", F.lit(False)), allowMissingColumns=True
        )
        .withColumns({name: F.sum(name).over(running_window) for name in amounts})
        .filter("_is_entry")
        .drop("_band", "_is_entry")
    )
