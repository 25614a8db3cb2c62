"""Many-to-one joins that handle key skew or avoid shuffling wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.session import get_broadcast_limit, materialize

ROWS_PER_SALT = 10_000

# Estimated size of one id in the hash table of a broadcast join.
_BYTES_PER_ID = 64

# Split hot keys until no split exceeds 1/8 of an average partition. This caps the salted keys and the salts per key.
_SPLITS_PER_TASK = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join (inner, left, semi or anti) to a table with one row per key, salting hot keys to spread them over tasks.

    Adaptive query execution does not split a skewed partition when the other side comes directly from an aggregate,
    so hot keys are detected up front and only their lookup rows are replicated.
    """
    spark = df.sparkSession
    max_splits = _SPLITS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    hot_keys = key_counts.orderBy(F.desc("count")).limit(max_splits).toArrow()
    if not hot_keys.num_rows:
        return df.join(lookup, key, how)
    required_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_splits))
    salt_counts = spark.createDataFrame(hot_keys).select(
        key, required_salts.alias("_salts")
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, a hash is stable across task retries. Including the partition id spreads duplicate rows.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = df.join(F.broadcast(salt_counts), key, "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated_lookup = lookup.join(F.broadcast(salt_counts), key, "left").select(
        *lookup.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _fits_broadcast(ids: DataFrame) -> bool:
    return ids.count() * len(ids.columns) * _BYTES_PER_ID <= get_broadcast_limit(
        ids.sparkSession
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ids if they fit the limit, to avoid shuffling the other join side."""
    return F.broadcast(ids) if _fits_broadcast(ids) else ids


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``df`` to a materialized column of distinct ids, shuffling only if they are too many to broadcast."""
    [key] = ids.columns
    if _fits_broadcast(ids):
        return df.join(F.broadcast(ids), key, "left_semi")
    return salted_join(df, ids, key, "left_semi")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialized table by ``key``. If the duplicate keys can be broadcast, shuffle only their rows."""
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if not _fits_broadcast(duplicate_keys):
        return df.dropDuplicates([key])
    flagged = df.join(
        F.broadcast(duplicate_keys.toDF("_repeated")),
        F.col(key) == F.col("_repeated"),
        "left",
    )
    needs_dedup = F.col("_repeated").isNotNull() | F.col(key).isNull()
    return (
        flagged.filter(~needs_dedup)
        .union(flagged.filter(needs_dedup).dropDuplicates([key]))
        .drop("_repeated")
    )
