"""Tests that wide rows are not shuffled when the join keys are small enough to broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartcoder.operators import joins
from chartcoder.plans import refresh
from chartcoder.session import BROADCAST_LIMIT_KEY


@pytest.fixture(params=[True, False])
def ids_fit(request, settings_for_test):
    settings_for_test("spark.sql.autoBroadcastJoinThreshold", -1)
    settings_for_test(BROADCAST_LIMIT_KEY, 2**20 if request.param else 1)
    return request.param


def make_text_df(spark, key_col, id_range, text):
    return spark.range(id_range.start, id_range.stop).select(
        F.col("id").alias(key_col), F.lit(text).alias("text")
    )


def has_hash_shuffle(df):
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_merge_on_read_shuffles_only_when_keys_exceed_broadcast_limit(
    spark, store, ids_fit
):
    table = refresh.get_examples_table(store)
    table.replace(make_text_df(spark, "hadm_id", range(3), "old"))
    table.merge(make_text_df(spark, "hadm_id", range(2, 4), "new"))
    assert has_hash_shuffle(table.read()) != ids_fit
    assert sorted(table.read().collect()) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_deduplicate_by_key_removes_only_exact_duplicates(spark, ids_fit):
    rows = [("a", 1), ("b", 2), ("b", 2), ("b", 2), ("b", 3), ("c", None), ("c", None)]
    deduplicated_df = joins.deduplicate_by_key(
        spark.createDataFrame(rows, "text string, row_id long"), "row_id"
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(set(rows))
