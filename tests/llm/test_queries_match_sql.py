"""Tests for the queries that have a SQL equivalent, checked against DuckDB on the sample dataset."""

import duckdb
import pytest

from chartcoder.llm import queries, queries_sql
from tests.compare import assert_rows_equal


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).fetchall()


def test_near_duplicate_classes_match_sql(spark, sample_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, sample_dir)
    assert_rows_equal(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_source_mix_targets_match_sql_and_are_met_within_tolerance(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert_rows_equal(
        mix_df.drop("taken", "copies"), run_sql(queries_sql.SOURCE_TARGETS, sample_dir)
    )
    for _, target, sampled_size in (
        mix_df.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.02)
