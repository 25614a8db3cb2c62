"""Run user-supplied SQL against named DataFrames."""

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, statement: str, tables: dict[str, DataFrame]
) -> DataFrame:
    """Register each table as a session-scoped temporary view under its name, then run the statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
