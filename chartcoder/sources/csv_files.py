"""Read and write CSV files of notes and code assignments."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartcoder.session import default_settings, ensure_parallelism
from chartcoder.sources import files
from chartcoder.sources.csv_records import read_records
from chartcoder.sources.tables import column_names

NOTE_COLUMNS = column_names("note_events")
CODE_COLUMNS = column_names("diagnoses_icd")
COLUMNS_BY_KIND = {
    "notes": NOTE_COLUMNS,
    "diagnoses": CODE_COLUMNS,
    "procedures": CODE_COLUMNS,
}

MAX_RECORD_BYTES = 2**25

# Quoted fields may contain commas, line breaks and doubled quotes; backslash is not an escape character.
# With the default charToEscapeQuoteEscaping, the parser drops NUL characters that appear near a quote.
_QUOTING = {"quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"'}
_READ_OPTIONS = _QUOTING | {
    "header": "true",
    "multiLine": "true",
    "recursiveFileLookup": "true",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    keep_empty: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the given columns as raw strings from a CSV file, or from all files under a directory.

    All files must have the same single-line header. Header names are matched case-insensitively, and other columns
    are ignored. Lines end with LF or CRLF; both are preserved inside quotes. A quote is special only at the start of
    a field, so one in the middle of an unquoted value is read literally. Short records are padded with nulls and
    extra fields are dropped. Empty fields are null, unless they are quoted and ``keep_empty`` is set.

    Large files are split across tasks, which does not affect the result. The files are parsed once, eagerly. The
    call raises if a quoted field is unterminated or a record exceeds ``max_record_bytes``.
    """
    return read_records(
        spark,
        path,
        _read_header(spark, path, columns),
        columns,
        keep_empty,
        max_record_bytes,
    )


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV to a new directory so that every value round-trips through ``read_csv`` with ``keep_empty``."""
    df.write.csv(
        output_dir,
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTING,
    )


def write_uploads(uploads_df: DataFrame, landing_dir: str) -> None:
    """Write each ``(file_id, kind, content)`` row to its own file under a new directory, from the executors."""
    ensure_parallelism(
        uploads_df.select("kind", "file_id", "content")
    ).write.partitionBy("kind", "file_id").text(landing_dir)


def read_uploads(spark: SparkSession, landing_dir: str, kind: str) -> DataFrame:
    """Read the uploaded files of one kind, adding ``file_id`` and a ``record_no`` that increases within each file."""
    columns = COLUMNS_BY_KIND[kind]
    path = f"{landing_dir}/kind={kind}"
    if files.exists(spark, path):
        records_df = _read_multiline_csv(
            spark, path, _read_header(spark, path, columns)
        )
        file_id = F.regexp_extract("_metadata.file_path", r"/file_id=(-?\d+)/[^/]+$", 1)
    else:
        records_df = spark.createDataFrame([], _string_schema(columns))
        file_id = F.lit(None)
    # Each file is read sequentially by a single task, so the generated IDs follow record order.
    record_no = F.monotonically_increasing_id()
    return records_df.select(
        file_id.cast("long").alias("file_id"), *columns, record_no.alias("record_no")
    )


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def _read_header(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> list[str]:
    lines_df = spark.read.text(files.find_first_data_file(spark, path), lineSep="\n")
    [line] = lines_df.select(F.rtrim("value", F.lit("\r")).alias("line")).filter(
        F.col("line") != ""
    ).first() or [""]
    if "\r" in line:
        raise ValueError(
            f"the lines of the CSV files in {path} must end with LF or CR LF"
        )
    header = next(csv.reader([line.lower()]))
    if missing := [name for name in required_columns if name not in header]:
        raise ValueError(
            f"the CSV header in {path} lacks the column(s) {', '.join(missing)}"
        )
    return header


def _read_multiline_csv(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    # With enforceSchema disabled, each task validates its files' headers and fails naming any mismatched file.
    options = _READ_OPTIONS | {"enforceSchema": False}
    # Cap file listing parallelism; by default Spark launches one task per directory.
    with default_settings(
        spark, {_LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}
    ):
        return spark.read.csv(path, _string_schema(header), **options)
