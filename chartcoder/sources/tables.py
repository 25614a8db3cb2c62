"""Schemas and deduplication keys for the input tables."""

from pyspark.sql import DataFrame, SparkSession

_CODE_SCHEMA = (
    "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string"
)

SCHEMAS = {
    "note_events": (
        "row_id bigint, subject_id bigint, hadm_id bigint, chartdate string, charttime string, storetime string, "
        "category string, description string, text string"
    ),
    "diagnoses_icd": _CODE_SCHEMA,
    "procedures_icd": _CODE_SCHEMA,
    "csv_uploads": "file_id bigint, kind string, content string",
    "stored_examples": "example_id bigint, split string, token_list string, label_list string",
    "saved_predictions": "example_id bigint, model string, top_labels array<int>",
    "logged_scores": (
        "example_id bigint, model string, split string, batch_id bigint, logits array<float>, true_labels array<int>"
    ),
    "batch_log": (
        "run_id bigint, model string, epoch int, split string, batch_no int, batch_size int, loss double, "
        "accuracy double, micro_f1 double, macro_f1 double, micro_auc double, example_auc double, logged_at timestamp"
    ),
    "saved_vocab": "word string, token_index bigint, vector array<float>",
    "saved_labels": "code string, label_index bigint",
    "saved_weights": "model string, tensor string, shape array<int>, weights array<float>",
}

# Sources have at-least-once delivery, so rows that match on these keys are duplicates.
NOTE_KEY = ["row_id"]
SCORE_KEY = ["example_id", "model"]
LOG_KEY = ["run_id", "model", "epoch", "split", "batch_no"]


def column_names(table_name: str) -> tuple[str, ...]:
    return tuple(field.split()[0] for field in SCHEMAS[table_name].split(","))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
