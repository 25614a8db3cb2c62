"""Diagnostics for test metrics: patient leakage, calibration and performance by sequence length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartcoder.functions.scores import logit_to_probability
from chartcoder.operators.evaluation import evaluate
from chartcoder.operators.metrics import explode_cells
from chartcoder.session import materialize
from chartcoder.settings import MAX_LENGTH

CALIBRATION_STEP_PCT = 10
LENGTH_BOUNDS = (100, 250, 500, MAX_LENGTH)


def patient_overlap(examples: DataFrame) -> DataFrame:
    """Count each split's examples and patients, and how many are ``shared``: the patient is in the training set.

    Splits are assigned per admission. A readmitted patient's notes and codes tend to be similar, so patient
    overlap causes data leakage that inflates held-out metrics.
    """
    is_shared = F.bool_or(F.col("split") == "train").over(
        Window.partitionBy("subject_id")
    )
    patients = (
        examples.groupBy("subject_id", "split")
        .count()
        .withColumn("is_shared", is_shared)
    )
    return patients.groupBy("split").agg(
        F.sum("count").alias("n_examples"),
        F.count("*").alias("n_patients"),
        F.sum(F.when(F.col("is_shared"), F.col("count")).otherwise(0)).alias(
            "n_shared_examples"
        ),
        F.count_if("is_shared").alias("n_shared_patients"),
    )


def calibration(
    scores: DataFrame, keys: Sequence[str], step_pct: int = CALIBRATION_STEP_PCT
) -> DataFrame:
    """Compute the mean probability and observed positive rate for each probability bin starting at ``from_pct``."""
    cells = explode_cells(scores, keys).withColumn(
        "probability", logit_to_probability(F.col("logit"))
    )
    percent = F.least(F.floor(F.col("probability") * 100), F.lit(99)).cast("int")
    return cells.groupBy(*keys, (percent - percent % step_pct).alias("from_pct")).agg(
        F.count("*").alias("n_cells"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("is_true").cast("int")).alias("true_share"),
    )


def metrics_by_length(
    scores: DataFrame, keys: Sequence[str], bounds: Sequence[int] = LENGTH_BOUNDS
) -> DataFrame:
    """Run ``evaluate`` per ``seq_length`` bucket starting at ``min_length``. The last bucket has truncated texts."""
    lower_bounds = [F.when(F.col("seq_length") >= bound, bound) for bound in bounds]
    return evaluate(
        materialize(
            scores.withColumn("min_length", F.greatest(F.lit(0), *lower_bounds))
        ),
        [*keys, "min_length"],
    )
