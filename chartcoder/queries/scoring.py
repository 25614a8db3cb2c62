"""Queries that run inference with the saved models on stored examples and raw notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.functions.scores import logit_to_probability
from chartcoder.models.baseline import frequency_metrics
from chartcoder.models.networks import CNN, GRU, LSTM, MODEL_NAMES
from chartcoder.models.scoring import score
from chartcoder.operators import diagnostics
from chartcoder.operators.metrics import explode_logits
from chartcoder.operators.sequences import EXAMPLE_KEY
from chartcoder.plans.train import evaluate_models
from chartcoder.queries.inputs import Inputs
from chartcoder.session import materialize
from chartcoder.sources.store import TableStore


def _predict_probabilities(inputs: Inputs, model: str) -> DataFrame:
    sequences = inputs.vectors.attach(inputs.sequences, EXAMPLE_KEY)
    label_logits = explode_logits(
        score(sequences, inputs.models([model]), inputs.vectors, EXAMPLE_KEY),
        EXAMPLE_KEY,
    )
    return label_logits.select(
        "example_id",
        "label_index",
        logit_to_probability(F.col("logit")).alias("probability"),
    )


def score_cnn_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict label probabilities for each stored example using the CNN with attention."""
    return _predict_probabilities(Inputs(spark, data_dir), CNN)


def score_bigru(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict label probabilities for each stored example using the bidirectional GRU."""
    return _predict_probabilities(Inputs(spark, data_dir), GRU)


def score_lstm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict label probabilities for each stored example using the LSTM."""
    return _predict_probabilities(Inputs(spark, data_dir), LSTM)


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's test loss, accuracy, F1 and AUC, and write its top five labels per example."""
    inputs = Inputs(spark, data_dir)
    sequences = inputs.vectors.attach(inputs.test_sequences, EXAMPLE_KEY)
    return evaluate_models(
        TableStore.scratch(spark, "evaluation"),
        sequences,
        inputs.models(MODEL_NAMES),
        inputs.vectors,
    )


def frequency_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out metrics for a baseline that always predicts the most frequent training labels."""
    inputs = Inputs(spark, data_dir)
    example_labels = materialize(inputs.sequences.select("split", "label_ids"))
    return frequency_metrics(example_labels, inputs.labels)


def metrics_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's test metrics by sequence length to show the effect of short notes and truncation."""
    inputs = Inputs(spark, data_dir)
    sequences = inputs.vectors.attach(
        inputs.test_sequences, EXAMPLE_KEY
    ).withColumnRenamed("label_ids", "true_labels")
    scores = score(
        sequences,
        inputs.models(MODEL_NAMES),
        inputs.vectors,
        ["seq_length", "true_labels"],
    )
    return diagnostics.metrics_by_length(scores, ["model"])


def code_new_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five suggested codes for every discharge summary."""
    inputs = Inputs(spark, data_dir)
    return TableStore.scratch(spark, "coding").write(
        "suggestions", inputs.coder.suggest(inputs.distinct_summaries)
    )


def attention_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in each summary with the highest attention weights for each suggested code."""
    inputs = Inputs(spark, data_dir)
    return inputs.coder.evidence(inputs.distinct_summaries)


def audit_assigned_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each admission's assigned codes with the codes predicted from its discharge summary."""
    inputs = Inputs(spark, data_dir)
    return inputs.coder.audit(inputs.examples)
