"""Model weights: initialization, and conversion to and from the ``(model, tensor, shape, weights)`` table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.models.networks import Layout, Tensors, get_network
from chartcoder.settings import MODEL_SEED, Settings
from chartcoder.sources.tables import SCHEMAS

UNKNOWN_VECTOR = "unknown_vector"

# Every task holds a full model in memory. Model size scales with the code system rather than the corpus: the default
# limit allows more than 150,000 codes, while ICD-9 has fewer than 20,000.
MODEL_SIZE_LIMIT_KEY = "spark.chartcoder.maxModelValues"
DEFAULT_MODEL_SIZE_LIMIT = 2**24


@dataclass(frozen=True)
class Model:
    """The tensors of one network, including its frozen embedding for unknown words."""

    name: str
    tensors: Tensors

    @property
    def n_labels(self) -> int:
        return len(self.tensors["output_bias"])

    def in_double_precision(self) -> Tensors:
        return {
            name: values.astype(np.float64) for name, values in self.tensors.items()
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "model": [self.name] * len(self.tensors),
            "tensor": list(self.tensors),
            "shape": [values.shape for values in self.tensors.values()],
            "weights": [
                values.astype(np.float32).ravel() for values in self.tensors.values()
            ],
        }
        return spark.createDataFrame(
            pa.table(columns), SCHEMAS["saved_weights"]
        ).coalesce(1)


def _get_validated_layout(
    name: str, dimensions: int, n_labels: int, settings: Settings
) -> Layout:
    layout_args = (
        getattr(settings, setting) for setting in get_network(name).layout_settings
    )
    layout = get_network(name).layout(dimensions, n_labels, *layout_args)
    spark = SparkSession.getActiveSession()
    limit = (
        int(spark.conf.get(MODEL_SIZE_LIMIT_KEY, str(DEFAULT_MODEL_SIZE_LIMIT)))
        if spark
        else DEFAULT_MODEL_SIZE_LIMIT
    )
    if sum(math.prod(shape) for shape, _ in layout.values()) > limit:
        raise ValueError(
            f"{n_labels} labels are too many for model {name}; check the codes, or raise {MODEL_SIZE_LIMIT_KEY}"
        )
    return layout


def init_random_model(
    name: str,
    unknown_vector: np.ndarray,
    n_labels: int,
    seed: int = MODEL_SEED,
    settings: Settings = Settings(),
) -> Model:
    """Return a randomly initialized single-precision model."""
    rng = np.random.default_rng(seed)
    layout = _get_validated_layout(name, len(unknown_vector), n_labels, settings)
    tensors = {
        tensor: rng.uniform(-bound, bound, shape)
        for tensor, (shape, bound) in layout.items()
    }
    tensors[UNKNOWN_VECTOR] = unknown_vector
    return Model(
        name, {tensor: values.astype(np.float32) for tensor, values in tensors.items()}
    )


def collect_tensors(
    weights_df: DataFrame, shapes: dict[str, dict[str, tuple[int, ...]]]
) -> dict[str, Tensors]:
    """Collect each model's tensors listed in ``shapes``, raising ``ValueError`` on a missing tensor or shape mismatch."""
    max_size = max(
        math.prod(shape)
        for model_shapes in shapes.values()
        for shape in model_shapes.values()
    )
    tensor_names = sorted(
        {tensor for model_shapes in shapes.values() for tensor in model_shapes}
    )
    # Slicing to max_size + 1 values bounds the data collected to the driver while still detecting oversized tensors.
    arrow_table = (
        weights_df.filter(
            F.col("model").isin(list(shapes)) & F.col("tensor").isin(tensor_names)
        )
        .withColumn("weights", F.slice("weights", 1, max_size + 1))
        .toArrow()
    )
    row_by_key = {
        key: row
        for row, key in enumerate(
            zip(arrow_table["model"].to_pylist(), arrow_table["tensor"].to_pylist())
        )
    }

    def read_tensor(model: str, tensor: str, shape: tuple[int, ...]) -> np.ndarray:
        if (model, tensor) not in row_by_key:
            raise ValueError(f"model {model} has no saved tensor {tensor}")
        row = row_by_key[model, tensor]
        saved_shape = tuple(arrow_table["shape"][row].as_py())
        values = arrow_table["weights"][row].values.to_numpy()
        if saved_shape != shape:
            raise ValueError(
                f"{model}.{tensor} has shape {saved_shape}, but the vocabulary and labels need {shape}"
            )
        if len(values) != math.prod(shape):
            raise ValueError(
                f"the number of values in {model}.{tensor} does not match its shape {shape}"
            )
        return values.reshape(shape)

    return {
        model: {
            tensor: read_tensor(model, tensor, shape)
            for tensor, shape in model_shapes.items()
        }
        for model, model_shapes in shapes.items()
    }


def load_models(
    weights_df: DataFrame,
    names: Sequence[str],
    dimensions: int,
    n_labels: int,
    settings: Settings = Settings(),
) -> list[Model]:
    """Load the named models, validating their shapes against the settings, embedding size and number of labels."""
    shapes = {
        name: {
            tensor: shape
            for tensor, (shape, _) in _get_validated_layout(
                name, dimensions, n_labels, settings
            ).items()
        }
        | {UNKNOWN_VECTOR: (dimensions,)}
        for name in names
    }
    return [
        Model(name, tensors)
        for name, tensors in collect_tensors(weights_df, shapes).items()
    ]


def load_unknown_vector(
    weights_df: DataFrame, model: str, dimensions: int
) -> np.ndarray:
    return collect_tensors(weights_df, {model: {UNKNOWN_VECTOR: (dimensions,)}})[model][
        UNKNOWN_VECTOR
    ]
