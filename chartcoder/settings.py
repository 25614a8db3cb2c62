"""User-configurable run settings and the fixed constants that determine a run's results."""

from dataclasses import asdict, dataclass

# Note category used for examples, minimum word frequency, dataset split fractions and decision threshold.
SUMMARY_CATEGORY = "Discharge summary"
MIN_WORD_COUNT = 3
SPLIT_FRACTIONS = {"train": 0.8, "test": 0.1, "valid": 0.1}
SPLITS = tuple(SPLIT_FRACTIONS)
THRESHOLD = 0.2

# Random seeds: one for the dataset split, one for weight initialization and batch order.
SPLIT_SEED = 41
MODEL_SEED = 1

# Default values for the configurable settings.
EMBEDDING_SIZE = 100
BATCH_SIZE = 32
EPOCHS = 10
PATIENCE = 2
MAX_LENGTH = 1000
TOP_K = 5
REPORT_SAMPLES = 5
ALL_SAMPLES = -1
MAX_SHARDS = 32
SHARD_SIZE = 1024
N_FILTERS = 50
KERNEL_WIDTH = 3


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run. All must be positive, except that ``report_samples`` may be 0, or -1 for all.

    Up to ``max_shards`` shards train in parallel, and their weights are averaged after at most about ``shard_size``
    examples each. Both affect the trained model, so they are run settings and are never derived from cluster size.
    """

    embedding_size: int = EMBEDDING_SIZE
    batch_size: int = BATCH_SIZE
    epochs: int = EPOCHS
    patience: int = PATIENCE
    max_length: int = MAX_LENGTH
    top_k: int = TOP_K
    report_samples: int = REPORT_SAMPLES
    max_shards: int = MAX_SHARDS
    shard_size: int = SHARD_SIZE
    filters: int = N_FILTERS
    kernel_width: int = KERNEL_WIDTH

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            min_value = ALL_SAMPLES if name == "report_samples" else 1
            if value < min_value:
                raise ValueError(f"{name} must be at least {min_value}, not {value}")
