"""Column expressions for id arrays and vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ID = -1
PADDING_ID = 0

# Possessive quantifiers keep the match iterative; with backtracking a long list would overflow the stack.
ID_LIST_PATTERN = r"\A\[ *+(?:-?[0-9]{1,9}+ *+(?:, *+-?[0-9]{1,9}+ *+)*+)?\]\z"


def parse_id_list(text: Column) -> Column:
    """Parse a string such as ``[12, -1, 7]`` into an integer array. Malformed input returns null."""
    return F.when(
        text.rlike(ID_LIST_PATTERN),
        F.from_json(text, "array<int>", {"allowNumericLeadingZeros": "true"}),
    )


def count_unknown(ids: Column | str) -> Column:
    """Count the out-of-vocabulary ids in an array."""
    return F.size(ids) - F.size(F.array_remove(ids, UNKNOWN_ID))


def truncate(items: Column | str, max_length: int) -> Column:
    """Truncate a sequence to the model's maximum input length."""
    return F.slice(items, 1, max_length)


def remap_unknown(ids: Column | str, n_words: int) -> Column:
    """Map out-of-vocabulary ids to their dedicated embedding row, ``n_words + 1``."""
    return F.transform(
        ids, lambda token: F.when(token == UNKNOWN_ID, n_words + 1).otherwise(token)
    )


def pad(ids: Column | str, width: Column) -> Column:
    """Right-pad a sequence to ``width``."""
    return F.concat(ids, F.array_repeat(F.lit(PADDING_ID), width - F.size(ids)))


def multi_hot(label_ids: Column | str, n_labels: int) -> Column:
    """Encode label ids as a multi-hot vector: 1.0 at the index of each label and 0.0 elsewhere."""
    zeros = F.array_repeat(F.lit(0), n_labels)
    return F.transform(
        zeros, lambda _, label: F.array_contains(label_ids, label).cast("float")
    )


def l2_norm(vector: Column | str) -> Column:
    """Compute the L2 norm in double precision."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def vector_to_columns(vector: Column | str, dimensions: int) -> list[Column]:
    """Expand a vector into double columns named ``col0``, ``col1`` and so on."""
    return [
        F.get(vector, index).cast("double").alias(f"col{index}")
        for index in range(dimensions)
    ]
