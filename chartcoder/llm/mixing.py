"""Mix sources to target weights by balanced sampling, using the cube method (Deville and Tillé, Biometrika, 2004).

A source with a sampling rate of 1.4 gives each document one guaranteed copy, and a second with probability 0.4.
Independent draws would miss the target by the size of the longest documents. The flight phase instead updates the
inclusion probabilities at random, preserving their expected values and the source's word and document totals,
until nearly all are 0 or 1. The landing phase rounds the few that remain.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcoder.llm.tables import (
    quoted_col,
    broadcast_if_small,
    deduplicate_by_id,
    materialise,
    temporary_tables,
)
from chartcoder.llm.texts import WORD_PATTERN
from chartcoder.operators.ordering import add_global_row_number
from chartcoder.session import ensure_parallelism

BLOCK_DOCUMENTS = 2048

# The landing phase enumerates every possible rounding of up to this many documents per source.
LANDING_DOCUMENTS = 16

# In the landing phase, an error of one document costs as much as this fraction of an average document's words.
_DOCUMENT_COST = 0.01
_TOLERANCE = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, max_fractional: int
) -> np.ndarray:
    """Move all but at most ``max_fractional`` probabilities to 0 or 1, preserving their sum and size-weighted sum.

    The two constraints leave three documents one degree of freedom, so disjoint triples are all updated at once.
    """
    probs, order = probs.copy(), rng.permutation(len(probs))
    while True:
        order = order[(probs[order] > 0) & (probs[order] < 1)]
        n_triples = min(len(order) // 3, len(order) - max_fractional)
        if n_triples <= 0:
            return probs
        triples = order[: 3 * n_triples].reshape(-1, 3)
        current = probs[triples]
        direction = np.cross(np.ones(3), sizes[triples])
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        # Choose forward or backward with probabilities that make the expected step zero.
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining fractional probabilities to minimise the error in the totals, breaking ties at random."""
    fractional = rng.permutation(np.flatnonzero((probs > 0) & (probs < 1)))
    if not len(fractional):
        return probs
    word_errors = np.array([-probs[fractional] @ sizes[fractional]])
    document_errors = np.array([-probs[fractional].sum()])
    for size in sizes[fractional]:
        word_errors = np.concatenate([word_errors, word_errors + size])
        document_errors = np.concatenate([document_errors, document_errors + 1])
    best_mask = np.argmin(
        np.abs(word_errors) / max(sizes[fractional].mean(), 1)
        + _DOCUMENT_COST * document_errors**2
    )
    rounded = probs.copy()
    rounded[fractional] = best_mask >> np.arange(len(fractional)) & 1
    return rounded


def _balance_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("id")
    sizes = block["size"].to_numpy()
    rng = np.random.default_rng(block["block"][0].as_py() % 2**64)
    probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng, LANDING_DOCUMENTS)
    if block["n_blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes, rng)
    return block.drop_columns(["block", "chance"]).append_column(
        "chance", pa.array(probs)
    )


def _draw_balanced_sample(
    units: DataFrame, block_documents: int, seed: int
) -> DataFrame:
    """Resolve each unit's ``chance`` to 0 or 1, regrouping a source's unresolved units into fewer blocks each round."""
    is_fractional = (F.col("chance") > 0) & (F.col("chance") < 1)
    resolved_dfs = []
    for level in count():
        bucket = F.pmod(F.xxhash64("id", F.lit(seed), F.lit(level)), F.col("n_blocks"))
        block_key = F.xxhash64(
            "source", F.isnull("source"), bucket, F.lit(seed), F.lit(level)
        )
        balanced = materialise(
            units.withColumn("block", block_key)
            .groupBy("block")
            .applyInArrow(_balance_block, units.schema)
        )
        resolved_dfs.append(balanced.filter(~is_fractional))
        next_n_blocks = F.ceil(F.col("n_blocks") * LANDING_DOCUMENTS / block_documents)
        units = balanced.filter(is_fractional).withColumn("n_blocks", next_n_blocks)
        if units.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs)


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the budget by ``weight``, redistributing any excess over ``max_copies`` times ``source_size``."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        prev_n_capped = n_capped
        words_per_weight = max(
            words_per_weight,
            (budget * total_words - (capped_words or 0)) / uncapped_weight,
        )


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Build a weights table by repeating ``cycle`` over the sources, sorted by code point with nulls last."""
    sources = docs.select(
        quoted_col(source_column).cast("string").alias("source")
    ).distinct()
    ranked = add_global_row_number(
        sources, [F.asc_nulls_last("source")], "rank", start=0
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that the sources split ``budget`` times the total word count by weight.

    ``weights`` has the columns ``source`` and ``weight``. Returns the id, ``size`` (word count), ``source_size``,
    ``target`` (the source's target word count) and ``copies``, at most ``max_copies``. Sources of any size are
    balanced in blocks of about ``block_documents``. The plan depends on the rows and the seed, not on the cluster.
    Only the last ``LANDING_DOCUMENTS`` of each source are rounded to minimise error rather than sampled at random.

    A null text has size 0. A null source is treated as a separate source. Sources with no words or no positive
    weight are not sampled. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    smallest text. Other columns are ignored, and empty input gives an empty result.
    """
    if budget < 0 or max_copies < 1 or block_documents < 2 * LANDING_DOCUMENTS:
        raise ValueError(
            f"need budget >= 0, max_copies >= 1 and block_documents >= {2 * LANDING_DOCUMENTS}"
        )
    selected = docs.select(
        quoted_col(id_column),
        quoted_col(text_column).cast("string"),
        quoted_col(source_column).cast("string"),
    )
    deduplicated = deduplicate_by_id(
        selected.toDF("id", "text", "source"), "id", "text", "source"
    )
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    source_weights = weights.select(
        F.col("source").cast("string"), F.col("weight").cast("double")
    )
    with temporary_tables(docs.sparkSession) as keep_result:
        doc_sizes = materialise(
            ensure_parallelism(deduplicated).select(
                "id", "source", n_words.alias("size")
            )
        )
        by_source = doc_sizes.unionByName(
            source_weights, allowMissingColumns=True
        ).groupBy(F.col("source").alias("name"))
        totals = by_source.agg(
            F.sum("size").alias("source_size"),
            F.ceil(F.count("id") / block_documents).alias("n_blocks"),
            F.greatest(F.max("weight"), F.lit(0.0)).alias("weight"),
        )
        sources = _allocate_source_targets(
            materialise(totals.filter(F.col("n_blocks") > 0)), budget, max_copies
        )
        name_bytes = F.coalesce(F.octet_length("name"), F.lit(0))
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        units = doc_sizes.join(
            broadcast_if_small(sources, name_bytes),
            F.col("source").eqNullSafe(F.col("name")),
        )
        sampled = _draw_balanced_sample(
            units.drop("name", "weight").withColumn("chance", rate - F.floor(rate)),
            block_documents,
            seed,
        )
        copies = (F.floor(rate) + F.col("chance")).cast("int")
        plan = keep_result(
            sampled.select(
                "id", "size", "source_size", "target", copies.alias("copies")
            )
        )
    return plan.withColumnRenamed("id", id_column)


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat each document, with all its columns, according to its ``copies`` in the result of ``plan_mix``."""
    deduplicated = deduplicate_by_id(docs, id_column, text_column, source_column)
    packed = deduplicated.select(
        quoted_col(id_column).alias("id"),
        F.struct(*map(quoted_col, deduplicated.columns)).alias("row"),
    )
    copy_counts = plan.select(quoted_col(id_column).alias("id"), "copies").filter(
        F.col("copies") > 0
    )
    return packed.join(broadcast_if_small(copy_counts), "id").select(
        F.inline(F.array_repeat("row", F.col("copies")))
    )
