"""Build vocabularies and label dictionaries, and use them to encode and decode array columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chartcoder.functions.arrays import UNKNOWN_ID
from chartcoder.operators.joins import salted_join
from chartcoder.operators.ordering import add_global_row_number
from chartcoder.session import get_broadcast_limit, materialize
from chartcoder.settings import MIN_WORD_COUNT

MISSING_ENTRY = "-"

# A broadcast entry has at most this many bytes of text, plus a 4-byte offset and a 4-byte id.
_MAX_BROADCAST_ENTRY_LENGTH = 120
_BYTES_PER_ENTRY = _MAX_BROADCAST_ENTRY_LENGTH + 8


class _LookupSpec(NamedTuple):
    """The key column, value column and default value (for missing keys) of a lookup."""

    source: str
    target: str
    default: int | str | None


@dataclass(frozen=True)
class Dictionary:
    """A one-to-one mapping between the strings in column ``entry`` and the integer ids in column ``index``.

    A dictionary can be of any size. Its head, the entries with the lowest ids that are guaranteed to fit the
    broadcast limit, is looked up map-side without a shuffle. Only items missing from the head are joined to the
    tail. Word ids are assigned by descending frequency, so these are a small fraction of any text.
    """

    table: DataFrame
    entry: str
    index: str

    @classmethod
    def of_words(cls, table: DataFrame) -> Dictionary:
        return cls(table, "word", "token_id")

    @classmethod
    def of_codes(cls, table: DataFrame) -> Dictionary:
        return cls(table, "code", "label_id")

    @property
    def pairs(self) -> DataFrame:
        return self.table.select(self.entry, self.index)

    @cached_property
    def size(self) -> int:
        return self.table.count()

    def checksum(self) -> int | None:
        """Return a hash that changes whenever an entry is added, removed or assigned a different id."""
        return self.table.agg(F.bit_xor(F.xxhash64(self.entry, self.index))).first()[0]

    def check(self) -> None:
        """Raise ``ValueError`` unless entries and ids map one-to-one."""
        counts = self.table.agg(
            F.count("*"), F.count_distinct(self.entry), F.count_distinct(self.index)
        ).first()
        if len(set(counts)) > 1:
            raise ValueError(
                f"{self.entry} and {self.index} do not pair one to one: "
                f"{counts[0]} rows have {counts[1]} different entries and {counts[2]} different numbers"
            )

    def encode(
        self, df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        """Encode the array ``input_col`` as ids in ``output_col``, -1 if unknown. ``keys`` must identify a row."""
        return self._translate(
            df,
            keys,
            input_col,
            output_col,
            _LookupSpec(self.entry, self.index, UNKNOWN_ID),
        )

    def decode(
        self, df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        """Decode the id array ``input_col`` into ``output_col``, ``-`` if unknown. ``keys`` must identify a row."""
        return self._translate(
            df,
            keys,
            input_col,
            output_col,
            _LookupSpec(self.index, self.entry, MISSING_ENTRY),
        )

    @cached_property
    def _in_head(self) -> Column:
        capacity = get_broadcast_limit(self.table.sparkSession) // _BYTES_PER_ENTRY
        return F.col(self.index).between(0, capacity - 1) & (
            F.octet_length(self.entry) <= _MAX_BROADCAST_ENTRY_LENGTH
        )

    @cached_property
    def _head(self) -> Broadcast[pa.Table]:
        return self.table.sparkSession.sparkContext.broadcast(
            self.pairs.where(self._in_head).toArrow()
        )

    @cached_property
    def _tail(self) -> DataFrame | None:
        return (
            None
            if self._head.value.num_rows == self.size
            else self.pairs.where(~self._in_head)
        )

    def _from_head(self, input_col: str, spec: _LookupSpec) -> Column:
        head, (source, target, default) = self._head, spec

        # Spark map lookups are linear scans, so each task indexes the head once and does vectorized batch lookups.
        @F.arrow_udf(ArrayType(self.table.schema[target].dataType))
        def look_up(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            source_index = pd.Index(head.value[source].to_numpy())
            targets = head.value[target].combine_chunks()
            for batch in batches:
                items = batch.values.dictionary_encode()
                positions = source_index.get_indexer(
                    items.dictionary.to_numpy(zero_copy_only=False)
                )
                values = targets.take(pa.array(positions, mask=positions < 0)).take(
                    items.indices
                )
                yield pa.ListArray.from_arrays(
                    batch.offsets, values.fill_null(default), mask=batch.is_null()
                )

        return look_up(input_col)

    def _translate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        input_col: str,
        output_col: str,
        spec: _LookupSpec,
    ) -> DataFrame:
        if self._tail is None:
            return df.withColumn(output_col, self._from_head(input_col, spec))
        source, target, default = spec
        head_results = materialize(
            df.withColumn(
                "_found", self._from_head(input_col, spec._replace(default=None))
            )
        )
        head_misses = F.array_compact(
            F.zip_with(
                input_col, "_found", lambda item, value: F.when(value.isNull(), item)
            )
        )
        unresolved_items = head_results.select(
            *keys, F.explode(F.array_distinct(head_misses)).alias(source)
        )
        tail_results = (
            salted_join(unresolved_items, self._tail, source)
            .groupBy(*keys)
            .agg(
                F.map_from_entries(F.collect_list(F.struct(source, target))).alias(
                    "_tail"
                )
            )
        )
        resolved = F.zip_with(
            input_col,
            "_found",
            lambda item, value: F.coalesce(
                value, F.try_element_at("_tail", item), F.lit(default)
            ),
        )
        return (
            head_results.join(tail_results, list(keys), "left")
            .withColumn(output_col, resolved)
            .drop("_found", "_tail")
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` in the ``tokens`` column. Supports streaming."""
    return (
        texts.select(F.explode("tokens").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )


def get_frequent_words(texts: DataFrame, min_count: int = MIN_WORD_COUNT) -> DataFrame:
    return count_words(texts).where(F.col("n") >= min_count)


def assign_word_ids(word_counts: DataFrame) -> Dictionary:
    """Assign word ids from 1 by descending frequency. Id 0 is reserved for padding."""
    indexed = add_global_row_number(word_counts, [F.desc("n"), "word"], "token_id")
    return Dictionary.of_words(
        indexed.select(
            "word", F.col("token_id").cast("int"), *word_counts.drop("word").columns
        )
    )


def build_vocabulary(texts: DataFrame, min_count: int = MIN_WORD_COUNT) -> Dictionary:
    """Build a vocabulary of the words that occur at least ``min_count`` times, with their counts ``n``."""
    return assign_word_ids(get_frequent_words(texts, min_count))


def build_label_dictionary(codes: DataFrame) -> Dictionary:
    """Assign label ids from 0 in code order from ``(hadm_id, code)`` rows, and count the admissions per code."""
    code_counts = codes.groupBy("code").agg(
        F.count_distinct("hadm_id").alias("n_admissions")
    )
    indexed = add_global_row_number(code_counts, ["code"], "label_id", start=0)
    return Dictionary.of_codes(
        indexed.select("code", F.col("label_id").cast("int"), "n_admissions")
    )


def extend_dictionary(
    saved: Dictionary, entries: DataFrame, first_new_index: int
) -> Dictionary:
    """Append the distinct ``entries`` missing from ``saved``, flagged ``is_new``. Existing ids are preserved."""
    new_entries = entries.select(saved.entry).join(
        saved.pairs, saved.entry, "left_anti"
    )
    indexed = add_global_row_number(
        new_entries, [saved.entry], saved.index, first_new_index
    )
    table = saved.pairs.withColumn("is_new", F.lit(False)).unionByName(
        indexed.select(
            saved.entry, F.col(saved.index).cast("int"), F.lit(True).alias("is_new")
        )
    )
    return Dictionary(table, saved.entry, saved.index)
