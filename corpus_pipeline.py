"""Convert raw documents to token IDs: filter by language, deduplicate, mix sources and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.llm.jaccard import drop_near_duplicates
from chartcoder.llm.language import fit_language_model, identify_languages
from chartcoder.llm.mixing import apply_mix, build_cyclic_weights, plan_mix
from chartcoder.llm.passages import remove_repeated_passages
from chartcoder.llm.queries import (
    MAX_COPIES,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    load_default_tokenizer,
    read_table,
)
from chartcoder.llm.tables import quoted_col, materialise, temporary_tables
from chartcoder.session import ensure_parallelism

MIN_LANGUAGE_SCORE = 0.5


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns plus a ``row`` struct of all columns, avoiding name collisions with operator output."""
    return docs.select(*columns, F.struct(*map(quoted_col, docs.columns)).alias("row"))


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on all input documents with a language label. If there are none, no language is identified.
    """
    scored_df = identify_languages(
        _select_with_row_struct(docs, "text"), fit_language_model(docs)
    )
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Also drops duplicate rows and null IDs."""
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that become empty."""
    deduplicated_df = remove_repeated_passages(
        _select_with_row_struct(docs, "doc_id", "text")
    )
    is_modified = F.col("n_removed_words") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduplicated_df.filter(~is_modified | (F.col("text") != ""))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source, including null, reaches its target weight."""
    return apply_mix(
        docs,
        plan_mix(
            docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token IDs, keeping its ID, language and source. Null text yields no tokens."""
    token_ids = load_default_tokenizer(spark).encode(F.col("text"))
    encoded_df = ensure_parallelism(docs).select(
        "doc_id", "lang", "source", token_ids.alias("token_ids")
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", filter_by_language_score),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is materialized as Parquet; only the last is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as persist_result:
        for _, stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
