"""End-to-end queries that run the operators on full tables, given a SparkSession and a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcoder.llm.bpe import ByteTokenizer, pack_ids
from chartcoder.llm.jaccard import jaccard_classes
from chartcoder.llm.language import fit_language_model, identify_languages
from chartcoder.llm.licences import scan_licences
from chartcoder.llm.mixing import build_cyclic_weights, plan_mix
from chartcoder.llm.neighbours import nearest_neighbours
from chartcoder.llm.passages import remove_repeated_passages
from chartcoder.llm.quality import fit_quality_model, score_quality
from chartcoder.llm.wrappers import extract_main_text
from chartcoder.session import ensure_parallelism
from chartcoder.sources.tables import table_path

RANK_FILE = "byte_bpe_50k.tiktoken"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2
QUERY_EVERY, N_NEIGHBOURS = 20, 20
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> ByteTokenizer:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteTokenizer.from_rank_file(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _is_in_fold(n_folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, build_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )
    sampled_words = F.col("copies") * F.col("size")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, returning each cleaned text and its removed spans."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_in_fold(4, 2).alias("held_out")
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct near-duplicate matches."""
    return jaccard_classes(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = load_default_tokenizer(spark)
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    token_ids = F.col("ids")
    return docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids")).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(pack_ids(token_ids), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, searching the full table."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a fifth of the documents from training."""
    held_out = _is_in_fold(5, 0)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
