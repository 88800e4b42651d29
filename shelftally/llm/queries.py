"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from shelftally.llm.decontamination.search import flag_leaks
from shelftally.llm.dedup.near_copies import SimilarityConfig, cluster_near_duplicates
from shelftally.llm.dedup.passages import remove_repeated_passages
from shelftally.llm.dedup.substrings import remove_repeated_substrings
from shelftally.llm.licenses.scan import scan_licenses
from shelftally.llm.lm.model import train_language_model
from shelftally.llm.mixing import mix_sources, cyclic_weights
from shelftally.llm.quality.outliers import evaluate_quality
from shelftally.llm.tokens.counts import count_tokens
from shelftally.llm.tokens.store import TokenStore, write_token_store

EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_table(spark, folder))


def read_document_checksums(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Fetch every document through the store's index and return its location and checksum."""
    docs = store.fetch(store.keys(spark))
    checksum = crc32("ids").alias("ids_crc32")
    return docs.select("doc_id", "start", "n_tokens", checksum, "copy")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, and read each back by its key."""
    return read_document_checksums(
        spark, write_token_store(read_table(spark, folder), EOS_TOKEN_ID)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's contribution to a weighted source mix the size of the corpus."""
    return mix_sources(read_table(spark, folder), cyclic_weights(SOURCE_WEIGHTS)).drop(
        "budget"
    )


def _removal_summary_columns(cleaned_text_col: str) -> list[Column]:
    return [
        col("doc_id"),
        col("n_bytes"),
        (col("n_bytes") - octet_length(cleaned_text_col)).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(cleaned_text_col, 256).alias("kept_sha256"),
    ]


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and summarize the removals per document."""
    return remove_repeated_substrings(read_table(spark, folder)).select(
        *_removal_summary_columns("kept")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using three-word shingles."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return cluster_near_duplicates(read_table(spark, folder), config).drop("text_hash")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_table(spark, folder))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicate 50-word passages and report removals and their sources per document."""
    cleaned = remove_repeated_passages(read_table(spark, folder))
    return cleaned.select(*_removal_summary_columns("text"), "copied_from")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items that each document contains."""
    return flag_leaks(read_table(spark, folder), read_table(spark, folder, "benchmark"))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it is typical prose for its language/source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(read_table(spark, folder))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with 20% of the documents held out, then score all documents."""
    docs = read_table(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = train_language_model(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )
