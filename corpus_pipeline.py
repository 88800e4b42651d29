"""Build indexed token shards from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All
stages except the last return document rows with the input schema unchanged. Empty input produces
empty output; see each operator's docstring for how it handles nulls and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftally.llm.common.workspace import Workspace, materialize
from shelftally.llm.decontamination.search import drop_leaks
from shelftally.llm.dedup.near_copies import drop_near_duplicates
from shelftally.llm.mixing import sample_documents, cyclic_weights
from shelftally.llm.quality.outliers import drop_low_quality
from shelftally.llm.queries import (
    EOS_TOKEN_ID,
    SOURCE_WEIGHTS,
    read_document_checksums,
    read_table,
)
from shelftally.llm.tokens.store import write_token_store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights."""
    return sample_documents(docs, cyclic_weights(SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as token ids, then read it back and return its location and checksum."""
    return read_document_checksums(
        spark, write_token_store(docs, EOS_TOKEN_ID, output_dir)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages.

    The token store is written to ``output_dir``, which must not exist yet, or to the shared
    directory by default.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    previous_outputs = []
    with Workspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir, output_dir))
