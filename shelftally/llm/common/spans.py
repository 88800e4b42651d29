"""Utilities for merging byte ranges and removing them from texts."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelftally.llm.common.documents import ROW_KEY, broadcast_if_small
from shelftally.llm.common.text import iter_text_blocks

_BLOCK_BYTES = 4 * 2**20


def merge_spans(ranges_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` ranges into sorted ``spans`` per row key."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    span_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    return (
        ranges_df.withColumn("opening", span_start)
        .select(*ROW_KEY, F.max("opening").over(window).alias("start"), "end")
        .groupBy(*ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def remove_spans(texts_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Join materialized findings to keyed texts and remove the bytes covered by ``spans``.

    Return the findings, the original size (``n_bytes``) and the remaining bytes (``kept``).
    Texts without findings get an empty ``spans`` array.
    """
    joined_df = texts_df.join(broadcast_if_small(findings_df), ROW_KEY, "left").drop(
        *ROW_KEY
    )
    joined_df = joined_df.withColumn("spans", coalesce("spans", array()))
    schema = StructType(list(joined_df.drop("text").schema)).add("n_bytes", "long")
    return joined_df.mapInArrow(
        _remove_spans_from_batches, schema.add("kept", "binary")
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        texts = block["text"].cast(pa.binary())
        cleaned_texts = []
        for text, spans in zip(texts.to_pylist(), block["spans"].to_pylist()):
            gap_starts = [0, *(span["end"] for span in spans)]
            gap_ends = [*(span["start"] for span in spans), len(text)]
            cleaned_texts.append(
                b"".join(text[start:end] for start, end in zip(gap_starts, gap_ends))
            )
        sizes = pc.binary_length(texts).cast(pa.int64())
        result = block.drop_columns(["text"]).append_column("n_bytes", sizes)
        yield result.append_column("kept", pa.array(cleaned_texts, pa.binary()))
