"""Row keys for corpus documents, and helpers for joining operator findings back to them."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from shelftally.llm.common.arrays import run_start_mask, columns
from shelftally.operators.joins import fits_broadcast, join_on

# Composite key that identifies rows within an operator. ``id`` is ``doc_id``, or _MAX_ID if null.
ROW_KEY = ["id", "text_hash"]
_MAX_ID = 2**63 - 1


def text_or_empty(text: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(text.cast("string"), lit(""))


def _text_hash(text: Column) -> Column:
    """Hash the text, using 64 bits because many rows may share an id or have a null id."""
    return xxhash64(text_or_empty(text))


def select_keyed_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, the row key, ``text`` (empty if null) and any ``extra_columns``."""
    doc_id = col("doc_id").cast("bigint")
    text = col("text")
    return docs.select(
        doc_id.alias("doc_id"),
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        _text_hash(text).alias("text_hash"),
        text_or_empty(text).alias("text"),
        *extra_columns,
    )


def skip_consecutive_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Skip rows with the same key as the previous row, so duplicates emit nothing downstream."""
    previous_key = None
    for batch in filter(len, batches):
        ids, text_hashes = columns(batch, *ROW_KEY)
        is_new = run_start_mask(ids, text_hashes)
        is_new[0] = (ids[0], text_hashes[0]) != previous_key
        previous_key = ids[-1], text_hashes[-1]
        if is_new.any():
            yield batch if is_new.all() else batch.filter(is_new)


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column`` over all rows, or 0 if there are none."""
    return df.agg(F.sum(column)).first()[0] or 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its measured size allows; otherwise joins shuffle it."""
    return broadcast(df) if fits_broadcast(df) else df


def join_findings(df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left-join materialized findings, which must be unique on ``doc_id`` and ``text_hash``."""
    return join_on(df, broadcast_if_small(findings_df), ["doc_id", "text_hash"], "left")


def drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``rejected_df``, keeping all ``docs`` columns."""
    return _join_on_row_key(docs, rejected_df, "left_anti")


def select_one_per_key(docs: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each id and text in the materialized ``duplicates_df``.

    If duplicates differ in other columns, a hash of the full row breaks the tie deterministically.
    """
    matched_df = _join_on_row_key(docs, duplicates_df, "left_semi").select(
        struct("*").alias("row")
    )
    grouped = matched_df.groupBy("row.doc_id", _text_hash(col("row.text")))
    return grouped.agg(min_by("row", xxhash64(to_json("row"))).alias("row")).select(
        "row.*"
    )


def _join_on_row_key(docs: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    keys_df = broadcast_if_small(
        lookup_df.select("doc_id", "text_hash").distinct().toDF("id", "hash")
    )
    same_text = _text_hash(docs["text"]) == keys_df["hash"]
    return docs.join(keys_df, docs["doc_id"].eqNullSafe(keys_df["id"]) & same_text, how)
