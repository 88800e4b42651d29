"""Tests for skewed corpora, where many rows share one id or have a null id."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, md5, size

from shelftally.llm.common.documents import (
    select_keyed_texts,
    skip_consecutive_duplicates,
    join_findings,
    drop_rejected,
)
from shelftally.llm.dedup.passages import remove_repeated_passages
from shelftally.llm.dedup.substrings import remove_repeated_substrings
from shelftally.llm.tokens.fragments import FragmentTokenizer
from shelftally.llm.tokens.store import write_token_store
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_with_same_id_do_not_share_findings(spark, doc_id):
    # Use enough texts to cause collisions in any 32-bit hash.
    docs_df = spark.range(600_000).select(
        lit(doc_id).cast("bigint").alias("doc_id"),
        md5(col("id").cast("string")).alias("text"),
        (col("id") % 2 == 0).alias("junk"),
    )
    keyed_df = select_keyed_texts(docs_df, "junk").select("doc_id", "text_hash", "junk")
    assert drop_rejected(docs_df, keyed_df.filter("junk")).count() == 300_000
    assert (
        join_findings(keyed_df.drop("junk"), keyed_df.filter("junk"))
        .filter("junk")
        .count()
        == 300_000
    )


def test_skewed_id_spans_token_shards_with_consecutive_copy_numbers(spark_at_scale):
    ids = [*range(20), *[20] * 280, *range(21, 41), *[None] * 280]
    rows = [(doc_id, generate_text(n, 5 + n % 40)) for n, doc_id in enumerate(ids)]
    store = write_token_store(create_documents_df(spark_at_scale, rows), end_id=2)
    fetched = sorted(
        store.fetch(store.keys(spark_at_scale)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in fetched] == ids
    assert [row.start for row in fetched] == [
        0,
        *accumulate(row.n_tokens for row in fetched[:-1]),
    ]
    tokenizer = FragmentTokenizer(None).library
    for doc_id in set(ids):
        doc_rows = [row for row in fetched if row.doc_id == doc_id]
        texts = sorted(text for row_id, text in rows if row_id == doc_id)
        assert [row.copy for row in doc_rows] == list(range(len(texts)))
        assert len({row.shard for row in doc_rows}) >= min(len(texts), 3)
        for row, text in zip(doc_rows, texts):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 2]


def test_skips_consecutive_duplicates_across_batches():
    rows = pa.record_batch(
        {"id": [1, 1, 1, 1, 1, 2, 2], "text_hash": [5, 5, 5, 5, 6, 6, 6]}
    )
    batches = [rows[:2], rows[2:2], rows[2:3], rows[3:]]
    assert_same_rows(
        pa.Table.from_batches(skip_consecutive_duplicates(batches)),
        [(1, 5), (1, 6), (2, 6)],
    )


@pytest.mark.parametrize(
    "remove", [remove_repeated_substrings, remove_repeated_passages]
)
def test_result_is_applied_to_every_duplicate_row(spark, remove):
    seen_text = generate_text(1, 80)
    new_text = generate_text(2, 80)
    cleaned_df = remove(
        create_documents_df(
            spark, [(1, seen_text), *[(None, seen_text), (None, new_text)] * 500]
        )
    )
    span_counts_df = cleaned_df.groupBy("doc_id", size("spans")).count()
    assert_same_rows(span_counts_df, [(1, 0, 1), (None, 1, 500), (None, 0, 500)])
