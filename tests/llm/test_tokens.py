"""Test token counts and token stores against the reference tokenizer."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelftally.llm.common.text import Texts
from shelftally.llm.tokens.counts import count_tokens
from shelftally.llm.tokens.fragments import FragmentTokenizer
from shelftally.llm.tokens.store import TokenStore, write_token_store
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows

ROWS = [
    *((7 * n % 40 - 5, generate_text(n, 5 * n)) for n in range(40)),
    *make_edge_case_rows(),
    *[
        (500, "twice"),
        (500, "twice"),
        (500, "another text"),
        (None, "no id"),
        (None, None),
    ],
]
EDGE_CASE_FRAGMENTS = [*"aZsé'.,1< \n  \u0085\x1ć̸Σ漢", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def fragment_tokenizer(tokenizer_file) -> FragmentTokenizer:
    return FragmentTokenizer(tokenizer_file)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        max_size=3,
    )
)
def test_fragment_tokens_match_full_text_tokens(fragment_tokenizer, texts):
    def encode_fragment(fragment):
        return np.array(fragment_tokenizer.ids(fragment), "<u2").tobytes()

    assert fragment_tokenizer.cuts_words
    batch = Texts.of(pa.array(texts, pa.string()))
    distinct_encodings, indices, offsets = fragment_tokenizer.convert(
        batch, encode_fragment
    )
    encoded_fragments = distinct_encodings.take(indices).to_pylist()
    encoded_texts = [
        b"".join(encoded_fragments[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    expected = [encode_text(fragment_tokenizer.library, text) for text in texts]
    assert [
        np.frombuffer(token_bytes, "<u2").tolist() for token_bytes in encoded_texts
    ] == expected


def test_latin_characters_match_reference_tokenizer(fragment_tokenizer):
    for word in (
        f"{prefix}a{chr(code_point)}"
        for code_point in range(0x180)
        for prefix in ("", " ")
    ):
        assert fragment_tokenizer.ids(word) == encode_text(
            fragment_tokenizer.library, word
        )


def compute_expected_counts(tokenizer_file: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        (doc_id, len((text or "").encode()), len(encode_text(tokenizer, text)))
        for doc_id, text, *_ in ROWS
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_token_counts_match_reference_tokenizer(
    spark_at_scale, tokenizer_file, broadcast_bytes
):
    counts_df = count_tokens(
        create_documents_df(spark_at_scale, ROWS), tokenizer_file, broadcast_bytes
    )
    assert_same_rows(counts_df, compute_expected_counts(tokenizer_file))


def test_unsupported_pre_tokenizer_falls_back_to_full_text(spark, tmp_path):
    config = json.loads(
        (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert not FragmentTokenizer(str(path)).cuts_words
    assert_same_rows(
        count_tokens(create_documents_df(spark, ROWS), str(path)),
        compute_expected_counts(str(path)),
    )


def test_token_store_writes_all_rows_in_order_and_fetches_by_key(
    spark_at_scale, tokenizer_file, tmp_path
):
    spark = spark_at_scale
    store_dir = tmp_path / "a store"
    write_token_store(
        create_documents_df(spark, ROWS),
        2,
        str(store_dir),
        tokenizer_file,
        keys_per_part=2,
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    token_stream = []
    expected = []
    for doc_id, text, *_ in sorted(
        ROWS, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        token_ids = [*encode_text(tokenizer, text), 2]
        copy_index = sum(row[0] == doc_id for row in expected)
        expected.append(
            (
                doc_id,
                copy_index,
                len(token_stream),
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
            )
        )
        token_stream += token_ids
    shards = sorted(store_dir.glob("shards/*.bin"))
    assert len(shards) > 1
    assert (
        np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
        == token_stream
    )

    store = TokenStore.open(spark, str(store_dir))
    unknown_keys_df = spark.range(2000, 4000).selectExpr("id AS doc_id", "0L AS copy")
    fetched_df = store.fetch(store.keys(spark).union(unknown_keys_df))
    assert_same_rows(
        fetched_df.select("doc_id", "copy", "start", "n_tokens", "ids"), expected
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            create_documents_df(spark, ROWS), 2, str(store_dir), tokenizer_file
        )


def test_large_token_ids_use_four_bytes(spark):
    store = write_token_store(create_documents_df(spark, [(1, None)]), end_id=70_000)
    fetched_df = store.fetch(spark.range(3).toDF("doc_id")).select("doc_id", "ids")
    assert_same_rows(fetched_df, [(1, (70_000).to_bytes(4, "little"))])


def test_fetch_from_empty_store_returns_no_rows(spark):
    assert (
        write_token_store(create_documents_df(spark, []), 2)
        .fetch(spark.range(3).toDF("doc_id"))
        .isEmpty()
    )
