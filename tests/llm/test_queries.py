"""Test the queries with production settings on sample data, on empty input, and as a pipeline."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelftally.llm import queries
from shelftally.llm.dedup.passages import remove_repeated_passages
from shelftally.llm.licenses.scan import find_license_passages
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.llm.test_decontamination import tokenize
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_near_copies import compute_expected_clusters
from tests.llm.test_passages import assert_removal_within_bounds
from tests.llm.test_quality import compute_expected_statistics
from tests.llm.test_substrings import compute_expected_removal
from tests.support.background import ahead_of_time
from tests.support.compare import assert_same_rows, to_tuples

QUERIES = [
    queries.license_scan,
    queries.token_shards,
    queries.source_mix,
    queries.repeated_substrings,
    queries.near_copies,
    queries.token_counts,
    queries.repeated_passages,
    queries.benchmark_leaks,
    queries.quality_outliers,
    queries.language_model_scores,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def rows(sample) -> list[tuple]:
    return sorted(
        to_tuples(
            pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def write_tables(
    spark, data_dir, doc_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    create_documents_df(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("corpus"), [], [(1, generate_text(1, 30))]
    )


@pytest.fixture(scope="module")
def result(spark, sample, no_documents):
    def run_query(query, data_dir):
        return query(spark.newSession(), data_dir).collect()

    cases = [(query, no_documents) for query in QUERIES] + [
        (q, sample) for q in QUERIES[:-1]
    ]
    with ahead_of_time(run_query, cases) as get_result:
        yield get_result


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_corpus_returns_empty_result(result, no_documents, query):
    assert result(query, no_documents) == []


def test_source_mix_meets_targets_within_tolerance(result, sample, rows):
    mix_rows = result(queries.source_mix, sample)
    assert_same_rows(
        [row[:2] for row in mix_rows],
        [(doc_id, len(split_words(text))) for doc_id, text in rows],
    )
    for source in {row.source for row in mix_rows}:
        source_rows = [row for row in mix_rows if row.source == source]
        deviation = sum(row.taken for row in source_rows) - source_rows[0].target
        assert abs(deviation) <= max(row.size for row in source_rows) / 2 + 0.5


def test_license_scan_finds_licenses_without_python_udfs(
    spark, result, sample, rows, capsys
):
    find_license_passages(queries.read_table(spark, sample)).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas")
    )
    expected_ids = {
        doc_id
        for doc_id, text in rows
        if "icense" in text or "All rights reserved" in text
    }
    scan_by_id = index_by_doc_id(result(queries.license_scan, sample))
    assert (
        expected_ids
        and {doc_id for doc_id, row in scan_by_id.items() if row.license}
        == expected_ids
    )


def test_token_counts_and_shards_match_reference_tokenizer(result, sample, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected_counts = []
    expected_shards = []
    offset = 0
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 2048)
        )
        expected_shards.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(np.array([*token_ids, 2], "<u4")),
                0,
            )
        )
        offset += len(token_ids) + 1
    assert_same_rows(result(queries.token_counts, sample), expected_counts)
    assert_same_rows(result(queries.token_shards, sample), expected_shards)


def test_repeated_substrings(result, sample, rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in compute_expected_removal(rows, 100)
    ]
    assert_same_rows(result(queries.repeated_substrings, sample), expected)


def test_near_duplicate_clusters_match_reference(result, sample, rows):
    assert_same_rows(
        result(queries.near_copies, sample), compute_expected_clusters(rows, 3, 0.85)
    )


def test_repeated_passages(spark, sample, rows):
    assert_removal_within_bounds(
        rows,
        index_by_doc_id(remove_repeated_passages(queries.read_table(spark, sample))),
    )


def test_flags_benchmark_contamination(result, sample, rows):
    benchmark_rows = to_tuples(pq.read_table(f"{sample}/benchmark.parquet"))
    items = [(item_id, " ".join(tokenize(text))) for item_id, text in benchmark_rows]
    flags_by_id = index_by_doc_id(result(queries.benchmark_leaks, sample))
    for doc_id, text in ((doc_id, " ".join(tokenize(text))) for doc_id, text in rows):
        assert flags_by_id[doc_id].item_ids == sorted(
            item_id for item_id, item_text in items if item_text in text
        )
    assert any(row.contaminated for row in flags_by_id.values())


def test_quality_filter_agrees_with_held_out_labels(result, sample, rows):
    quality_by_id = index_by_doc_id(result(queries.quality_outliers, sample))
    assert all(
        quality_by_id[doc_id][1:7] == compute_expected_statistics(text)
        for doc_id, text in rows
    )
    labels = to_tuples(
        pq.read_table(f"{sample}/labels.parquet", columns=["doc_id", "quality"])
    )
    high_quality_kept = [
        quality_by_id[doc_id].kept
        for doc_id, quality in labels
        if quality and not quality_by_id[doc_id].base_failed
    ]
    assert np.mean(high_quality_kept) > 0.95
    assert (
        np.mean(
            [quality_by_id[doc_id].kept == bool(quality) for doc_id, quality in labels]
        )
        > 0.9
    )


def test_language_model_scores(result, sample, rows):
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    scores_by_id = index_by_doc_id(result(queries.language_model_scores, sample))
    for doc_id, text in rows:
        row = scores_by_id[doc_id]
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            model.words.total(),
        )
        model.check(text, row.n_tokens, row.n_known, row.base_score, row.score)


def test_each_pipeline_stage_produces_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(-5, 30)
    clean_rows = [
        (n, generate_text(n + 10, 150), "en", "ab"[n % 4 > 0]) for n in range(100)
    ]
    clean_rows += [(None, generate_text(900, 150), None, None)]
    low_quality_rows = [
        (200, generate_text(200, 150).replace(" ", "### "), "en", "a"),
        *make_edge_case_rows()[:-1],
    ]
    duplicate_rows = [
        (300, clean_rows[1][1], "en", "a"),
        (301, replace_random_words(clean_rows[2][1], 0, 1), "en", "b"),
        clean_rows[0],
    ]
    contaminated_rows = [
        (400, f"{generate_text(400, 150)} {benchmark_text}", "en", "a")
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + low_quality_rows + duplicate_rows + contaminated_rows,
        [(1, benchmark_text)],
    )

    docs_df, stage_id_counts = queries.read_table(spark, data_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df, previous_df = spark.read.parquet(f"{data_dir}/{name}"), docs_df
        assert docs_df.schema == previous_df.schema
        stage_id_counts.append(Counter(row.doc_id for row in docs_df.collect()))
    expected_by_stage = [
        clean_rows + duplicate_rows + contaminated_rows,
        clean_rows + contaminated_rows,
        clean_rows,
    ]
    assert stage_id_counts[:3] == [
        Counter(row[0] for row in stage_rows) for stage_rows in expected_by_stage
    ]
    assert {stage_id_counts[3][n] for n in range(4, 100, 4)} == {2, 3}
    assert {stage_id_counts[3][n] for n in range(1, 100, 4)} == {0, 1}
    assert (
        Counter(row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect())
        == stage_id_counts[3]
    )
