from collections import Counter, defaultdict

import pytest

from shelftally.llm.mixing import (
    fixed_weights,
    mix_sources,
    sample_documents,
    cyclic_weights,
)
from tests.llm.corpus import create_documents_df, make_edge_case_rows, split_words
from tests.support.compare import assert_same_rows


def make_source_rows(
    source: str | None, first_id: int, num_rows: int, num_words: int
) -> list[tuple]:
    return [(first_id + n, "w " * num_words, "en", source) for n in range(num_rows)]


def test_excess_is_redistributed_until_no_target_exceeds_cap(spark):
    # 1,300 words are allocated with weights 5, 2, 1, 5. "B" hits its cap immediately, and "a"
    # only after B's excess is redistributed.
    doc_counts = {"B": 2, "a": 9, "é": 69, None: 50}
    rows = [
        row
        for n, s in enumerate(doc_counts)
        for row in make_source_rows(s, 100 * n, doc_counts[s], 10)
    ]
    mix_df = mix_sources(create_documents_df(spark, rows), cyclic_weights([5, 2, 1]))
    totals = mix_df.groupBy("source", "source_size", "target").sum("taken").collect()
    assert {
        source: (size, round(target, 2), taken)
        for source, size, target, taken in totals
    } == {
        "B": (20, 60, 60),
        "a": (90, 270, 270),
        "é": (690, 161.67, 160),
        None: (500, 808.33, 810),
    }


def test_budgets_yield_nested_samples_and_exact_word_counts_for_large_bucket(
    spark_at_scale,
):
    rows = make_source_rows("hot", 0, 30_000, 1) + make_source_rows(
        "unnamed", 50_000, 100, 1
    )
    budgets = [0.1, 0.55, 1.3, 9.0]
    mix_df = mix_sources(
        create_documents_df(spark_at_scale, rows), fixed_weights({"hot": 1}), budgets
    )
    copies_by_doc = defaultdict(list)
    sampled_words = Counter()
    for row in mix_df.orderBy("budget").toArrow().to_pylist():
        copies_by_doc[row["doc_id"]].append(row["copies"])
        sampled_words[row["source"], row["budget"]] += row["taken"]
    assert [sampled_words["hot", budget] for budget in budgets] == [
        3010,
        16_555,
        39_130,
        90_000,
    ]
    assert not any(sampled_words["unnamed", budget] for budget in budgets)
    assert all(counts == sorted(counts) for counts in copies_by_doc.values())


def test_mixing_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        *make_source_rows("web", 0, 50, 30),
        *make_source_rows("silent", 60, 2, 0),
        *[(None, "no id", None, "web"), (1, "same id", None, "web")] * 2,
    ]
    docs_df = create_documents_df(spark, rows)
    weight_fn = cyclic_weights([5, 2, 1])
    mix_rows = mix_sources(docs_df, weight_fn).collect()
    assert_same_rows(
        [row[:2] for row in mix_rows],
        [(n, len(split_words(text))) for n, text, *_ in rows],
    )
    assert all(0 <= row.copies <= 3 for row in mix_rows)
    targets = {row.source: row.target for row in mix_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in mix_rows))
    assert targets["silent"] == 0

    sampled_df = sample_documents(docs_df.repartition(7), weight_fn)
    assert sampled_df.columns == docs_df.columns
    assert_same_rows(
        sampled_df.select("doc_id"),
        [row[:1] for row in mix_rows for _ in range(row.copies)],
    )
