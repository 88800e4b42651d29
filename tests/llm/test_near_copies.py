from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from shelftally.llm.dedup import near_copies
from shelftally.llm.dedup.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows


def compute_expected_clusters(
    rows: list[tuple], shingle_words: int, threshold: float
) -> list[tuple]:
    """Return (doc id, shingle count, cluster id, kept) rows using all-pairs Jaccard similarity."""
    shingle_sets = {}
    min_jaccard = Fraction(str(threshold))
    for doc_id, text, *_ in rows:
        words = split_words(text, lower=True)
        shingle_sets[doc_id] = set(
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
        )
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (overlap := len(a & b)) and Fraction(
            overlap, len(a) + len(b) - overlap
        ) >= min_jaccard:
            low, high = sorted([labels[id_a], labels[id_b]])
            labels = {n: low if label == high else label for n, label in labels.items()}
    return [(n, len(shingle_sets[n]), label, n == label) for n, label in labels.items()]


def make_numbered_text(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


ROWS = [
    *(
        (n, replace_random_words(generate_text(n % 10, 200), n, n % 7))
        for n in range(60)
    ),
    # A large, partially connected group, and a transitive chain with dissimilar endpoints.
    *(
        (
            100 + n,
            replace_random_words(
                replace_random_words(generate_text(50, 200), n % 30, 4), -n, n % 4
            ),
        )
        for n in range(210)
    ),
    *((400 - n, make_numbered_text("chain", 5 * n, 5 * n + 100)) for n in range(25)),
    # Pairs with a Jaccard similarity of exactly 0.85 and just below, using three-word shingles.
    *[(500, make_numbered_text("a", 0, 102)), (501, make_numbered_text("A", 0, 87))],
    *[(502, make_numbered_text("b", 0, 102)), (503, make_numbered_text("b", 0, 86))],
    *[(504, "two words"), (505, ""), (506, "É"), (507, "é")],
    *make_edge_case_rows(),
]


@pytest.mark.parametrize(
    ("similarity", "branches"),
    [
        (SimilarityConfig(block_weight=100_000), False),
        (SimilarityConfig(3, 0.85, block_weight=10_000), True),
    ],
)
def test_clusters_match_brute_force(spark_at_scale, similarity, branches):
    with patch.object(near_copies, "_leaves", wraps=near_copies._leaves) as leaves_spy:
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark_at_scale, ROWS), similarity
        ).drop("text_hash")
    assert leaves_spy.called == branches
    assert_same_rows(
        clusters_df,
        compute_expected_clusters(ROWS, similarity.shingle_words, similarity.threshold),
    )


def test_treats_same_id_as_one_document_and_removes_duplicate_rows(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_a, "de", None),
        (2, text_b),
        (7, text_a),
        (7, text_b),
    ]
    docs_df = create_documents_df(
        spark,
        [*rows, (None, text_a), (None, text_a), (None, text_b), (8, None), (8, None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, text_a), (None, text_a), (None, text_b), (8, None)]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)
