import random
from collections import Counter

import numpy as np
import pytest

from shelftally.llm.quality.outliers import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
)
from shelftally.llm.quality.robust_covariance import fit_robust_covariance
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_small_corpus_uses_only_base_rules(spark):
    def make_text_with_repeats(count: int) -> str:
        return " ".join(["#again"] * count + [f"w{n}" for n in range(100 - count)])

    rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(2, 50)),
        (3, make_text_with_repeats(50)),
        (4, make_text_with_repeats(51)),
    ]
    rows += [*make_edge_case_rows(), rows[1], (None, generate_text(5, 70))]
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    expected = [
        (doc_id, *compute_expected_statistics(text)) for doc_id, text, *_ in rows
    ]
    assert [row[-1] for row in expected[:4]] == [True, False, False, True]
    assert_same_rows(
        quality_df.select("doc_id", *BASE_STAT_COLUMNS, "kept", "distance"),
        [(*row, not row[-1], None) for row in expected],
    )


def test_robust_covariance_tolerates_20_percent_outliers(spark_at_scale):
    rng = np.random.default_rng(0)
    true_params = {
        "a": ([50, -20], [[400, 300], [300, 400]]),
        "b": ([0, 0], [[900, 0], [0, 100]]),
    }
    rows = []
    for scope, (centre, covariance) in true_params.items():
        inliers = rng.multivariate_normal(centre, covariance, 4000)
        outliers = rng.normal([centre[0] + 70, centre[1] - 70], 3, (1000, 2))
        rows += [(scope, point) for point in np.vstack([inliers, outliers]).tolist()]
    points_df = spark_at_scale.createDataFrame(
        rows, "scope string, point array<double>"
    )
    estimates = fit_robust_covariance(points_df, 2).collect()
    assert len(estimates) == 2
    for scope, centre, whitener in estimates:
        whitener = np.reshape(whitener, (2, 2))
        assert centre == pytest.approx(true_params[scope][0], abs=1.5)
        variances = np.linalg.eigvalsh(whitener @ true_params[scope][1] @ whitener.T)
        assert 0.55 < variances[0] <= variances[1] < 1.2 * variances[0] < 1


def test_detects_outliers_within_peer_groups(spark):
    rng = random.Random(0)

    def generate_table_text() -> str:
        return " ".join(f"{rng.randrange(10**5)} |" for _ in range(60))

    clean_rows = [(n, generate_text(n, 60 + 5 * n), "en", "web") for n in range(150)]
    clean_rows += [(200 + n, generate_table_text(), "en", "tables") for n in range(25)]
    clean_rows += [
        (300, generate_text(300, 90), "en", "rare"),
        (301, generate_text(301, 9000), None, None),
    ]
    repeated_header_text = (
        f"{generate_text(303, 12)}\n{generate_text(304, 50)}\n{generate_text(303, 12)}"
    )
    clean_rows += [
        (None, generate_text(302, 80), "en", "web"),
        (303, repeated_header_text, "en", "web"),
        clean_rows[0],
    ]
    # Synthetic outliers: a table among prose, prose among tables, symbols, all caps and missing spaces.
    low_quality_rows = [
        (400, generate_table_text(), "en", "web"),
        (401, generate_text(401, 100), "en", "tables"),
        (402, generate_text(402, 100).replace(" ", "$$$ "), "en", "rare"),
        (None, generate_text(403, 100).upper(), None, None),
        (0, generate_text(404, 900).replace(" ", "").replace(",", " "), "en", "web"),
    ]
    docs_df = create_documents_df(spark, clean_rows + low_quality_rows)
    filtered_df = drop_low_quality(docs_df, QualityRules(min_peers=20))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang", "source"), clean_rows)


def test_rejects_repetitive_long_text_but_keeps_short_text_with_repeated_header(spark):
    clean_rows = [(n, generate_text(n, 60 + 5 * n)) for n in range(100)]
    clean_rows.append(
        (
            100,
            f"{generate_text(100, 12)}\n{generate_text(101, 50)}\n{generate_text(100, 12)}",
        )
    )
    # Synthetic outliers: prose with repeated menu lines, and a long duplicated passage.
    menu_text = "\nhome\nnews\nhelp\n".join(
        generate_text(n, 30).replace("\n", " ") for n in range(40)
    )
    repeated_text = f"{generate_text(201, 950)} {generate_text(202, 2100)} {generate_text(201, 950)}".replace(
        "\n", " "
    )
    quality_df = evaluate_quality(
        create_documents_df(
            spark, [*clean_rows, (200, menu_text), (201, repeated_text)]
        )
    )
    rejected_df = quality_df.filter("NOT kept").select("doc_id", "base_failed")
    assert_same_rows(rejected_df, [(200, False), (201, False)])
