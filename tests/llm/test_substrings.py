import random
from itertools import groupby

import pytest

from shelftally.llm.dedup.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows


def compute_expected_removal(rows: list[tuple], width: int) -> list[tuple]:
    """Remove previously seen byte windows and return (id, original size, span count, kept bytes) per row."""
    seen_windows, results = set(), []
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen_windows:
                removal_mask[start : start + width] = b"\1" * width
            seen_windows.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def run_substring_removal(spark, rows, **options):
    result_df = remove_repeated_substrings(create_documents_df(spark, rows), **options)
    return result_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept")


@pytest.mark.parametrize("shard_bytes", [700, 2**19])
def test_removal_matches_brute_force_reference(spark_at_scale, shard_bytes):
    base_text = generate_text(1, 400)
    line = generate_text(2, 12)
    passage = generate_text(3, 30)
    digits = "".join(map(str, range(200)))
    rows = [
        *((n - 9, replace_random_words(base_text, n, n % 4)) for n in range(12)),
        *(
            (100 - n, f"{generate_text(n % 7, 9)} {line} {generate_text(n % 5, 9)}")
            for n in range(60)
        ),
        *(
            (200 + n, f"{generate_text(n, 20)} {passage} {generate_text(-n, 20)}")
            for n in range(30)
        ),
        *[
            (300, digits),
            (301, digits[:99]),
            (302, digits[99:199]),
            (303, f"{digits[:99]}!"),
        ],
        *make_edge_case_rows(),
    ]
    result_df = run_substring_removal(spark_at_scale, rows, shard_bytes=shard_bytes)
    assert_same_rows(result_df, compute_expected_removal(rows, 100))


@pytest.mark.parametrize("width", [8, 14])
def test_short_windows_on_binary_alphabet_match_reference(spark, width):
    rng = random.Random(width)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randrange(90)))) for n in range(80)]
    assert_same_rows(
        run_substring_removal(spark, rows, width=width, shard_bytes=500),
        compute_expected_removal(rows, width),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text(1, 80)
    n_bytes = len(text.encode())
    rows = [(None, text), (5, text), (5, text), (9, text), (9, text)]
    expected = [(5, n_bytes, 0, text.encode()), (9, n_bytes, 1, b"")] * 2 + [
        (None, n_bytes, 1, b"")
    ]
    assert_same_rows(run_substring_removal(spark, rows, shard_bytes=200), expected)
