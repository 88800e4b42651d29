from shelftally.llm.dedup import witnesses
from shelftally.llm.dedup.passages import remove_repeated_passages
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows


def make_unique_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}é{n}" for n in range(count)]


def between(seed: int, words: list[str]) -> str:
    prefix = make_unique_words(f"<{seed}", 40 + seed % 30)
    suffix = make_unique_words(f">{seed}", 60)
    return " ".join([*prefix, *words, *suffix])


def get_removed_word_indices(text: str, spans: list) -> set[int]:
    encoded = text.encode()
    word_spans = [
        [len(split_words(encoded[:offset].decode())) for offset in span]
        for span in spans
    ]
    return {i for start, end in word_spans for i in range(start, end)}


def find_repeated_word_indices(
    rows: list[tuple], shingle_words: int, min_overlap: float
) -> dict[int, set[int]]:
    """Map each doc id to the indices of words in repeated 50-word passages.

    A passage is repeated if the fraction of its shingles seen in earlier documents is at least
    `min_overlap`.
    """
    seen = set()
    repeated_indices = {}
    shingles_per_passage = 50 - shingle_words + 1
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = split_words(text, lower=True)
        shingles = [
            hash(shingle)
            for shingle in zip(*(words[shift:] for shift in range(shingle_words)))
        ]
        is_seen = [shingle in seen for shingle in shingles]
        repeated_indices[doc_id] = set()
        for start in range(len(words) - 49):
            if (
                sum(is_seen[start : start + shingles_per_passage])
                >= min_overlap * shingles_per_passage
            ):
                repeated_indices[doc_id].update(range(start, start + 50))
        seen.update(shingles)
    return repeated_indices


def assert_removal_within_bounds(rows: list[tuple], result: dict) -> None:
    """Assert that removal covers all exact repeats and only passages with at least 80% overlap."""
    required = find_repeated_word_indices(rows, 50, 1)
    allowed = find_repeated_word_indices(rows, 5, 0.8)
    for doc_id, text, *_ in rows:
        assert (
            required[doc_id]
            <= get_removed_word_indices(text or "", result[doc_id].spans)
            <= allowed[doc_id]
        )


def test_removes_duplicate_passages_from_all_but_first_document(spark_at_scale):
    passage = make_unique_words("p", 70)
    variants = {
        1: passage,
        2: [word.replace("p", "P") for word in passage],
        3: passage[10:60],
        4: [*passage[:35], "replaced", *passage[36:]],
        5: [*passage[:35], "inserted", *passage[35:]],
        6: [*passage[:35], *passage[36:]],
        7: passage[:40],
        8: passage[::-1],
        9: make_unique_words("twice", 60) * 2,
    }
    rows = [(n, between(n, words)) for n, words in variants.items()]
    result = index_by_doc_id(
        remove_repeated_passages(create_documents_df(spark_at_scale, rows))
    )
    for doc_id, text in rows:
        is_duplicate = doc_id in (2, 3, 4, 5, 6)
        assert result[doc_id].copied_from == [1] * is_duplicate
        assert split_words(result[doc_id].text) == split_words(
            between(doc_id, []) if is_duplicate else text
        )


def test_finds_exact_duplicates_when_shingles_first_occur_in_separate_documents(spark):
    passage = make_unique_words("p", 56)
    rows = [
        *((n, between(n, passage[n : n + 5] * 12)) for n in range(52)),
        *((100 + n, between(100 + n, passage)) for n in range(40)),
        *(
            (200 + n, replace_random_words(generate_text(n % 3, 600), n, n))
            for n in range(15)
        ),
        *make_edge_case_rows(1000),
        *make_edge_case_rows(2000),
    ]
    result = index_by_doc_id(remove_repeated_passages(create_documents_df(spark, rows)))
    assert_removal_within_bounds(rows, result)
    assert (result[100].spans, result[139].copied_from) == ([], [100])


def test_partial_match_does_not_mask_near_duplicate(spark):
    rows = []
    passages = {3 * n: make_unique_words(f"p{n}", 50) for n in range(20)}
    for n, passage in passages.items():
        variants = [passage[:35], passage, [*passage[:42], "changed", *passage[43:]]]
        rows += [(n + k, between(n + k, words)) for k, words in enumerate(variants)]
    result = index_by_doc_id(remove_repeated_passages(create_documents_df(spark, rows)))
    for n in passages:
        assert [result[n + k].copied_from for k in range(3)] == [[], [], [n + 1]]
        assert split_words(result[n + 2].text) == split_words(between(n + 2, []))


def test_finds_single_near_duplicate_among_many_partial_matches(spark_at_scale):
    passage = make_unique_words("p", 50)
    variants = [passage[:35], passage[15:]] * 150
    variants += [passage, [*passage[:42], "changed", *passage[43:]]]
    rows = [(n, between(n, words)) for n, words in enumerate(variants)]
    result = index_by_doc_id(
        remove_repeated_passages(create_documents_df(spark_at_scale, rows))
    )
    assert {n: row.copied_from for n, row in result.items() if row.spans} == {
        301: [300]
    }
    assert split_words(result[301].text) == split_words(between(301, []))


def test_treats_same_id_as_one_document_and_orders_null_ids_last(spark):
    text = generate_text(1, 80)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (9, text),
        (9, text),
    ]
    cleaned_df = remove_repeated_passages(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned_df, [(n, text if n == 5 else "") for n, text in rows])


def test_repeated_words_are_compared_per_run_not_per_word(spark, monkeypatch):
    pair_counts, original_tiles = [], witnesses._tiles

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        pair_counts.append(
            tiles_df.selectExpr("sum(size(questions) * size(witnesses))").first()[0]
            or 0
        )
        return tiles_df

    monkeypatch.setattr(witnesses, "_tiles", tiles_spy)
    # Synthetic repetitive text: a run of a shared word followed by a document-specific word.
    runs = [["again"] * 44 + [f"own{n}"] * 3 + ["more"] * 44 for n in range(12)]
    rows = [
        (n, between(n, words)) for n, words in enumerate([*runs, ["again"] * 60] * 2)
    ]
    result = index_by_doc_id(remove_repeated_passages(create_documents_df(spark, rows)))
    assert_removal_within_bounds(rows, result)
    assert 0 < sum(pair_counts) <= 4 * len(rows) ** 2
