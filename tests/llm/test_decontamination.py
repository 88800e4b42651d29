import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelftally.llm.decontamination import screening, search
from shelftally.llm.decontamination.evidence import (
    lcs_length,
    ordered_overlap,
    has_common_ngram,
)
from shelftally.llm.decontamination.passages import (
    PAD_FEATURE,
    NUM_FEATURES,
    Passages,
    hash_normalized_words,
)
from shelftally.llm.decontamination.search import (
    LeakRules,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows, to_tuples


def surround_with_text(seed: int, passage: str) -> str:
    return f"{generate_text(5000 + seed, seed % 97)} {passage} {generate_text(9000 + seed, seed % 41)}"


def tokenize(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


def test_recall_against_brute_force_search(spark_at_scale):
    items = [(n, generate_text(n, 12 + n % 60)) for n in range(400)]
    rows = [(n, surround_with_text(n, text)) for n, text in items]
    rows += [
        (
            1000 + n,
            surround_with_text(
                n, replace_random_words(text, n, len(tokenize(text)) // 5)
            ),
        )
        for n, text in items
    ]
    rows += [(2000 + n, generate_text(2000 + n, 300)) for n in range(100)]
    benchmark_df = spark_at_scale.createDataFrame(items, "item_id int, text string")
    leaks_df = find_leaks(
        create_documents_df(spark_at_scale, rows),
        benchmark_df,
        LeakRules(block_bytes=50_000),
    )
    actual = {(row.doc_id, row.item_id) for row in leaks_df.collect()}

    item_words = [tokenize(text) for _, text in items]
    expected = set()
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        doc_vocab = set(words)
        for item_id, item in enumerate(item_words):
            is_candidate = sum(word in doc_vocab for word in item) >= 0.7 * len(item)
            if is_candidate and ordered_overlap(item, words) >= 0.7:
                expected.add((doc_id, item_id))
    assert actual >= {(n, n) for n, _ in items}
    assert len(expected) > 750 and len(actual & expected) >= 0.99 * len(expected)
    assert all(doc_id < 2000 and doc_id % 1000 == item_id for doc_id, item_id in actual)


def test_finds_min_length_verbatim_excerpts_in_similar_text(spark, sample):
    items = to_tuples(
        pq.read_table(f"{sample}/benchmark.parquet", columns=["item_id", "text"])
    )
    docs = to_tuples(
        pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    )
    rng = random.Random(0)
    length = LeakRules().verbatim_words
    rows = []
    expected = set()
    for doc_id, text in docs:
        (item_id, item), words = rng.choice(items), text.split(" ")
        start = rng.randint(0, len(item.split()) - length)
        insert_at = rng.randrange(len(words))
        words[insert_at:insert_at] = item.split()[start : start + length]
        rows.append((doc_id, " ".join(words)))
        expected.add((doc_id, item_id))
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        spark.read.parquet(f"{sample}/benchmark.parquet"),
    )
    true_positives = expected.intersection(
        to_tuples(leaks_df.select("doc_id", "item_id"))
    )
    assert len(true_positives) >= 0.97 * len(expected)


def test_loose_paraphrases_are_flagged_only_when_answer_is_present(spark):
    question = [f"quéstion{n}" for n in range(30)]
    paraphrase = " ".join(
        word if n % 5 < 3 else f"other{n}" for n, word in enumerate(question)
    )
    items = [
        ("q", " ".join(question), "Forty-two"),
        ("short", "the of", None),
        (None, None, None),
    ]
    texts = {
        1: f"“{'” — “'.join(question).upper()}”",
        2: f"{paraphrase}? It is forty two.",
        3: f"{paraphrase}? Nobody knows.",
        4: " ".join([*random.Random(0).sample(question, 30), "forty two"]),
        5: " ".join(question[3:19]),
    }
    rows = [
        (n, surround_with_text(70 + n, text)) for n, text in texts.items()
    ] + make_edge_case_rows()
    benchmark_df = spark.createDataFrame(
        items * 2, "item_id string, text string, answer string"
    )
    flags = flag_leaks(create_documents_df(spark, rows), benchmark_df).collect()
    assert len(flags) == len(rows)
    contaminated = {
        row.doc_id: (row.item_ids, row.overlap) for row in flags if row.contaminated
    }
    assert contaminated == {1: (["q"], 1.0), 2: (["q"], 0.6), 5: (["q"], 16 / 30)}


def test_drop_leaks_keeps_clean_rows_with_same_id(spark):
    item = generate_text(1, 30)
    benchmark_df = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    clean_rows = [
        (1, generate_text(2, 90)),
        (1, generate_text(2, 90)),
        (None, generate_text(3, 90)),
        (None, None),
    ]
    docs_df = create_documents_df(
        spark, [*clean_rows, (1, item), (None, surround_with_text(50, item))]
    )
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert drop_leaks(docs_df, benchmark_df.limit(0)).count() == 6


def test_find_leaks_fits_latent_space_on_full_corpus(spark, monkeypatch):
    fit_row_counts = []
    original_fit = search.fit_latent_space

    def fit_spy(texts_df, *args):
        fit_row_counts.append(texts_df.count())
        return original_fit(texts_df, *args)

    monkeypatch.setattr(search, "fit_latent_space", fit_spy)
    item = generate_text(1, 30)
    rows = [
        (0, surround_with_text(0, item)),
        *((n, generate_text(100 + n, 2000)) for n in range(1, 250)),
    ]
    benchmark_df = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    leaks_df = find_leaks(create_documents_df(spark, rows), benchmark_df)
    assert to_tuples(leaks_df.select("doc_id", "item_id")) == [(0, 1)]
    assert fit_row_counts == [len(rows) + 1]


def test_passage_products_match_dense_matrix_products():
    texts = ["", "one", *(generate_text(n, 7 * n) for n in range(40))]
    passages = Passages.of(*hash_normalized_words(pa.array(texts)))
    counts = np.stack(
        [np.bincount(row, minlength=NUM_FEATURES) for row in passages.features()]
    )
    projection = (
        np.random.default_rng(0).integers(-3, 4, (NUM_FEATURES, 3)).astype(np.float32)
    )
    counts[:, PAD_FEATURE] = projection[PAD_FEATURE] = 0
    product = np.zeros_like(projection)
    passages.add_to_features(product, passages.sums(projection))
    assert np.array_equal(product, counts.T @ (counts @ projection))


def test_drop_leaks_fits_latent_space_on_full_corpus(spark, monkeypatch):
    fit_spy = Mock(wraps=search.fit_latent_space)
    monkeypatch.setattr(
        search,
        "fit_latent_space",
        lambda df, *args: fit_spy(df.localCheckpoint(), *args),
    )
    rows = [(n, generate_text(100 + n, 2000)) for n in range(250)]
    item = " ".join(rows[7][1].split()[500:530])
    benchmark_df = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    clean_df = drop_leaks(create_documents_df(spark, rows), benchmark_df)
    assert_same_rows(clean_df.select("doc_id"), [(n,) for n, _ in rows if n != 7])
    assert_same_rows(
        fit_spy.call_args.args[0].select("text"), [(item,), *(row[1:] for row in rows)]
    )


def test_screening_never_underestimates_overlap():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 6, 2000).astype(np.uint64)
    starts = np.arange(300)
    items = starts, starts + starts % screening.MAX_ITEM_WORDS + 1
    windows = 3 * starts, 3 * starts + rng.integers(
        0, screening.MAX_WINDOW_WORDS + 1, 300
    )
    pairs = [
        (words[a:b].tolist(), words[c:d].tolist())
        for a, b, c, d in zip(*items, *windows)
    ]
    # After the 32-bit shift, all word hashes collide during screening.
    for hashes, compare in (
        (words, np.equal),
        (words << np.uint64(32), np.greater_equal),
    ):
        masks = screening.build_match_masks((hashes, *items), (hashes, *windows))
        lcs_lengths = [lcs_length(*pair) for pair in pairs]
        assert compare(screening.lcs_upper_bound(masks), lcs_lengths).all()
        for length in (1, 5, 13):
            shares_ngram = [has_common_ngram(*pair, length) for pair in pairs]
            assert compare(
                screening.may_have_common_ngram(masks, length), shares_ngram
            ).all()


def test_permuted_item_words_skip_exact_comparison(monkeypatch):
    item = [f"word{n}" for n in range(60)]
    rules = LeakRules()
    texts = [
        " ".join(item),
        *(" ".join(random.Random(n).sample(item, 60)) for n in range(50)),
    ]
    axes = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES, rules.rank), np.float32
    )
    space = search.LatentSpace(np.ones(NUM_FEATURES, np.float32), axes)
    benchmark = pa.table({"item_id": [1], "text": texts[:1], "answer": [""]})
    items = search._prepare_benchmark_block(benchmark, space, rules)
    monkeypatch.setattr(search, "_evidence", Mock(wraps=search._evidence))
    batch = pa.record_batch(
        {"doc_id": range(51), "text_hash": range(51), "text": texts}
    )
    (leaks,) = search._search_batches(
        Mock(value=space), Mock(value=items), rules, [batch]
    )
    assert search._evidence.call_count == 1
    assert leaks.select(["doc_id", "overlap"]).to_pylist() == [
        {"doc_id": 0, "overlap": 1.0}
    ]


def test_packed_passages_round_trip():
    for texts in (
        [""],
        ["", "one", "?", *(generate_text(n, 7 * n) for n in range(20)), ""],
    ):
        passages = Passages.of(*hash_normalized_words(pa.array(texts)))
        assert all(
            map(
                np.array_equal, Passages.unpacked(passages.packed(len(texts))), passages
            )
        )
