import math
from collections import Counter
from functools import cache

import pytest

from shelftally.llm.lm.model import LanguageModel, train_language_model
from tests.llm.corpus import (
    index_by_doc_id,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows

END_TOKEN = " "
DISCOUNT = 0.85


def tokenize(text: str | None) -> list[str]:
    return [*split_words(text, lower=True), END_TOKEN]


def quantize_probability(probability: float) -> float:
    return probability and 10 ** -(
        (round(64 * abs(math.log10(probability)) ** 0.5) / 64) ** 2
    )


class ReferenceModel:
    """Dictionary-based reference implementation of the trigram language model."""

    def __init__(self, texts: list[str | None]) -> None:
        sequences = [[END_TOKEN, *tokenize(text)] for text in texts]
        self.words = Counter(word for sequence in sequences for word in sequence[1:])
        self.pairs = Counter(bigram for s in sequences for bigram in zip(s, s[1:]))
        self.triples = Counter(
            trigram for s in sequences for trigram in zip(s, s[1:], s[2:])
        )
        self.followers = Counter(trigram[:2] for trigram in self.triples)
        self.mass = self.words.total() + 0.5 * (len(self.words) + 1)
        prob_counts = Counter(map(self.unigram, [*self.words, None])).items()
        self.novelty = cache(
            lambda count: sum(n * p * (1 - p) ** count for p, n in prob_counts)
        )

    def unigram(self, word: str | None) -> float:
        return (self.words[word] + 0.5) / self.mass

    def probability(self, first: str | None, second: str, word: str) -> float:
        unseen_mass = self.novelty(self.words[second])
        mle_prob = self.pairs[second, word] / max(self.words[second], 1)
        bigram_prob = quantize_probability(
            (1 - unseen_mass) * mle_prob + unseen_mass * self.unigram(word)
        )
        if not (context_count := self.pairs[first, second]):
            return bigram_prob
        discounted_count = max(self.triples[first, second, word] - DISCOUNT, 0)
        backoff = DISCOUNT * self.followers[first, second] / context_count
        return (
            quantize_probability(discounted_count / context_count)
            + quantize_probability(backoff) * bigram_prob
        )

    def check(
        self,
        text: str | None,
        n_tokens: int,
        n_known: int,
        unigram_score: float,
        score: float,
    ):
        tokens = tokenize(text)
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(word in self.words for word in tokens),
        )
        assert unigram_score == pytest.approx(
            sum(math.log10(self.unigram(word)) for word in tokens)
        )
        sequence = [None, END_TOKEN, *tokens]
        expected = sum(
            map(math.log10, map(self.probability, sequence, sequence[1:], tokens))
        )
        # The model interpolates the unseen mass, so it may pick an adjacent quantization level.
        assert score == pytest.approx(
            expected, abs=0.05 * len(tokens) ** 0.5 + 0.008 * len(tokens)
        )


def test_scores_match_reference_model(spark_at_scale, tmp_path):
    spark = spark_at_scale
    model_dir = str(tmp_path / "model")
    training = [
        (n, replace_random_words(generate_text(n % 20, 150), n, 15)) for n in range(60)
    ] + make_edge_case_rows()
    training += [training[0], (None, "no id")]
    held_out = [
        (100, replace_random_words(generate_text(3, 150), 100, 15)),
        (101, generate_text(101, 150)),
        (102, "never seen"),
    ]
    held_out.append((103, " ".join(reversed(split_words(held_out[0][1])))))
    train_language_model(
        create_documents_df(spark, training), model_dir, DISCOUNT, shard_size=1500
    )
    model = LanguageModel.open(spark, model_dir)
    reference = ReferenceModel([row[1] for row in training])
    assert model.word_shards > 1 and model.trie_shards > 1
    assert (model.unigrams.tokens, model.unigrams.size) == (
        reference.words.total(),
        len(reference.words),
    )

    scored_df = model.score(create_documents_df(spark, training + held_out), passes=3)
    assert_same_rows(
        scored_df.select("doc_id"), [row[:1] for row in training + held_out]
    )
    scores = index_by_doc_id(scored_df)
    for doc_id, text, *_ in training + held_out:
        reference.check(text, *scores[doc_id][1:])
    assert scores[100].score > scores[100].unigram_score > scores[103].score


def test_handles_empty_shards(spark):
    model = train_language_model(
        create_documents_df(spark, [(1, "a a a a a b c")]), shard_size=1
    )
    text = generate_text(1, 60)
    (scores,) = model.score(create_documents_df(spark, [(2, text)])).collect()
    ReferenceModel(["a a a a a b c"]).check(text, *scores[1:])


def test_model_trained_on_empty_corpus_returns_zero_log_probability(spark):
    model = train_language_model(create_documents_df(spark, []))
    assert_same_rows(
        model.score(create_documents_df(spark, [(1, "two words")])),
        [(1, 3, 0, 0.0, 0.0)],
    )
