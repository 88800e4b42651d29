"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "text_hash",
    "key",
    "row",
    "kept",
    "size",
    "weight",
    "copies",
    "spans",
    "a.b",
]
_SYLLABLES = [a + b for a in "bdfgklmnprst" for b in "aeiouéñ"]
_STOP_WORDS = ["the", "of", "and", "to", "in", "a", "is", "it"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words, with punctuation and line breaks."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3], k=num_words)
    return "".join(generate_word() + sep for sep in separators).strip().capitalize()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


# Texts that are deliberately malformed or extreme.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS",
    "x" * 5000,
    "ab " * 700,
    "\0" * 150 + " nul\0inside",
    "It's ΣΊΣΥΦΟΣ, İstanbul é J̌.́ no break  \u0085 it'S 3.14!? a.'s",
    "漢字かな交じり文 🙂🙂 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> a\x1cb \x1c ",
    "line\nline\n\n \n \nline\r\nline",
    generate_text(-1, 12_000),
]


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return a row per edge-case text, with unique ids and some null languages and sources."""
    return [
        (first_id + i, text, ["en", None][i % 2], ["web", None, ""][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows, adding CONFLICTING_COLUMNS."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    extra_cols = [lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return spark.createDataFrame(padded_rows, SCHEMA).select("*", *extra_cols)


def index_by_doc_id(result: DataFrame | list) -> dict:
    return {
        row.doc_id: row
        for row in (result if isinstance(result, list) else result.collect())
    }
