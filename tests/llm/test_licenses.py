import re

import pytest

from shelftally.llm.licenses.scan import find_license_passages, scan_licenses
from shelftally.llm.licenses.templates import get_standard_templates
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows


def get_license_text(license_id: str) -> str:
    return max(
        (text for name, text in get_standard_templates() if name == license_id), key=len
    )


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_identifies_license_texts_headers_and_notices(spark):
    header = "\n".join(f" * {line}" for line in get_license_text("GPL-2.0").split("\n"))
    cases = [
        (f"Copyright (c) 2020 A Made-up Holder\n\n{get_license_text('MIT')}", ["MIT"]),
        (
            get_license_text("BSD-3-Clause").replace("the copyright holder", "Acme"),
            ["BSD-3-Clause"],
        ),
        (get_license_text("BSD-2-Clause"), ["BSD-2-Clause"]),
        (f"/*\n{header}\n */\n{generate_text(1, 900)}", ["GPL-2.0"]),
        (
            f"{generate_text(2, 300)}\nLicensed under CC BY-NC 4.0.\n{generate_text(3, 300)}",
            ["CC-BY-NC-4.0"],
        ),
        (
            f"{generate_text(4, 30)}. RELEASED under the mit licence! {generate_text(5, 30)}",
            ["MIT"],
        ),
        (
            "All rights reserved.\nLicensed under the Apache License, Version 2.0.",
            ["Apache-2.0", "LicenseRef-All-Rights-Reserved"],
        ),
        ("The fishing license was found under the table.", []),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)]
    expected = [
        (n, names[0] if names else None, str(names))
        for n, (_, names) in enumerate(cases)
    ]
    rows += [
        *make_edge_case_rows(),
        rows[0],
        (0, "same id"),
        (None, cases[0][0]),
        (None, "no id"),
    ]
    expected += [(row[0], None, "[]") for row in make_edge_case_rows()]
    expected += [
        expected[0],
        (0, None, "[]"),
        (None, *expected[0][1:]),
        (None, None, "[]"),
    ]
    actual = scan_licenses(create_documents_df(spark, rows)).collect()
    assert_same_rows(
        [(row.doc_id, row.license, str(row.licenses)) for row in actual], expected
    )


def test_finds_multiline_licenses_in_long_documents(spark):
    names = ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "LGPL-3.0", "MIT")
    header = "\n".join(
        f" * {line}" for line in get_license_text("BSD-3-Clause").split("\n")
    )
    wrapped_notice = (
        "This work is licensed under a\nCreative Commons Attribution-ShareAlike\n4.0 "
    )
    cases = [
        *((get_license_text(name), [name]) for name in names),
        (
            f"All rights reserved.\n{header}",
            ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ),
        (f"{wrapped_notice}International License.", ["CC-BY-SA-4.0"]),
        (
            f"{get_license_text('BSD-2-Clause')}\n{get_license_text('ISC')}",
            ["BSD-2-Clause", "ISC"],
        ),
        ("All rights\nreserved.\n" * 2000, ["LicenseRef-All-Rights-Reserved"]),
    ]
    rows = [
        (n, f"{generate_text(n, 400)}\n{text}\n{generate_text(99, 400)}")
        for n, (text, _) in enumerate(cases)
    ]
    actual = sorted(
        map(tuple, scan_licenses(create_documents_df(spark, rows)).collect())
    )
    assert actual == [(n, names[0], 1.0, names) for n, (_, names) in enumerate(cases)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark_at_scale, threshold):
    def generate_sentence(seed: int, num_words: int) -> str:
        return " ".join(re.findall(r"\w+", generate_text(seed, 400))[:num_words])

    templates = [
        (f"L{size}", generate_sentence(size, size)) for size in (4, 7, 13, 25, 60, 150)
    ]
    templates.append(("a tie", templates[2][1]))
    texts = [
        replace_random_words(
            generate_sentence(size, size * percent // 100), edits, edits
        ).replace(".", "")
        for size in (7, 13, 25, 60, 150)
        for percent in range(30, 320, 10)
        for edits in (0, 1, 2)
    ]
    template_bigrams = [(name, bigrams(text)) for name, text in templates]
    expected = []
    for doc_id, doc in enumerate(map(bigrams, texts)):
        scores = [
            (2 * len(doc & template) / (len(doc) + len(template)), name)
            for name, template in template_bigrams
        ]
        dice, name = min(scores, key=lambda score: (-score[0], score[1]))
        expected += [(doc_id, name, dice)] * (dice >= threshold)
    matches_df = find_license_passages(
        create_documents_df(spark_at_scale, enumerate(texts)), templates, threshold
    )
    assert 5 <= len(expected) < len(texts)
    assert_same_rows(matches_df.select("doc_id", "license", "dice"), expected)


def test_empty_template_list_returns_no_matches(spark):
    assert find_license_passages(
        create_documents_df(spark, [(1, "All rights reserved.")]), []
    ).isEmpty()
