"""Test that the pruned licence scan matches a brute-force comparison of every passage with every template."""

import random
import textwrap
from itertools import pairwise

import pytest
import regex

from factloom.llm import jobs
from factloom.llm.licence_scan import scan_licences
from factloom.llm.licence_templates import TEMPLATES
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

NOTICES = dict(reversed(TEMPLATES))


def tokenize_words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def bigrams(text: str) -> set[tuple]:
    return set(pairwise(tokenize_words(text)))


TEMPLATE_BIGRAMS = [(licence, bigrams(text)) for licence, text in TEMPLATES]
TEMPLATE_WORDS = [tokenize_words(text) for _, text in TEMPLATES]


def reference_window_matches(text: str) -> list[tuple]:
    words = tokenize_words(text)
    bigram_positions = {}
    matches = []
    for position, bigram in enumerate(pairwise(words)):
        bigram_positions.setdefault(bigram, []).append(position)
    spans = {
        (
            max(0, min(position - offset, len(words) - len(template_words))),
            len(template_words),
        )
        for template_words in TEMPLATE_WORDS
        if len(template_words) <= len(words)
        for offset, bigram in enumerate(pairwise(template_words))
        for position in bigram_positions.get(bigram, [])
    }
    for start, length in spans:
        window = set(pairwise(words[start : start + length]))
        candidates = []
        for (name, template), template_words in zip(TEMPLATE_BIGRAMS, TEMPLATE_WORDS):
            if len(template_words) == length and (overlap := window & template):
                if not any(
                    other_name != name and overlap <= other and not template <= other
                    for other_name, other in TEMPLATE_BIGRAMS
                ):
                    candidates.append(
                        (
                            -2 * len(overlap) / (len(window) + len(template)),
                            -len(template),
                            name,
                        )
                    )
        matches += sorted(candidates)[:1]
    return matches


def reference_licence_match(text: str, threshold: float = 0.8) -> tuple:
    delimiters = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?][ \t-\r]|\n")
    matches = [best for best in reference_window_matches(text) if -best[0] >= threshold]
    for passage in map(
        bigrams,
        {
            text,
            *(
                part
                for delimiter in delimiters
                for part in regex.split(delimiter, text)
            ),
        },
    ):
        best = min(
            (
                -2 * len(passage & template) / (len(passage) + len(template)),
                -len(template),
                name,
            )
            for name, template in TEMPLATE_BIGRAMS
        )
        if -best[0] >= threshold:
            matches.append(best)
    return (
        (min(matches)[2], -min(matches)[0], sorted({name for *_, name in matches}))
        if matches
        else (None, None, [])
    )


def test_job_matches_brute_force_reference(spark, warehouse):
    matches = {
        row["doc_id"]: reference_licence_match(row["text"] or "")
        for row in read_table_rows(warehouse, "documents")
    }
    expected = [
        (doc_id, licence, dice, ",".join(names))
        for doc_id, (licence, dice, names) in matches.items()
    ]
    assert_same_rows(jobs.document_licences(spark, warehouse), expected)
    assert len({licence for _, licence, *_ in expected}) > 3


def test_detects_notices_regardless_of_formatting(spark):
    before, after = prose(1, 200), prose(2, 200)
    comment_block = "".join(
        f" * {line}\n"
        for line in ["Copyright 2024 Somebody", "", *textwrap.wrap(NOTICES["MIT"]), ""]
    )
    cases = {
        f"/*\n{comment_block} */\n{after}": ["MIT"],
        "\r\n".join(textwrap.wrap(NOTICES["GPL-2.0"].upper())): ["GPL-2.0"],
        f"{before}\n\n{NOTICES['LGPL-3.0'].replace('This program', 'Widget')}": [
            "LGPL-3.0"
        ],
        f"{before}. All rights reserved. Licensed under CC BY-SA 4.0. {after}": [
            "CC-BY-SA-4.0",
            "Proprietary",
        ],
        f"# SPDX-License-Identifier: Apache-2.0\n{after}": ["Apache-2.0"],
        "She was released under the condition that her driving license stayed with the court.": [],
        "This work is licensed under the Acme License.": [],
    }
    actual = dict(
        collect_rows(
            scan_licences(documents(spark, enumerate(cases))).select(
                "doc_id", "licences"
            )
        )
    )
    assert actual == dict(enumerate(cases.values()))


def test_detects_embedded_notices_without_matching_similar_licences(spark):
    filler = " ".join(tokenize_words(prose(1, 100)))
    cases = {
        "This code is released under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "Copyright 2024 Acme Ltd, all rights reserved.": ["Proprietary"],
        f"{filler} {NOTICES['LGPL-3.0'].replace('This program', 'Widget')[:-1]} {filler}": [
            "LGPL-3.0"
        ],
        f"This project is licensed under the terms of the agreement {filler}": [],
    }
    cases |= {
        f"{filler} {' '.join(tokenize_words(text))} {filler}": [licence]
        for licence, text in TEMPLATES
    }
    actual = dict(
        collect_rows(
            scan_licences(documents(spark, enumerate(cases))).select(
                "doc_id", "licences"
            )
        )
    )
    assert actual == dict(enumerate(cases.values()))


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_pruning_does_not_miss_noisy_notices(spark, threshold):
    rng = random.Random(0)

    def add_noise(text: str) -> str:
        """Randomly drop, replace and insert words to produce a deliberately corrupted, synthetic notice."""
        noise_rate = rng.choice([0, 0.05, 0.1, 0.3])
        return " ".join(
            rng.choice(["", "xx", f"{w} yy"]) if rng.random() < noise_rate else w
            for w in text.split()
        )

    texts = [add_noise(text) for _, text in [*TEMPLATES, *list(NOTICES.items()) * 10]]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    expected = [
        (doc_id, *reference_licence_match(text or "", threshold))
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        scan_licences(documents(spark, rows), threshold=threshold), expected
    )


def test_supports_custom_templates_and_enforces_size_limit(spark):
    docs_df = documents(
        spark, [(1, "For internal use only."), (2, "All rights reserved.")]
    )
    templates = [
        ("second", "for internal use only"),
        ("first", "For internal use: only"),
        ("wordless", "use"),
    ]
    assert_same_rows(
        scan_licences(docs_df, templates),
        [(1, "first", 1.0, ["first"]), (2, None, None, [])],
    )
    with pytest.raises(ValueError, match="characters"):
        scan_licences(docs_df, [("huge", "word " * 2_000_000)])
