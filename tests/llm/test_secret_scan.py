"""Test secret detection with base patterns and inferred formats. All credentials here are fake, random strings."""

import hashlib
import math
import random
import re
import string

from factloom.llm import jobs
from factloom.llm.automata import compute_code_length, infer_automaton
from factloom.llm.secret_scan import learn_secret_formats
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

ALPHANUMERIC = string.ascii_letters + string.digits
RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def random_string(seed: int, length: int, alphabet: str = ALPHANUMERIC) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_job_reports_all_base_spans_and_no_ordinary_words(spark, warehouse):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_table_rows(warehouse, "documents")
    }
    actual = collect_rows(jobs.document_secrets(spark, warehouse))
    assert sorted(row[0] for row in actual) == sorted(texts)
    for doc_id, *counts, digest, spans, n_inferred in actual:
        expected = [
            ":".join(map(str, span)) for span in reference_secret_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind, *_ in RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert re.findall("(?:assign|access|hex)[^,]+", spans) == expected
        inferred = [
            texts[doc_id][int(start) : int(end)]
            for start, end in re.findall(r"format:(\d+):(\d+)", spans)
        ]
        assert len(inferred) == n_inferred and all(
            re.search("[0-9]", secret) for secret in inferred
        )


def test_base_spans_match_reference_on_edge_cases_and_fuzzed_text(spark):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "AKIAB2C3D4E5F",
        "😀",
        " ",
    ]
    fragments += ["0123456789", "abcdef", "short", "\n"]
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, "".join(rng.choices(fragments, k=40))) for i in range(300)),
    ]
    docs_df = documents(spark, rows)
    actual = collect_rows(
        docs_df.select("doc_id", learn_secret_formats(docs_df).spans("text"))
    )
    assert_same_rows(
        [
            (doc_id, [tuple(s.values()) for s in spans if s["kind"] != "format"])
            for doc_id, spans in actual
        ],
        [(doc_id, reference_secret_spans(text or "")) for doc_id, text, *_ in rows],
    )


def test_learns_formats_from_corpus_and_builtin_examples(spark):
    corpus = [
        f"{prose(n, 80)} secret = zq_live-{random_string(n, 24, '01234567')} {prose(-n, 9)}"
        for n in range(60)
    ]
    secrets = [
        f"zq_live-{random_string(99, 24, '01234567')}",
        f"ghp_{random_string(1, 36)}",
        f"AIza{random_string(2, 35)}",
    ]
    secrets += [
        f"xoxb-{random_string(3, 12, string.digits)}-{random_string(4, 13, string.digits)}-{random_string(5, 24)}"
    ]
    secrets += [
        f"sk_live_{random_string(6, 24)}",
        f"eyJ{random_string(7, 33)}.eyJ{random_string(8, 70)}.{random_string(9, 43)}",
    ]
    non_secrets = [
        "internationalisation",
        "AbstractSingletonProxyFactoryBean",
        "docs/guide/getting-started.html",
    ]
    non_secrets += [
        "kakikutorviksungarhel",
        "-" * 40,
        "2024-01-02-release-notes",
        f"zq_{random_string(10, 30)}",
    ]
    docs_df = documents(
        spark,
        enumerate(
            [*corpus, *(f"é see key={word}. Next" for word in secrets + non_secrets)]
        ),
    )

    redacted_df = docs_df.filter("doc_id >= 60").select(
        learn_secret_formats(docs_df).redact("text")
    )
    expected = [*["[SECRET]"] * len(secrets), *non_secrets]
    assert_same_rows(redacted_df, [(f"é see key={word}. Next",) for word in expected])


def test_fully_redacts_long_tokens_and_preserves_long_non_secrets(spark):
    tokens = [
        f"eyJ{random_string(1, 33)}.eyJ{random_string(2, length)}.{random_string(3, 342)}"
        for length in (500, 20_000)
    ]
    non_secrets = [random_string(4, 20_000), "docs/guide/" * 200 + "index"]
    docs_df = documents(
        spark, enumerate(f"Bearer {word} sent" for word in tokens + non_secrets)
    )
    expected = [
        (f"Bearer {word} sent",) for word in ["[SECRET]", "[SECRET]", *non_secrets]
    ]
    assert_same_rows(
        docs_df.select(learn_secret_formats(docs_df).redact("text")), expected
    )


def test_learns_format_from_long_credentials(spark):
    labels_df = make_df(
        spark,
        "kind string, value string",
        [("seal", f"SL-{random_string(n, 900, 'XYZW')}") for n in range(400)],
    )
    docs_df = documents(spark, [(1, f"use SL-{random_string(777, 900, 'XYZW')} here")])
    assert_same_rows(
        docs_df.select(learn_secret_formats(docs_df, labels_df).redact("text")),
        [("use [SECRET] here",)],
    )


def test_redaction_with_custom_labels_merges_overlaps_and_preserves_nulls(spark):
    labels = [
        *(("badge", f"BDG-{random_string(seed, 14, 'XYZW')}") for seed in range(50)),
        ("badge", None),
        (None, ""),
    ]
    cases = {
        None: None,
        "": "",
        f'a token = "{random_string(1, 40, "0123456789abcdef")}" b': 'a [SECRET]" b',
        f"😀 BDG-{random_string(77, 14, 'XYZW')}, AKIA{random_string(2, 16, 'ABCDEFGH')}": "😀 [SECRET], [SECRET]",
    }
    docs_df = documents(spark, enumerate(cases))
    scanner = learn_secret_formats(
        docs_df, make_df(spark, "kind string, value string", labels)
    )
    assert_same_rows(docs_df.select("text", scanner.redact("text")), cases.items())


def test_automaton_infers_state_chain_for_prefix_and_self_loop_for_random_body():
    states = infer_automaton(
        f"id_{random_string(seed, 30, '0123456789abcdef')}" for seed in range(300)
    )
    assert [sorted(state.targets) for state in states[:3]] == [["i"], ["d"], ["_"]]
    assert len(states) == 4 and set(states[3].targets.values()) == {3}

    body = random_string(-1, 30, "0123456789abcdef")
    assert (
        4 * 30
        < compute_code_length(states, f"id_{body}")
        < 4.4 * 30
        < compute_code_length(states, f"xx_{body}")
    )
    assert compute_code_length(states, f"id_{body}", limit=100) == math.inf
