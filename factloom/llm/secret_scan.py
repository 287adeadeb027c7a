"""Detect and redact secrets using base patterns and credential formats inferred from examples.

Labelled credentials come from base pattern matches in the corpus and from the caller. A probabilistic automaton is
fitted to each group of credentials. Every long run of token characters is then a candidate, and is flagged as a secret
if it is typical of a format and far more likely under it than under a character bigram model of the corpus's prose.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.arrays import to_byte_buffer, map_texts, iter_text_slices
from factloom.llm.automata import State, compute_code_length, infer_automaton
from factloom.llm.credential_patterns import (
    BASE_PATTERNS,
    iter_base_matches,
    iter_matches,
    generate_synthetic_tokens,
)
from factloom.llm.documents import sanitize_text
from factloom.operators.groups import top_n_per_group
from factloom.storage import stage

INFERRED_KIND = "format"
SECRET_KINDS = (*(pattern.kind for pattern in BASE_PATTERNS), INFERRED_KIND)

# A candidate is a long run of token characters, or a long substring of one, e.g. inside a URL or after `key=`.
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*"
_CANDIDATE_PART_PATTERN = re.compile(r"[A-Za-z0-9_-]{16,}")
_CHARACTER_SETS = {"lower": "[a-z]", "upper": "[A-Z]", "nonhex": "[^0-9a-fA-F]"}
_MIN_EXAMPLES = 5
# Factors by which a candidate may deviate from its format's examples, in length and in bits per character.
_LENGTH_TOLERANCE = 1.5
_BIT_RATE_TOLERANCE = 1.1
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a secret as code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


class SecretFormat(NamedTuple):
    """An automaton with the minimum length and maximum bits per character allowed for a matching string.

    There is no maximum length. Because a long random body could mask a mismatched start, a string longer than
    `opening_length` must also meet the bit rate limit over that many leading characters, and must start with the
    examples' common `prefix`.
    """

    name: str
    states: list[State]
    min_length: float
    opening_length: int
    max_rate: float
    prefix: str

    def explains(self, candidate: str, max_bits: float) -> bool:
        def is_within_bit_limit(text: str, bit_budget: float) -> bool:
            limit = min(bit_budget, self.max_rate * len(text))
            return compute_code_length(self.states, text, limit) <= limit

        head = candidate[: self.opening_length]
        if head != candidate and not (
            head.startswith(self.prefix) and is_within_bit_limit(head, np.inf)
        ):
            return False
        return len(candidate) >= self.min_length and is_within_bit_limit(
            candidate, max_bits
        )


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets. `prose_bits` holds the cost in bits of each byte in prose, given the previous byte."""

    formats: Sequence[SecretFormat]
    prose_bits: np.ndarray
    min_evidence_bits: float

    def spans(self, text: Column | str) -> Column:
        """Return all secrets in the text as (`kind`, `start`, `end`) structs, sorted by start, then `SECRET_KINDS` order.

        Spans may overlap, but an inferred span is only added if not already fully covered. A null text has no spans.
        """
        spans_type = "array<struct<kind: string, start: bigint, end: bigint>>"
        return map_texts(
            lambda texts: pa.array(self._find(texts), _SPANS_TYPE), spans_type, text
        )

    def redact(self, text: Column | str, mask: str = "[SECRET]") -> Column:
        """Replace each secret with `mask`, merging overlapping spans. Nulls and texts without secrets are unchanged."""

        def redact_texts(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self._find(texts))
            return pa.array(
                [
                    _mask_spans(text, spans, mask) if spans else None
                    for text, spans in pairs
                ],
                pa.string(),
            )

        return F.coalesce(map_texts(redact_texts, "string", text), text)

    def _find(self, texts: pa.Array) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        covered = [bytearray(size) for size in pc.binary_length(texts).to_pylist()]

        def add_span(row: int, kind: str, start: int, end: int) -> None:
            spans[row].append(Span(kind, start, end))
            covered[row][start:end] = b"\1" * (end - start)

        for row, kind, match in iter_base_matches(texts):
            add_span(row, kind, *match.span())
        for row, candidate in iter_matches(texts, _CANDIDATE_PATTERN):
            part_spans = [
                part.span()
                for part in _CANDIDATE_PART_PATTERN.finditer(
                    candidate.string, *candidate.span()
                )
            ]
            for start, end in dict.fromkeys([candidate.span(), *part_spans]):
                if 0 in covered[row][start:end] and self._is_secret(
                    candidate.string[start:end]
                ):
                    add_span(row, INFERRED_KIND, start, end)
        return [
            sorted(
                row_spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
            )
            for row_spans in spans
        ]

    def _is_secret(self, candidate: str) -> bool:
        byte_values = np.frombuffer(f" {candidate} ".encode(), np.uint8)
        max_bits = (
            float(self.prose_bits[byte_values[:-1], byte_values[1:]].sum())
            - self.min_evidence_bits
        )
        return any(
            secret_format.explains(candidate, max_bits)
            for secret_format in self.formats
        )


def learn_secret_formats(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    max_examples: int = 400,
    min_evidence_bits: float = 20,
    bytes_per_format: int = 256 << 10,
) -> SecretScanner:
    """Train a scanner on the `text` of `docs` and on `labelled` (`kind`, `value`; default: `generate_synthetic_tokens`).

    One format is fitted per credential kind and character set. Each uses at most `max_examples` distinct credentials,
    sampled by hash regardless of length and totalling at most `bytes_per_format`, which bounds both the task size and
    the model size. A format needs five examples, so each credential is truncated to a fifth of that byte budget.
    Null and duplicate credentials are ignored.
    Whatever its length, a candidate must encode in at least `min_evidence_bits` fewer bits under a format than as prose.
    """
    texts = docs.select(sanitize_text().alias("text"))
    training_data = stage(
        texts.mapInArrow(
            _extract_training_data, "kind string, value string, pairs array<long>"
        )
    )
    labelled = (
        generate_synthetic_tokens(docs.sparkSession) if labelled is None else labelled
    )
    credentials = training_data.select("kind", "value").unionByName(
        labelled.select("kind", "value")
    )
    formats = _infer_formats(credentials, max_examples, bytes_per_format)
    return SecretScanner(
        formats, _compute_prose_bigram_costs(training_data), min_evidence_bits
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, position = [], 0
    for _, start, end in spans:
        if start >= position:
            parts += [text[position:start], mask]
        position = max(position, end)
    return "".join(parts) + text[position:]


def _extract_training_data(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per credential matched by a base pattern, then one with the partition's prose byte bigram counts."""
    schema = pa.schema(
        {"kind": pa.string(), "value": pa.string(), "pairs": pa.list_(pa.int64())}
    )
    bigram_counts = np.zeros(1 << 16, np.int64)
    for texts in iter_text_slices(batch["text"] for batch in batches):
        labelled = [
            {"kind": kind, "value": match[match.lastindex]}
            for _, kind, match in iter_base_matches(texts)
        ]
        yield pa.RecordBatch.from_pylist(labelled, schema)
        prose, _ = to_byte_buffer(
            pc.replace_substring_regex(texts, _CANDIDATE_PATTERN, " ")
        )
        bigram_counts += np.bincount(
            prose[:-1].astype(np.uint16) << 8 | prose[1:], minlength=len(bigram_counts)
        )
    yield pa.RecordBatch.from_pylist(
        [{"pairs": bigram_counts}] if bigram_counts.any() else [], schema
    )


def _compute_prose_bigram_costs(training_data: DataFrame) -> np.ndarray:
    partial_counts = training_data.select(
        F.posexplode("pairs").alias("pair", "n")
    ).filter("n > 0")
    totals = partial_counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = (
        np.bincount(totals["pair"].to_numpy(), totals["n"].to_numpy(), 1 << 16).reshape(
            256, 256
        )
        + 0.5
    )
    return np.log2(counts.sum(axis=1, keepdims=True) / counts)


def _infer_formats(
    credentials: DataFrame, max_examples: int, bytes_per_format: int
) -> list[SecretFormat]:
    value = F.col("value")
    name = F.concat_ws(
        " ",
        "kind",
        *(
            F.when(value.rlike(pattern), charset)
            for charset, pattern in _CHARACTER_SETS.items()
        ),
    )
    truncated_value = F.substring(value, 1, bytes_per_format // _MIN_EXAMPLES).alias(
        "value"
    )
    non_empty = credentials.filter(value != "").select(
        name.alias("name"), truncated_value
    )
    sampled = top_n_per_group(
        non_empty.distinct(), ["name"], [F.xxhash64(value), value], max_examples, "rank"
    )
    cumulative_bytes = F.sum(F.octet_length(value)).over(
        Window.partitionBy("name").orderBy("rank")
    )
    examples = sampled.withColumn("spent", cumulative_bytes).filter(
        F.col("spent") <= bytes_per_format
    )
    format_rows = (
        examples.groupBy("name").applyInArrow(_infer_format, "format string").collect()
    )
    return [
        SecretFormat(name, [State(*state) for state in states], *constraints)
        for name, states, *constraints in map(
            json.loads, sorted(row["format"] for row in format_rows)
        )
    ]


def _infer_format(group: pa.Table) -> pa.Table:
    examples = sorted(group["value"].to_pylist())
    if len(examples) < _MIN_EXAMPLES:
        return pa.table({"format": pa.array([], pa.string())})
    states = infer_automaton(examples)
    lengths = [len(example) for example in examples]
    max_bit_rate = max(
        compute_code_length(states, example) / len(example) for example in examples
    )
    limits = (
        min(lengths) / _LENGTH_TOLERANCE,
        int(max(lengths) * _LENGTH_TOLERANCE),
        max_bit_rate * _BIT_RATE_TOLERANCE,
    )
    return pa.table(
        {
            "format": [
                json.dumps(
                    SecretFormat(
                        group["name"][0].as_py(),
                        states,
                        *limits,
                        commonprefix(examples),
                    )
                )
            ]
        }
    )
