"""Built-in credential patterns that need no training: three base regexes and templates for common API tokens."""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


class BasePattern(NamedTuple):
    """A regex whose match is a secret if its last group (the credential) has at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int


BASE_PATTERNS = (
    BasePattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    BasePattern("access", r"(AKIA[A-Z0-9]+)", 18),
    BasePattern("hex", r"([0-9a-f]{16,})", 16),
)

# Token formats as documented by their issuers. The placeholder <x9> means nine characters from alphabet x.
_ALPHABETS = {
    "d": string.digits,
    "h": string.digits + "abcdef",
    "u": string.digits + string.ascii_uppercase,
    "a": string.digits + string.ascii_letters,
    "w": string.digits + string.ascii_letters + "-_",
}
_TOKEN_TEMPLATES = {
    "aws": ("AKIA<u16>", "ASIA<u16>"),
    "github": ("ghp_<a36>", "gho_<a36>", "ghs_<a36>", "github_pat_<a22>_<a59>"),
    "gitlab": ("glpat-<w20>",),
    "google": ("AIza<w35>",),
    "huggingface": ("hf_<a34>",),
    "jwt": ("eyJ<w33>.eyJ<w40>.<w43>", "eyJ<w33>.eyJ<w150>.<w43>"),
    "npm": ("npm_<a36>",),
    "sendgrid": ("SG.<w22>.<w43>",),
    "shopify": ("shpat_<h32>",),
    "slack": ("xoxb-<d12>-<d13>-<a24>", "xoxp-<d12>-<d12>-<d13>-<h32>"),
    "stripe": ("sk_live_<a24>", "sk_test_<a24>", "rk_live_<a99>"),
}


def iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield `(row index, match)` for each leftmost, non-overlapping match. Texts are pre-filtered with Arrow."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    for row_index, text in zip(
        row_indices.to_pylist(), texts.take(row_indices).to_pylist()
    ):
        for match in re.finditer(pattern, text, re.ASCII):
            yield row_index, match


def iter_base_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    """Yield `(row index, kind, match)` for every secret detected by a base pattern."""
    for kind, pattern, min_length in BASE_PATTERNS:
        for row_index, match in iter_matches(texts, pattern):
            if len(match[match.lastindex]) >= min_length:
                yield row_index, kind, match


def generate_synthetic_tokens(
    spark: SparkSession, n_per_template: int = 100
) -> DataFrame:
    """Generate labeled examples (`kind`, `value`) of common API tokens. The values are random, not real credentials."""
    random_choices = random.Random(0).choices

    def fill_placeholder(placeholder: re.Match) -> str:
        return "".join(
            random_choices(_ALPHABETS[placeholder[1]], k=int(placeholder[2]))
        )

    examples = [
        {"kind": kind, "value": re.sub(r"<(\w)(\d+)>", fill_placeholder, template)}
        for kind, templates in _TOKEN_TEMPLATES.items()
        for template in templates * n_per_template
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples))
