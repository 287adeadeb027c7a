"""Language identification: fit one Kneser-Ney character model per language and pick the lowest cross-entropy.

Rejection is calibrated on held-out texts of each language. They give the model's in-distribution cross-entropy and,
when reversed, approximate its cross-entropy on an unknown language that uses the same alphabet.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.arrays import SortedArrayMap, map_texts
from factloom.llm.documents import sanitize_text
from factloom.llm.kneser_ney import Grams, KneserNey
from factloom.storage import stage_and_count

UNDETERMINED = "und"

_CALIBRATION_SHARE = 4
_MIN_CALIBRATION_TEXTS = 5
_STANDARD_ERRORS = 4
_MODEL_SCHEMA = (
    "lang string, grams array<long>, shares array<float>, contexts array<long>, backoffs array<float>,"
    " calibration array<double>"
)


class Calibration(NamedTuple):
    """Bits per character on in-distribution (`own`) and out-of-distribution (`strange`) texts.

    `spread` is the per-character standard deviation. The defaults apply to a language with too few texts to calibrate,
    and reject nothing.
    """

    own: float = 0.0
    strange: float = np.inf
    spread: float = 0.0

    def strangeness(self, entropy: np.ndarray, n_characters: np.ndarray) -> np.ndarray:
        """Return an outlier score: 0 for typical text, 1 for out-of-distribution text.

        A margin for sampling error is subtracted, so short texts are scored more leniently.
        """
        margin = _STANDARD_ERRORS * self.spread / np.sqrt(n_characters)
        return (entropy - margin - self.own) / (self.strange - self.own)


class LanguageModel(NamedTuple):
    name: str
    model: KneserNey
    calibration: Calibration


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: Sequence[LanguageModel]
    order: int

    def identify(self, text: Column | str, max_outlier_score: float = 0.6) -> Column:
        """Return a struct of `lang`, `score`, `cross_entropy` (bits per character) and `rejected` for the whole text.

        `lang` is the best-matching language even if the text is `rejected` as an outlier. `score`, from 0 to 1, is
        that language's posterior probability, discounted by the outlier score. Ties go to the first language name.
        A text that is null or has no letters is `und` with score 0, and is rejected. If no language was trained,
        all other texts are also `und`, but are not rejected.
        """
        schema = "struct<lang: string, score: double, cross_entropy: double, rejected: boolean>"
        return map_texts(
            lambda texts: self._identify(texts.to_pylist(), max_outlier_score),
            schema,
            text,
        )

    def _identify(self, texts: list[str], max_outlier_score: float) -> pa.Array:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        is_scored = has_letter & bool(self.languages)
        names, entropy, posterior, outlier_score = (
            self._nearest(texts) if self.languages else (UNDETERMINED, 0, 0, 0)
        )
        columns = {
            "lang": pa.array(np.where(is_scored, names, UNDETERMINED).tolist()),
            "score": pa.array(
                is_scored * posterior * np.clip(1.0 - outlier_score, 0, 1)
            ),
            "cross_entropy": pa.array(
                np.where(is_scored, entropy, np.nan), mask=~is_scored
            ),
            "rejected": pa.array(~has_letter | (outlier_score > max_outlier_score)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _nearest(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Return the name, cross-entropy, posterior and outlier score of each text's best-matching language."""
        ngrams = Grams.of(texts, self.order)
        n_characters = np.maximum(np.diff(ngrams.offsets), 1)
        entropies = np.array(
            [
                ngrams.means(language.model.bits(ngrams.distinct))
                for language in self.languages
            ]
        )
        best_index = entropies.argmin(axis=0)
        entropy = entropies.min(axis=0)
        posterior = 1 / np.exp2((entropy - entropies) * n_characters).sum(axis=0)
        calibration = Calibration(
            *np.array([language.calibration for language in self.languages])[
                best_index
            ].T
        )
        names = np.array([language.name for language in self.languages], object)[
            best_index
        ]
        return names, entropy, posterior, calibration.strangeness(entropy, n_characters)


def train_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    bytes_per_language: int = 2 << 20,
    total_bytes: int = 32 << 20,
) -> LanguageIdentifier:
    """Train on the `text` and `lang` columns, fitting each language in a separate task.

    Each language is fitted on a hash-based sample of its distinct, untruncated texts. Samples are capped at
    `bytes_per_language` each and `total_bytes` overall, which bounds task and model size. Rows with no language or no
    letters, and texts larger than a language's sample budget, are ignored.
    """
    sample = _sample_training_texts(
        labelled_df, bytes_per_language, total_bytes
    ).groupBy("lang")
    fitted = (
        sample.applyInArrow(lambda texts: _fit_language(texts, order), _MODEL_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    languages = []
    for name, *fields in zip(*fitted.columns):
        ngrams, probs, contexts, backoffs, calibration = (
            field.values.to_numpy() for field in fields
        )
        model = KneserNey(
            SortedArrayMap(ngrams, probs), SortedArrayMap(contexts, backoffs)
        )
        languages.append(LanguageModel(name.as_py(), model, Calibration(*calibration)))
    return LanguageIdentifier(languages, order)


def _sample_training_texts(
    labelled_df: DataFrame, bytes_per_language: int, total_bytes: int
) -> DataFrame:
    """Downsample each language to about twice its byte budget before shuffling any text, then trim to the budget."""
    size = F.octet_length("text")
    df = labelled_df.filter(
        F.col("lang").isNotNull()
        & F.col("text").rlike(r"\p{L}")
        & (size <= bytes_per_language)
    )
    df = df.select(
        F.col("lang").cast("string"),
        "text",
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("draw"),
    )
    distinct_df = df.select("lang", "draw", size.alias("size")).distinct()
    totals = distinct_df.groupBy("lang").agg(
        F.sum("size").alias("total"), F.min("draw").alias("lowest")
    )
    totals, n_languages = stage_and_count(totals)
    budget = min(bytes_per_language, total_bytes // max(n_languages, 1))

    candidates = df.join(totals, "lang").filter(
        F.col("draw") <= F.col("lowest") + 2 * budget / F.col("total")
    )
    candidates = (
        candidates.filter(size <= budget)
        .select("lang", sanitize_text().alias("text"), "draw")
        .distinct()
    )
    cumulative_bytes = F.sum(size).over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("spent", cumulative_bytes).filter(
        F.col("spent") <= budget
    )


def _fit_language(sample: pa.Table, order: int) -> pa.Table:
    texts = sample.sort_by("draw")["text"].to_pylist()
    probs, backoffs = KneserNey.fit(Grams.of(texts, order))
    return pa.table(
        {
            "lang": sample["lang"][:1],
            "grams": [probs.keys],
            "shares": [probs.values],
            "contexts": [backoffs.keys],
            "backoffs": [backoffs.values],
            "calibration": [np.array(_calibrate(texts, order))],
        }
    )


def _calibrate(texts: list[str], order: int) -> Calibration:
    """Calibrate on a held-out split, using medians for robustness to mislabelled and junk texts."""
    held_out = texts[: len(texts) // _CALIBRATION_SHARE]
    if len(held_out) < _MIN_CALIBRATION_TEXTS:
        return Calibration()
    model = KneserNey.fit(Grams.of(texts[len(held_out) :], order))
    forward = Grams.of(held_out, order)
    backward = Grams.of([text[::-1] for text in held_out], order)
    bits = model.bits(forward.distinct)
    inlier_entropy = np.median(forward.means(bits))
    outlier_entropy = np.median(backward.means(model.bits(backward.distinct)))
    return (
        Calibration(inlier_entropy, outlier_entropy, bits[forward.ending_at].std())
        if outlier_entropy > inlier_entropy
        else Calibration()
    )
