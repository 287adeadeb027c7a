"""Detect licences by the Dice coefficient of passage and template word bigrams, using only Spark built-in functions.

A passage is a whole text, a paragraph, a line, a sentence or a sliding window. A window has the same word count as a
template and is aligned with it on a shared bigram, so a notice is detected regardless of line wrapping or surrounding
text. Two lossless filters limit the number of comparisons: a passage must be close to the template in size, and it must
contain at least one of a few anchor bigrams, without which it cannot reach the threshold.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from factloom.llm.documents import document_key, extract_normalized_words, sanitize_text
from factloom.llm.licence_templates import TEMPLATES
from factloom.operators.frames import with_columns_evaluated_once
from factloom.operators.groups import join_aggregate

# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 8 << 20
# Delimiters for paragraphs (a line with no letters or digits), lines and sentences.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s|\n")
_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match every passage against the (licence, text) `templates`, ignoring case, whitespace and punctuation.

    A passage matches its most similar template if the Dice coefficient is at least `threshold`. For each input row,
    returns `doc_id`, the best `licence` with its `dice` score, and the sorted list of all detected `licences`. Ties go
    to the longer template, then to the first licence name. A window may exclude the words that identify a licence, so
    it only matches templates of the same length, and only if it contains bigrams that distinguish the template from
    those of other licences.

    Null, empty or unmatched texts yield null, null and an empty list. Duplicate input rows each produce an output row.
    Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    templates_df = _build_template_bigrams(docs.sparkSession, templates)
    template_rows = templates_df.collect()
    passages = _extract_candidate_passages(
        docs,
        _select_anchor_bigrams([row["template"] for row in template_rows], threshold),
        _build_sliding_windows(template_rows),
    )
    distinguishing_bigrams = _typed_literal(
        _find_distinguishing_bigrams(template_rows, threshold),
        "map<string, array<array<string>>>",
    )
    templates_df = templates_df.select(
        "licence",
        "template",
        "n_words",
        distinguishing_bigrams[F.col("number").cast("string")].alias("marks"),
    )

    size = F.size("bigrams")
    template_size = F.size("template")
    min_size = F.ceil(template_size * threshold / (2 - threshold) - _EPSILON)
    max_size = F.floor(template_size * (2 - threshold) / threshold + _EPSILON)
    bucketed_df = templates_df.withColumn(
        "size_class",
        F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size))),
    )
    join_condition = (_size_bucket(size) == F.col("size_class")) & size.between(
        min_size, max_size
    )
    join_condition &= F.col("window_words").isNull() | (
        F.col("window_words") == F.col("n_words")
    )
    dice = 2 * F.size(F.array_intersect("bigrams", "template")) / (size + template_size)
    scored_df = with_columns_evaluated_once(
        passages.join(F.broadcast(bucketed_df), join_condition), dice=dice
    )

    sort_key = F.struct((-F.col("dice")).alias("loss"), -template_size, "licence")
    is_unambiguous = F.col("window_words").isNull() | F.forall(
        "marks", lambda diff: F.arrays_overlap("bigrams", diff)
    )
    matches = scored_df.filter((F.col("dice") >= threshold) & is_unambiguous)
    best_matches = matches.groupBy("doc_key", "passage").agg(
        F.min(sort_key).alias("best")
    )
    doc_licences = best_matches.groupBy("doc_key").agg(
        F.min("best").alias("best"), F.collect_set("best.licence").alias("licences")
    )
    return join_aggregate(
        docs.select(document_key()), doc_licences, ["doc_key"]
    ).select(
        "doc_key.doc_id",
        "best.licence",
        (-F.col("best.loss")).alias("dice"),
        F.coalesce(F.sort_array("licences"), F.array()).alias("licences"),
    )


def _typed_literal(value: dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _size_bucket(size: Column) -> Column:
    return F.floor(F.log2(size))


def _bigram_at(word: Column, place: Column) -> Column:
    """Return the bigram starting at index `place` of the `words` column, or null for the last word."""
    return F.concat(word, F.lit(" "), F.get("words", place + 1))


def _distinct_bigrams() -> Column:
    return F.array_distinct(F.array_compact(F.transform("words", _bigram_at)))


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return `number`, `licence`, `words`, `n_words` and distinct bigrams (`template`) for each multi-word template."""
    templates_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in templates]
    )
    if len(templates_json) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARACTERS} characters; scan with some at a time"
        )
    entries = F.from_json(
        F.lit(templates_json), "array<struct<licence: string, text: string>>"
    )
    df = spark.range(1).select(F.posexplode(entries).alias("number", "entry"))
    df = df.withColumn("words", extract_normalized_words(F.col("entry.text"))).filter(
        F.size("words") > 1
    )
    df = df.select(
        "number", "entry.licence", "words", _distinct_bigrams().alias("template")
    )
    return df.withColumn("n_words", F.size("words"))


def _min_overlap(bigrams: Sequence[str], threshold: float) -> int:
    """Return the minimum number of a template's bigrams that a matching passage must contain."""
    return max(1, math.ceil(len(bigrams) * threshold / (2 - threshold) - _EPSILON))


def _find_distinguishing_bigrams(
    templates: Sequence[Row], threshold: float
) -> dict[int, list[list[str]]]:
    """Map each template number to the bigrams that distinguish it from each similar template of another licence."""
    bigram_sets = [(row["licence"], frozenset(row["template"])) for row in templates]
    diffs_by_template = {}
    for row, (licence, bigrams) in zip(templates, bigram_sets):
        max_missing = len(bigrams) - _min_overlap(row["template"], threshold)
        diffs = {
            bigrams - other_bigrams
            for other_licence, other_bigrams in bigram_sets
            if other_licence != licence
        }
        diffs_by_template[row["number"]] = sorted(
            sorted(diff) for diff in diffs if 0 < len(diff) <= max_missing
        )
    return diffs_by_template


def _build_sliding_windows(templates: Sequence[Row]) -> Column:
    """Return the `text` and `window_words` of each window over `words`, shifting out-of-bounds windows to fit."""
    alignments = defaultdict(set)
    for words in (row["words"] for row in templates):
        for offset, pair in enumerate(zip(words, words[1:])):
            alignments[" ".join(pair)].add((offset, len(words)))
    bigram_index = {
        bigram: [{"offset": pos, "length": n} for pos, n in sorted(entries)]
        for bigram, entries in alignments.items()
    }
    bigram_lookup = _typed_literal(
        bigram_index, "map<string, array<struct<offset: bigint, length: bigint>>>"
    )
    n_words = F.size("words")

    def get_spans_at(word: Column, place: Column) -> Column:
        """Return window spans with start and length packed into one integer, as Spark deduplicates structs slowly."""

        def encode_span(alignment: Column) -> Column:
            start = F.greatest(
                F.least(place - alignment["offset"], n_words - alignment["length"]),
                F.lit(0),
            )
            return F.shiftleft(start, 32) + alignment["length"]

        bigram = _bigram_at(word, place)
        valid_alignments = F.filter(
            bigram_lookup[bigram], lambda alignment: alignment["length"] <= n_words
        )
        return F.when(
            bigram.isin(*bigram_index), F.transform(valid_alignments, encode_span)
        )

    def extract_window(span: Column) -> Column:
        start = F.shiftright(span, 32).cast("int")
        length = (span % (1 << 32)).cast("int")
        text = F.concat_ws(" ", F.slice("words", start + 1, length))
        return F.struct(text.alias("text"), length.alias("window_words"))

    return F.transform(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform("words", get_spans_at)))
        ),
        extract_window,
    )


def _select_anchor_bigrams(
    templates: Sequence[Sequence[str]], threshold: float
) -> list[str]:
    """Select anchor bigrams such that every matching passage contains at least one (prefix filtering).

    A match shares at least threshold / (2 - threshold) of a template's bigrams. The template's longest bigrams, which
    tend to be its rarest, are selected until less than that fraction remains.
    """
    anchors = set()
    for bigrams in templates:
        anchors.update(sorted(bigrams, key=len)[_min_overlap(bigrams, threshold) - 1 :])
    return sorted(anchors)


def _extract_candidate_passages(
    docs: DataFrame, anchors: Sequence[str], windows: Column
) -> DataFrame:
    """Return `doc_key`, `passage` index, `window_words` and distinct `bigrams` for each passage with an anchor."""
    first_words = sorted({anchor.partition(" ")[0] for anchor in anchors})

    def starts_anchor(word: Column, place: Column) -> Column:
        return word.isin(*first_words) & _bigram_at(word, place).isin(*anchors)

    def filter_by_anchors(df: DataFrame) -> DataFrame:
        tokenized_df = with_columns_evaluated_once(
            df, words=extract_normalized_words(F.col("text"))
        )
        return tokenized_df.filter(F.size(F.filter("words", starts_anchor)) > 0)

    texts = filter_by_anchors(
        docs.select(document_key(), sanitize_text().alias("text"))
    )
    chunks = F.array_distinct(
        F.concat(
            F.array("text"),
            *(F.split("text", delimiter) for delimiter in _PASSAGE_DELIMITERS),
        )
    )
    chunk_structs = F.transform(
        chunks,
        lambda chunk: F.struct(
            chunk.alias("text"), F.lit(None).cast("int").alias("window_words")
        ),
    )
    passages = texts.select(
        "doc_key",
        F.posexplode(F.concat(chunk_structs, windows)).alias("passage", "cut"),
    )
    passages = filter_by_anchors(passages.select("doc_key", "passage", "cut.*"))
    return with_columns_evaluated_once(passages, bigrams=_distinct_bigrams()).select(
        "doc_key", "passage", "window_words", "bigrams"
    )
