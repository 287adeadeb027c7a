"""Quality rules: remove boilerplate lines repeated across a host's documents and reject documents with too little left.

Uses built-in functions only. Texts are read once and never shuffled; only line hashes are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.llm.documents import (
    document_key,
    to_keyed_rows,
    extract_normalized_words,
    split_on_whitespace,
    sanitize_text,
)
from factloom.operators.frames import with_columns_evaluated_once
from factloom.operators.groups import join_aggregate
from factloom.storage import stage

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 8
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is repeated if it appears in more than `min_line_documents` of its host's documents. A passage of one or more
    consecutive repeated lines is boilerplate, regardless of host size, if it has at least `passage_words` words.

    Shorter passages, such as headings, recur by chance as a host grows. Their lines are boilerplate only if they appear
    in more than a `line_share` fraction of the host's documents, or in more than `max_line_documents` documents.
    """

    line_share: float = 0.005
    min_line_documents: int = 3
    max_line_documents: int = 1000
    min_words: int = 20
    max_repeat_percent: int = 30
    max_removed_percent: int = 50
    passage_words: int = _REPEAT_WINDOW


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a pass/fail result for every row.

    Returns `doc_id` and
    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words
      covered by a repeated 8-gram), all computed before boilerplate removal;
    - `base_failed`: the original text is too short or too repetitive;
    - `kept`: the text passed the base checks and enough of it remains after boilerplate removal;
    - `n_removed_words`, `removed_lines` (zero-based) and `doc_key`, for use by `remove_boilerplate`.

    Boilerplate matching ignores case, whitespace and punctuation; a line with no letter or digit is never boilerplate.
    A null text has no words and fails. Null hosts are treated as a single host. Rows with the same id and text count
    as one document and get the same result. Empty input returns no rows.
    """
    metrics = stage(_compute_metrics(docs, host_col))
    df = join_aggregate(
        metrics.drop("lines"), _find_boilerplate_lines(metrics, thresholds), ["doc_key"]
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    too_little_left = (n_words - n_removed < thresholds.min_words) | (
        100 * n_removed > thresholds.max_removed_percent * n_words
    )
    return df.select(
        "doc_key.doc_id",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_little_left).alias("kept"),
        n_removed.alias("n_removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
        "doc_key",
    )


def remove_boilerplate(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of `docs` that passed `evaluate_quality`, with all columns intact and boilerplate lines removed."""
    removals = (
        quality_results.filter("kept")
        .groupBy("doc_key")
        .agg(F.max("removed_lines").alias("removed_lines"))
    )
    df = join_aggregate(to_keyed_rows(docs), removals, ["doc_key"], "inner")
    df = with_columns_evaluated_once(df, lines=F.split(sanitize_text("row.text"), "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return df.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _compute_metrics(docs: DataFrame, host_col: str) -> DataFrame:
    """Compute per-text metrics, plus the index, hash and word count of each line that has a letter or digit."""

    def build_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"),
            F.xxhash64(F.concat_ws(" ", extract_normalized_words(line))).alias("hash"),
            F.size(F.get("words_by_line", index)).alias("n_words"),
        )

    df = docs.select(
        document_key(),
        F.xxhash64(host_col).alias("host"),
        sanitize_text().alias("text"),
    )
    df = df.withColumn("lines", F.split("text", "\n"))
    df = with_columns_evaluated_once(
        df, words_by_line=F.transform("lines", lambda line: split_on_whitespace(line))
    )
    non_blank_lines = F.filter(
        "lines", lambda _, index: F.size(F.get("words_by_line", index)) > 0
    )
    df = df.select(
        "doc_key",
        "host",
        F.flatten("words_by_line").alias("words"),
        F.regexp_count("text", F.lit(_SYMBOL_PATTERN)).alias("n_symbols"),
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))).alias(
            "n_dup_lines"
        ),
        F.filter(
            F.transform("lines", build_line_struct),
            lambda line: line["hash"] != F.xxhash64(F.lit("")),
        ).alias("lines"),
    )
    df = df.withColumns(
        {"n_words": F.size("words"), "word_chars": F.length(F.concat_ws("", "words"))}
    )
    metric_cols = (F.col(name).cast("bigint") for name in _METRIC_COLUMNS)
    return _with_repeated_word_count(df).select(
        "doc_key", "host", "lines", *metric_cols
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add `n_repeat_words`. A hash check rules out most texts; the rest have their n-grams sorted and compared as text."""

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(F.get("words", start + offset) for offset in range(_REPEAT_WINDOW))
        )

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["text"].isin(
            F.get("windows", index - 1)["text"], F.get("windows", index + 1)["text"]
        )

    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.get("repeats", index + 1) - start, F.lit(_REPEAT_WINDOW))

    n_ngrams = F.size("words") - _REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(0), n_ngrams - 1)
    n_distinct_hashes = F.size(
        F.array_distinct(
            F.transform(starts, lambda start: F.xxhash64(build_ngram(start)))
        )
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(build_ngram(start).alias("text"), start.alias("start")),
    )
    df = df.withColumn(
        "windows",
        F.when((n_ngrams > 1) & (n_distinct_hashes < n_ngrams), F.sort_array(ngrams)),
    )
    df = df.withColumn(
        "repeats", F.sort_array(F.filter("windows", is_duplicate)["start"])
    )
    n_covered = F.aggregate(
        F.transform("repeats", count_non_overlapping_words),
        F.lit(0),
        lambda acc, n: acc + n,
    )
    return df.withColumn("n_repeat_words", F.coalesce(n_covered, F.lit(0)))


def _find_boilerplate_lines(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return `removed_lines` and `n_removed_words` for each `doc_key` that has boilerplate."""
    unique_docs = metrics.groupBy("doc_key").agg(
        F.min("host").alias("host"), F.first("lines").alias("lines")
    )
    scaled_limit = F.greatest(
        F.count("*") * thresholds.line_share, F.lit(thresholds.min_line_documents)
    )
    host_limits = unique_docs.groupBy("host").agg(
        F.least(scaled_limit, F.lit(thresholds.max_line_documents)).alias("limit")
    )

    by_line = unique_docs.select(
        "host", F.explode(F.array_distinct("lines.hash")).alias("hash")
    ).groupBy("host", "hash")
    repeated_lines = by_line.count().filter(
        F.col("count") > thresholds.min_line_documents
    )
    is_frequent = (F.col("count") > F.col("limit")).alias("frequent")
    repeated_lines = stage(
        join_aggregate(repeated_lines, host_limits, ["host"]).select(
            "host", "hash", is_frequent
        )
    )

    lines = unique_docs.select(
        "doc_key", "host", F.posexplode("lines").alias("place", "line")
    )
    lines = lines.select("doc_key", "host", "place", "line.*").join(
        repeated_lines, ["host", "hash"]
    )
    doc_window = Window.partitionBy("doc_key").orderBy("place")
    lines = lines.withColumn(
        "passage", F.col("place") - F.row_number().over(doc_window)
    )
    lines = lines.withColumn(
        "passage_words", F.sum("n_words").over(Window.partitionBy("doc_key", "passage"))
    )
    boilerplate = lines.filter(
        F.col("frequent") | (F.col("passage_words") >= thresholds.passage_words)
    )
    return boilerplate.groupBy("doc_key").agg(
        F.sort_array(F.collect_list("number")).alias("removed_lines"),
        F.sum("n_words").alias("n_removed_words"),
    )
