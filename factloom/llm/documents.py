"""Shared helpers for the corpus operators: text normalization, word splitting and document keys."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators.frames import column_named, ensure_splittable
from factloom.operators.groups import keep_first_per_group
from factloom.plans.warehouse import read_table


def read_corpus(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the warehouse's `documents` table, ensuring it can be split across all cores."""
    return ensure_splittable(read_table(spark, warehouse, "documents"))


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which matches `translate` there and is many times faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_on_whitespace(text: Column) -> Column:
    """Split the text into non-empty tokens on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def extract_normalized_words(text: Column) -> Column:
    """Extract lowercased alphanumeric words, discarding punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def document_key() -> Column:
    """Return a composite key of id and text hash. Unlike the id, it is never null and separates texts sharing an id."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `doc_key` and a `row` struct of all input columns, avoiding name collisions with operator columns."""
    return docs.select(
        document_key(), F.struct(*map(column_named, docs.columns)).alias("row")
    )


def filter_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept in `decisions` (`doc_key`, `kept`), preserving all columns.

    Rows with the same id and text are treated as one document and deduplicated.
    """
    # Even a nullability mismatch would add a cast to the join key, which would shuffle the texts a second time.
    keyed_docs = to_keyed_rows(docs).withColumn(
        "doc_key", F.col("doc_key").cast(decisions.schema["doc_key"].dataType)
    )
    keyed_docs = keep_first_per_group(
        keyed_docs, ["doc_key"], [F.to_json(F.col("row").dropFields("text"))]
    )
    return keyed_docs.join(
        decisions.filter("kept").select("doc_key").distinct(), "doc_key", "left_semi"
    ).select("row.*")
