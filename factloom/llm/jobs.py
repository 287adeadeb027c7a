"""Predefined jobs, each applying one operator to the full `documents` or `pages` table of a warehouse directory.

Jobs return one row per document, page or piece. Large outputs, such as token ids, are reported as digests that can be
compared across runs; call the operators directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.bpe import BytePairCodec
from factloom.llm.documents import read_corpus
from factloom.llm.exact_dedup import find_exact_duplicates
from factloom.llm.language_id import train_language_identifier
from factloom.llm.licence_scan import scan_licences
from factloom.llm.packing import split_into_pieces, pack_pieces
from factloom.llm.page_text import extract_main_text
from factloom.llm.pseudo_likelihood import score_documents
from factloom.llm.quality_rules import evaluate_quality
from factloom.llm.secret_scan import INFERRED_KIND, learn_secret_formats
from factloom.llm.simhash import find_near_duplicates
from factloom.operators.frames import with_columns_evaluated_once
from factloom.plans.warehouse import read_table


def exact_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is retained."""
    return find_exact_duplicates(read_corpus(spark, warehouse)).drop("doc_key")


def packed_pieces(
    spark: SparkSession, warehouse: str, vocabulary: str | None = None
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most 1,024 tokens."""
    pieces = split_into_pieces(
        read_table(spark, warehouse, "documents"), BytePairCodec(vocabulary)
    )
    digest = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def document_licences(spark: SparkSession, warehouse: str) -> DataFrame:
    """Detect the licences declared in each document."""
    licences = scan_licences(read_corpus(spark, warehouse))
    return licences.withColumn("licences", F.array_join("licences", ","))


def page_texts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, warehouse, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_shared_lines",
    )


def document_secrets(spark: SparkSession, warehouse: str) -> DataFrame:
    """Report the secrets in each document as `kind:start:end` spans, with match counts for the base patterns."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus(spark, warehouse)
    return docs.select(
        "doc_id", learn_secret_formats(docs).spans("text").alias("spans")
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != INFERRED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(INFERRED_KIND),
    )


def document_likelihoods(spark: SparkSession, warehouse: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    return score_documents(read_corpus(spark, warehouse))


def document_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each document's quality metrics and check that enough text remains without its source's boilerplate."""
    quality = evaluate_quality(read_corpus(spark, warehouse))
    n_removed_lines = F.size("removed_lines").cast("bigint")
    return quality.withColumn("n_removed_lines", n_removed_lines).drop(
        "removed_lines", "doc_key"
    )


def document_languages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_corpus(spark, warehouse)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    identifier = train_language_identifier(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        identifier.identify("text").alias("found"),
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def token_round_trip(
    spark: SparkSession, warehouse: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode it back to text."""
    codec = BytePairCodec(vocabulary)
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    return with_columns_evaluated_once(docs, ids=codec.encode("text")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = find_near_duplicates(read_corpus(spark, warehouse)).drop("doc_key")
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
