"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the warehouse directory. Every stage except the
last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm.bpe import BytePairCodec
from factloom.llm.documents import filter_documents, read_corpus
from factloom.llm.exact_dedup import find_exact_duplicates
from factloom.llm.language_id import train_language_identifier
from factloom.llm.packing import split_into_pieces, pack_pieces
from factloom.llm.secret_scan import learn_secret_formats
from factloom.llm.simhash import find_near_duplicates
from factloom.storage import scratch_scope, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop documents with no letters or an unknown language."""
    return docs.filter(~train_language_identifier(docs).identify("text")["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the largest id."""
    return filter_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest id in each group."""
    return filter_documents(
        docs, find_near_duplicates(docs, shingle_words=4, max_distance=4)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the text and update `n_chars` if that column exists. No rows are dropped."""
    redacted = learn_secret_formats(docs).redact("text")
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        length = F.length(redacted).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(redacted != F.col("text"), length).otherwise(
            F.col("n_chars")
        )
    return docs.withColumns(updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and position in a sequence of at most 1,024 tokens."""
    return pack_pieces(split_into_pieces(docs, BytePairCodec())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    with scratch_scope() as retain_result:
        docs = read_corpus(spark, sf_dir)
        for _, apply_stage in STAGES:
            with scratch_scope() as retain_stage_output:
                retain_stage_output(docs := stage(apply_stage(spark, docs, sf_dir)))
        retain_result(docs)
    return docs
