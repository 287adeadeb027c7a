"""Exact duplicates, found by comparing recipes of content-defined chunks. Uses built-in functions only.

A text is cut where its own content says so, and each chunk is named by a hash. The hashes are verified against the
bytes, so equal recipes prove equal texts. A chunk crosses the network once, however often a task has seen it, and
only the recipes move after that.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.documents import document_key, lower_ascii, sanitize_text
from factloom.llm.salting import with_salted_aggregates
from factloom.operators.frames import with_columns_evaluated_once
from factloom.operators.groups import join_aggregate
from factloom.storage import stage, stage_and_count

# A chunk is a run of units. A unit ends at a full stop, at a line end, or after 256 characters.
_CHUNK_UNIT_PATTERN = r"(?s)[^.\n]{0,255}."
_MAX_TO_MEAN_CHUNK_RATIO = 4


def find_exact_duplicates(
    docs: DataFrame, units_per_chunk: int = 16, hash_bytes: int = 16
) -> DataFrame:
    """Group the texts that are identical once A to Z are lower-cased; the largest id of each group stays.

    Returns for every row `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the lower-cased text) and
    `doc_key`, which `keep_documents` needs. The two parameters change the cost, never the result.

    Null and empty texts form one group. A null id ranks below every other. Repeated rows each count in
    `group_size` and share a verdict. An empty table gives no rows.
    """
    chunked = chunk_texts(docs, units_per_chunk)
    hashes = F.transform("chunks", lambda chunk: _hash_chunk(chunk, hash_bytes))
    recipes = stage(
        chunked.select(
            "doc_key", F.sha2("text", 256).alias("text_sha256"), hashes.alias("hashes")
        )
    )

    chunks = chunked.select("doc_key", F.posexplode("chunks").alias("place", "chunk"))
    recipes = _resolve_hash_collisions(
        recipes, chunks.withColumn("hash", _hash_chunk(F.col("chunk"), hash_bytes))
    )

    grouped = with_salted_aggregates(
        recipes,
        ["hashes", "variants"],
        "doc_key",
        keeper=(F.max, F.col("doc_key")),
        group_size=(F.sum, F.lit(1)),
    )
    return grouped.select(
        "doc_key.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_key") == F.col("keeper")).alias("kept"),
        "text_sha256",
        "doc_key",
    )


def chunk_texts(docs: DataFrame, units_per_chunk: int = 16) -> DataFrame:
    """`doc_key`, the lower-cased `text` and the `chunks` that make it up.

    A chunk ends after a unit whose hash is divisible by `units_per_chunk`, so an edit moves only the cuts near it.
    A long stretch without such a unit is cut at regular distances from its start.
    """
    units = F.col("units")
    longest = _MAX_TO_MEAN_CHUNK_RATIO * units_per_chunk

    def cut_after(unit: Column, place: Column) -> Column:
        return F.when(
            (F.xxhash64(unit) % units_per_chunk == 0) | (place == F.size(units) - 1),
            place + 1,
        )

    def chunks_before(cut: Column, number: Column) -> Column:
        def chunk_from(first: Column) -> Column:
            places = F.sequence(first, F.least(first + longest, cut) - 1)
            return F.concat_ws(
                "", F.transform(places, lambda place: F.get(units, place))
            )

        start = F.coalesce(F.get("cuts", number - 1), F.lit(0))
        return F.transform(F.sequence(start, cut - 1, F.lit(longest)), chunk_from)

    rows = docs.select(document_key(), sanitize_text().alias("text")).withColumn(
        "text", lower_ascii(F.col("text"))
    )
    rows = with_columns_evaluated_once(
        rows, units=F.regexp_extract_all("text", F.lit(_CHUNK_UNIT_PATTERN), 0)
    )
    rows = rows.withColumn("cuts", F.array_compact(F.transform(units, cut_after)))
    rows = with_columns_evaluated_once(
        rows, chunks=F.flatten(F.transform("cuts", chunks_before))
    )
    return rows.select("doc_key", "text", "chunks")


def _hash_chunk(chunk: Column, n_bytes: int) -> Column:
    """A collision costs one more pass over the texts, and 64 bits would have some in a few terabytes."""
    return F.substring(F.unhex(F.md5(chunk)), 1, n_bytes)


def _resolve_hash_collisions(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Complete the hashes to verified identifiers.

    Different chunks with one hash are numbered, and `variants` lists the place and number of each such chunk of a
    text. It is null for a text without any, which is nearly every text.
    """
    spellings = chunks.groupBy("hash").agg(
        F.sort_array(F.collect_set("chunk")).alias("chunks")
    )
    collisions, n_collisions = stage_and_count(
        spellings.filter(F.size("chunks") > 1).select(
            "hash", F.posexplode("chunks").alias("variant", "chunk")
        )
    )
    if not n_collisions:
        return recipes.withColumn(
            "variants", F.lit(None).cast("array<struct<place: int, variant: int>>")
        )
    listed = F.sort_array(F.collect_set(F.struct("place", "variant"))).alias("variants")
    return join_aggregate(
        recipes,
        chunks.join(collisions, ["hash", "chunk"]).groupBy("doc_key").agg(listed),
        ["doc_key"],
    )
