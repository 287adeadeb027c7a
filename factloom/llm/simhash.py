"""Near-duplicate detection: SimHash fingerprints, linked by Hamming distance and grouped into connected components."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.arrays import map_texts
from factloom.llm.documents import document_key
from factloom.llm.hamming_index import build_fingerprint_edges
from factloom.llm.salting import with_salted_aggregates
from factloom.operators.graphs import connected_components
from factloom.operators.groups import join_aggregate
from factloom.storage import stage

_HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within a Hamming distance of `max_distance`.

    For every row, returns `doc_id`, `fingerprint`, `component_id` (the smallest id in its cluster), `kept` (whether it
    is that document) and `doc_key`, which `filter_documents` needs. Only distinct fingerprints are searched.

    Texts without words have fingerprint zero and are clustered like any others. Null ids sort last.
    Duplicate rows get the same result. Empty input returns no rows.
    """
    fingerprints = stage(
        docs.select(
            document_key(), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    clustered = join_aggregate(fingerprints, components, ["fingerprint"])
    clustered = stage(
        clustered.withColumn("component", F.coalesce("component", "fingerprint"))
    )

    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("nameless"), "doc_key")
    return with_salted_aggregates(
        clustered, ["component"], "doc_key", first=(F.min, sort_key)
    ).select(
        "doc_key.doc_id",
        "fingerprint",
        F.col("first.doc_key.doc_id").alias("component_id"),
        (F.col("doc_key") == F.col("first.doc_key")).alias("kept"),
        "doc_key",
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the SimHash as a bigint: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
    is treated as a single shingle.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), "bigint", text)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))
