"""Test that chunk-based deduplication groups documents if and only if their texts match, ignoring ASCII case."""

import hashlib
import re
from collections import defaultdict

import pytest

from factloom.llm import jobs, jobs_sql
from factloom.llm.documents import filter_documents
from factloom.llm.exact_dedup import chunk_texts, find_exact_duplicates
from factloom.session import session_settings
from factloom.storage import stage
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, prose


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    canonical_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    return [
        (
            doc_id,
            canonical_ids[text],
            len(ids),
            doc_id == canonical_ids[text],
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def test_job_matches_reference_sql(spark, warehouse):
    assert_matches_sql(
        jobs.exact_duplicates(spark, warehouse), warehouse, jobs_sql.EXACT_DUPLICATES
    )


@pytest.mark.parametrize(
    "hash_bytes", [16, 0], ids=["real hashes", "hashes that always collide"]
)
def test_groups_only_equal_texts(spark, hash_bytes):
    texts = [
        "École",
        "école",
        "éCOLE",
        "a.b.",
        "b.a.",
        "a.b.a.b.",
        "a.b. ",
        "A.B.",
        *"cdefgh",
    ]
    texts += [LONG_TEXT.upper(), LONG_TEXT[:-1] + "!"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    actual_df = find_exact_duplicates(
        documents(spark, rows), units_per_chunk=2, hash_bytes=hash_bytes
    )
    assert_same_rows(actual_df.drop("doc_key"), reference_exact_dedup(rows))


def test_chunks_are_lossless_bounded_and_stable_under_edits(spark):
    text = prose(5, 8000)
    texts = [
        text,
        "an inserted opening " + text,
        "same line\n" * 5000,
        "😀" * 40_000,
        "",
    ]
    chunked_df = chunk_texts(documents(spark, enumerate(texts))).orderBy("doc_key")
    chunks = [doc_chunks for doc_chunks, in collect_rows(chunked_df.select("chunks"))]
    assert ["".join(doc_chunks) for doc_chunks in chunks] == texts
    assert (
        max(len(chunk) for doc_chunks in chunks for chunk in doc_chunks) <= 4 * 16 * 256
    )
    assert len(chunks[0]) > 30 and len(set(chunks[1]) - set(chunks[0])) <= 2


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = filter_documents(docs_df, find_exact_duplicates(docs_df))
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select(deduped_df.columns[:4]),
        [*EDGE_CASE_ROWS[1:8], EDGE_CASE_ROWS[9], *EDGE_CASE_ROWS[11:]],
    )


def test_filter_documents_shuffles_each_join_side_once(spark):
    docs_df = stage(documents(spark, EDGE_CASE_ROWS[:5]))
    dedup_flags_df = stage(find_exact_duplicates(docs_df))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    "Exchange hashpartitioning",
                    get_executed_plan(filter_documents(docs_df, dedup_flags_df)),
                )
            )
            == 2
        )
