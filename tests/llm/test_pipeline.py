"""Test the corpus pipeline end to end, along with behaviour common to all jobs."""

import inspect
import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from factloom.llm import jobs
from factloom.llm.packing import TOKEN_DTYPE
from factloom.llm.salting import with_salted_aggregates
from factloom.session import session_settings
from factloom.storage import stage
from tests.comparing import (
    assert_same_rows,
    assert_scalable_plan,
    get_executed_plan,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose

JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
]


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tokenizer):
    clean_texts = {
        seed: prose(seed, 900 if seed == 101 else 60) for seed in range(100, 160)
    }
    # The password below is a dummy test value.
    dirty_texts = {
        200: prose(7, 60, "east"),
        50: clean_texts[100].upper(),
        201: clean_texts[101] + " ka",
        202: f"{prose(8, 60)} password: Xk29vLq8Zt41mB {prose(9, 60)}",
    }
    rows = [
        *((doc_id, text, "north") for doc_id, text in clean_texts.items()),
        *dirty_texts.items(),
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[7:11],
    ]
    docs_df = source_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

    remaining_ids = [row[0] for row in rows]
    for (_, apply_stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[1, 2, 3, 200], [50, 8, None], [201], []]
    ):
        docs_df = stage(apply_stage(spark, docs_df, "unused"))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == source_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id"), [(doc_id,) for doc_id in remaining_ids]
        )
    assert docs_df.where("n_chars != length(text)").isEmpty()

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused").where(
        "doc_id >= 100"
    )
    ids_by_doc = dict.fromkeys([*clean_texts, 202], b"")
    for doc_id, _, token_bytes in sorted(
        collect_rows(pieces_df.select("doc_id", "start", "ids"))
    ):
        ids_by_doc[doc_id] += token_bytes
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, TOKEN_DTYPE)[:-1].tolist())
        for doc_id, token_bytes in ids_by_doc.items()
    }
    assert texts == clean_texts | {202: f"{prose(8, 60)} [SECRET] {prose(9, 60)}"}


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    first_pieces_df = corpus_pipeline.run(spark, tmp_path).where("start = 0")
    assert_same_rows(
        first_pieces_df.select("doc_id"),
        [(doc_id,) for doc_id in (4, 5, 6, 7, 8, 8, None)],
    )


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, small_warehouse, tmp_path, job):
    for table in ("documents", "pages"):
        spark.read.parquet(f"{small_warehouse}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    result_df = job(spark, tmp_path)
    assert_scalable_plan(result_df)
    assert collect_rows(result_df) == []


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.document_licences, jobs.document_quality]
)
def test_native_spark_jobs_do_not_use_python_workers(
    spark, small_warehouse, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_executed_plan(writer._df)),
            original_write(writer, path),
        ),
    )
    plans.append(get_executed_plan(job(spark, small_warehouse)))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", "".join(plans))


def test_salted_aggregates_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.expr("if(id % 3 = 0, NULL, id)")
    )
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_or_broadcast):
        aggregated_df = with_salted_aggregates(
            skewed_df, ["key"], "id", last=(F.max, F.col("id")), n=(F.sum, F.lit(1))
        )
        rows = collect_rows(aggregated_df.select("last", "n", F.spark_partition_id()))
    hot_key_partitions = [
        partition_id for last, n, partition_id in rows if (last, n) == (29_997, 10_000)
    ]
    assert (
        len(rows) == 30_000
        and len(hot_key_partitions) == 10_000
        and np.bincount(hot_key_partitions).max() < 2500
    )
