"""Tests that per-task memory stays bounded regardless of entity skew and table size."""

from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factloom import Model
from factloom.analytics.outliers import outliers
from factloom.lookup import with_dimension_name
from factloom.maintenance.upserts import upsert_records
from factloom.query_requests import answer_requests
from factloom.schema import ENTITY
from factloom.session import session_settings
from factloom.sources import payloads, replies
from factloom.storage import stage
from tests.building import a, e, make_df, to_parquet_bytes, records, tables, value
from tests.comparing import assert_same_rows, executed_steps, n_shuffled

record_sorts = partial(executed_steps, name="Sort", column="record_value")


def test_rebatch_limits_buffering_of_small_tables():
    batches = list(payloads._rebatch(pa.table({"n": [n]}) for n in range(2000)))
    assert max(map(len, batches)) <= 256
    assert pa.Table.from_batches(batches)["n"].to_pylist() == list(range(2000))


def test_decoding_memory_does_not_grow_with_reply_count():
    contents = [
        to_parquet_bytes(dict.fromkeys(columns, ["x"]))
        for columns in replies.REQUIRED_COLUMNS.values()
    ]

    def measure_peak_memory(n_replies: int) -> int:
        baseline_bytes = pa.total_allocated_bytes()
        decoded = (
            pa.table(rows)
            for _ in range(n_replies)
            for rows in replies._decode_reply(["record"], *contents)
        )
        return max(
            pa.total_allocated_bytes() - baseline_bytes
            for _ in payloads._rebatch(decoded)
        )

    assert measure_peak_memory(1200) < 1.5 * measure_peak_memory(400)


@pytest.fixture
def busy(spark):
    """Yield a skewed model with too many entities to broadcast, one of which has half of the records."""
    entity_rows = [(e(n), f"Firm {n}", "") for n in range(2000)]
    record_rows = [("2024", e(n if n % 2 else 0), a(1), value(n)) for n in range(2000)]
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "4k",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, conf):
        yield Model(
            *(
                stage(df.coalesce(1))
                for df in tables(spark, entity_rows, [(a(1), "staff", "")], record_rows)
            )
        )


def test_query_by_entity_name_does_not_shuffle_records(busy):
    result_df = busy.query(entity="Firm 0")
    assert n_shuffled(result_df, "record_value") == 0
    assert_same_rows(result_df.groupBy("entity_name").count(), [("Firm 0", 1000)])


def test_query_joins_names_without_sorting_records(busy):
    result_df = busy.query()
    assert not record_sorts(result_df)
    expected = [(f"Firm {n if n % 2 else 0}", n) for n in range(2000)]
    assert_same_rows(result_df.select("entity_name", "record_value.v_int"), expected)


def test_with_dimension_name_does_not_sort_saved_records(busy, tmp_path):
    model = busy.save(tmp_path)
    named_df = with_dimension_name(model.record, model.entity, ENTITY)
    assert not record_sorts(named_df)
    assert (
        named_df.count() == 2000
        and named_df.filter("entity_name = 'Firm 0'").count() == 1000
    )


def max_records_per_file(model: Model) -> int:
    """Return the largest record count of any file. Within a period, each task writes its sorted records to one file."""
    return (
        model.record.groupBy(F.col("_metadata.file_path"))
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("n_records", "cell", "most"),
    [(3000, 1, 300), (9000, 1, 300), (1000, "x" * 2000, 45)],
    ids=["some", "more", "long values"],
)
def test_save_bounds_records_sorted_per_task(
    spark, monkeypatch, tmp_path, n_records, cell, most
):
    monkeypatch.setattr("factloom.layout._BYTES_PER_TASK", 60_000, raising=False)
    record_rows = [
        ("2024", e(n if n % 2 else 0), a(1), value(cell)) for n in range(n_records)
    ]
    model = Model(*tables(spark, record=record_rows))
    saved_model = model.save(tmp_path)
    assert max_records_per_file(saved_model) <= most
    assert_same_rows(saved_model.record, model.record)


def test_upsert_bounds_records_sorted_per_task(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("factloom.layout._BYTES_PER_TASK", 60_000, raising=False)
    Model(
        *tables(spark, record=[("2024", e(n), a(1), value(n)) for n in range(3000)])
    ).save(tmp_path)
    model = upsert_records(
        spark, str(tmp_path), records(spark, [("2024-06", e(1), a(1), value(3))])
    ).model
    assert max_records_per_file(model) <= 300
    assert model.record.count() == 3001


def test_answer_requests_does_not_sort_records(spark, busy):
    terms_ddl = "entity_terms array<string>, attribute_terms array<string>"
    schema = f"request_id bigint, {terms_ddl}, after_date string, before_date string"
    requests_df = make_df(
        spark, schema, [(n, [f"Firm {n}"], None, None, None) for n in range(2000)]
    )
    result_df = answer_requests(busy, requests_df).answers
    assert not record_sorts(result_df)
    assert_same_rows(
        result_df.select("request_id", "record_value.v_int"),
        [(n if n % 2 else 0, n) for n in range(2000)],
    )


def test_outliers_partition_count_scales_with_value_count_for_short_series(
    spark, monkeypatch
):
    monkeypatch.setattr(
        "factloom.analytics.outliers._NUMBERS_PER_TASK", 50, raising=False
    )
    rows = [
        ("2024", e(n), a(1), value(number))
        for n in range(300)
        for number in (1, 2, 3, 4, 99)
    ]
    outliers_df = outliers(records(spark, rows))
    assert outliers_df.rdd.getNumPartitions() >= 30
    assert_same_rows(
        outliers_df.select("value", "series_median", "series_mad"),
        [(99.0, 3.0, 1.0)] * 300,
    )
