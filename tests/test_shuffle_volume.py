"""Tests that records are shuffled no more than necessary, even when the tables are too large to broadcast."""

from functools import partial

import pytest
from pyspark.sql import DataFrame

from factloom import (
    LongMapping,
    Model,
    Source,
    WideMapping,
    register_transformation,
    transform,
)
from factloom.analytics.current import deduplicate_records, drop_superseded_records
from factloom.maintenance.upserts import extend_model, upsert_records
from factloom.operators.groups import split_duplicate_candidates
from factloom.session import session_settings
from factloom.storage import stage
from tests.building import a, e, make_df, records, tables, value
from tests.comparing import assert_same_rows, n_shuffled

N = 2000

n_records_shuffled = partial(n_shuffled, column="datetime")


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> str:
    entity_rows = [(e(n), f"Firm {n}", "") for n in range(N)]
    record_rows = [("2024", e(n), a(1), value(1)) for n in range(N)]
    Model(*tables(spark, entity_rows, [(a(1), "staff", "")], record_rows)).save(
        tmp_path
    )
    return str(tmp_path)


def make_staff_source(df: DataFrame) -> Source:
    register_transformation("test staff", WideMapping("name", "period"))
    return Source("test staff", df)


@pytest.mark.parametrize("word_bits", [19, 0], ids=["roomy", "crowded"])
def test_split_preserves_all_rows_and_finds_all_duplicates(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr("factloom.operators.groups._SIEVE_WORD_BITS", word_bits)
    keys = [*range(N), *range(30), None, None]
    unique_df, candidates_df = split_duplicate_candidates(
        make_df(spark, "key bigint", [(key,) for key in keys]), ["key"]
    )
    assert_same_rows(unique_df.union(candidates_df), [(key,) for key in keys])
    assert candidates_df.filter("key IS NULL OR key < 30").count() == 62


def test_false_positive_rate_stays_low_with_millions_of_duplicate_keys(spark):
    n_duplicate_keys = 6_000_000
    n_unique_keys = 100_000
    df = spark.range(-n_unique_keys, 2 * n_duplicate_keys).selectExpr(
        "if(id < 0, id, id DIV 2) AS key"
    )
    _, candidates_df = split_duplicate_candidates(df, ["key"])
    assert candidates_df.filter("key >= 0").count() == 2 * n_duplicate_keys
    assert candidates_df.filter("key < 0").count() < 0.03 * n_unique_keys


def test_extend_model_shuffles_records_only_for_id_remapping_and_clustering(
    spark, folder, measure_writes
):
    rows = [
        ("Firm 0", "2024", 1),
        ("Firm 1", "2024", 2),
        *((f"Firm {n}", "2024-06", 3) for n in range(N)),
    ]
    source = make_staff_source(
        make_df(spark, "name string, period string, staff bigint", rows)
    )
    shuffle_counts = measure_writes(n_records_shuffled)
    actions_df = extend_model(spark, folder, [source]).actions()
    assert sum(shuffle_counts) + n_records_shuffled(actions_df) < 3.1 * N
    expected = [("kept", 1, N - 1), ("updated", 2, 1), ("inserted", 3, N)]
    assert_same_rows(
        actions_df.groupBy("action", "record_value.v_int").count(), expected
    )


def test_upsert_shuffles_unchanged_records_only_for_clustering(
    spark, folder, measure_writes
):
    updates_df = records(
        spark, [("2024", e(1), a(1), value(2)), ("2024-06", e(1), a(1), value(3))]
    )
    shuffle_counts = measure_writes(n_records_shuffled)
    actions_df = upsert_records(spark, folder, updates_df).actions()
    assert sum(shuffle_counts) + n_records_shuffled(actions_df) < 1.1 * N
    expected = [("kept", 1, N - 1), ("updated", 2, 1), ("inserted", 3, 1)]
    assert_same_rows(
        actions_df.groupBy("action", "record_value.v_int").count(), expected
    )


def test_drop_superseded_records_shuffles_only_duplicate_keys(spark, measure_writes):
    staged_df = stage(
        records(spark, [("2024", e(n % N), a(1), value(n)) for n in range(N + 20)])
    )
    shuffle_counts = measure_writes(n_records_shuffled)
    latest_df = drop_superseded_records(staged_df)
    assert sum(shuffle_counts) + n_records_shuffled(latest_df) < 0.1 * N
    assert_same_rows(latest_df, deduplicate_records(staged_df))


def test_transform_shuffles_only_duplicate_candidates(spark, measure_writes):
    rows = [(f"Firm {n % N}", "2024", n) for n in range(N + 20)]
    shuffle_counts = measure_writes(n_records_shuffled)
    model = transform(
        [
            make_staff_source(
                make_df(spark, "name string, period string, staff bigint", rows)
            )
        ]
    )
    assert sum(shuffle_counts) < 0.1 * N
    assert (
        model.record.count() == N - 20 and model.warnings["record_key_repeated"] == 40
    )


@pytest.mark.parametrize("position", ["no", None])
def test_deduplicating_redeliveries_shuffles_only_duplicate_candidates(
    spark, measure_writes, position
):
    rows = [(n, f"Firm {n}", "staff", "2024", n) for n in range(N)]
    rows += [(0, "Firm 0", "staff", "2024", -1), (None, None, "staff", None, -2)]
    schema = (
        "no bigint, `firm.name` string, measure string, period string, reading bigint"
    )
    source_df = stage(make_df(spark, schema, rows + rows[:20] + rows[-2:]))
    mapping = LongMapping(
        "firm.name", "measure", "period", "reading", position=position, redelivered=True
    )
    n_readings_shuffled = partial(n_shuffled, column="reading")
    shuffle_counts = measure_writes(n_readings_shuffled)
    records_df = mapping(source_df).record
    assert sum(shuffle_counts) + n_readings_shuffled(records_df) < 0.1 * N
    assert_same_rows(
        records_df.select("record_value.v_int"), [(n,) for n in range(-2, N)]
    )
