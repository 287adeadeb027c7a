"""Tests for building a model from sources: mappings, custom transformations, layout inference and resumable runs."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from factloom import (
    LongMapping,
    Source,
    ValidationError,
    WideMapping,
    register_transformation,
    transform,
)
from factloom.sources.deliveries import read_cells
from factloom.transforms.build import build_model, union_sources
from factloom.transforms.resumable import ChunkedRun
from factloom.transforms.roles import choose_roles
from factloom.transforms.unmapped import build_tables_from_roles
from tests.building import (
    RECORDS,
    a,
    make_files_df,
    e,
    make_df,
    make_numbered_df,
    tables,
    value,
)
from tests.comparing import assert_same_rows, collect_rows

register_transformation(
    "test wide", WideMapping("name", "year", description="about", position="pos")
)
register_transformation(
    "test long",
    LongMapping("site", "measure", "day", "amount", precision="year", position="pos"),
)


@pytest.fixture
def two_sources(spark) -> list[Source]:
    wide_schema = "name string, about string, year int, Staff bigint, share double"
    wide_rows = [
        ("7", None, 2023, 2**53 + 1, math.nan),
        ("7", "later", 2024, 5, 0.5),
        ("Idle", "no values", 2024, None, None),
        (None, None, 2024, 1, None),
        ("Birch", "first", 24, 1, None),
        ("Birch", "second", 2024, 0, None),
    ]
    day = datetime.date(2024, 5, 1)
    long_rows = [
        (7, "STAFF", day, 5.0),
        (7, "Depth", day, 2.5),
        (8, "depth", None, 1.0),
    ]
    return [
        Source("test wide", make_numbered_df(spark, "pos", wide_schema, wide_rows)),
        Source(
            "test long",
            make_numbered_df(
                spark,
                "pos",
                "site int, measure string, day date, amount double",
                long_rows,
            ),
        ),
    ]


def test_merges_wide_and_long_sources_into_one_model(two_sources):
    model = transform(two_sources)
    assert_same_rows(
        model.query(),
        [
            ("2023", "7", "staff", value(2**53 + 1)),
            ("2024", "7", "share", value(0.5)),
            ("2024", "7", "depth", value(2.5)),
            ("2024", "Birch", "staff", value(0)),
        ],
    )
    assert_same_rows(model.query(all="entity"), [("7", ""), ("Birch", "first")])
    assert_same_rows(
        model.quarantine.filter("table_name = 'record'").select(
            "source_id", "origin", "check_name"
        ),
        [
            (0, 2, "record_key_repeated"),
            (0, 4, "record_key_null"),
            (0, 5, "record_datetime_malformed"),
            (1, 1, "record_key_repeated"),
            (1, 3, "record_key_null"),
        ],
    )
    assert model.warnings["unused_entity"] == 2
    assert_same_rows(transform(two_sources[::-1]).query(), model.query())


def test_strict_transform_raises_on_first_validation_error(two_sources):
    with pytest.raises(ValidationError, match="record_key_null"):
        transform(two_sources, strict=True)


def test_invalid_readings_do_not_displace_valid_ones_and_duplicates_count_once(spark):
    mapping = LongMapping(
        "name",
        "measure",
        "time",
        "json",
        value_is_json=True,
        position="id",
        redelivered=True,
    )
    register_transformation("test feed", mapping)
    readings = [
        (1, "a", "1"),
        (1, "a", "1"),
        (2, "a", "{}"),
        (3, "a", "oops"),
        (4, "a", "null"),
    ]
    readings += [(5, "b", "1"), (6, "B", "1")]
    feed_df = make_df(
        spark, "id bigint, measure string, json string", readings
    ).selectExpr("*", "'x' name", "'2024' time")
    assert_same_rows(
        transform([Source("test feed", feed_df)]).query(),
        [("2024", "x", "a", value(1))],
    )


def test_rejects_invalid_arguments_before_running_transformations(spark):
    register_transformation(
        "test never", lambda source: pytest.fail("the transformation ran")
    )
    valid_source = Source("test never", spark.range(1))
    with pytest.raises(ValueError, match="at least one"):
        transform([])
    with pytest.raises(ValueError, match="not str"):
        transform([valid_source, "filings.csv"])
    with pytest.raises(ValueError, match="'test unknown'"):
        transform([valid_source, Source("test unknown", spark.range(1))])


def test_custom_transformation_output_is_validated(spark):
    def run_transform(result):
        register_transformation("test own", lambda source: result)
        return transform([Source("test own", spark.range(1))])

    entity_df, attribute_df, record_df = tables(spark)
    assert run_transform(
        (entity_df.drop("entity_pos"), attribute_df, record_df)
    ).get_entity_id("Birch") == e(2)
    with pytest.raises(TypeError, match="must return"):
        run_transform((entity_df, record_df))
    with pytest.raises(KeyError, match="record_value"):
        run_transform((entity_df, attribute_df, record_df.drop("record_value")))
    with pytest.raises(ValidationError, match="orphan_attribute"):
        run_transform(tables(spark, record=[*RECORDS, ("2024", e(1), a(9), value(1))]))


def test_infers_column_roles_without_descriptive_headers(spark):
    # The files are synthetic test data.
    files = {
        "german.csv": (
            "Zustand,Menge,Betrieb,Stichtag,Preis\noffen,5000,Adler,2024-01,2\noffen,1999,Birke,2024-02,2.5\n"
        ),
        "sites.json": '[{"depth": 1.5, "x1": 2023, "x2": 70}, {"depth": 2.5, "x1": 2024, "x2": 71}]',
        "codes.csv": "remark,code,when\nfine,007,2024\n",
        "timeless.csv": "name,size\nAcme,3\n",
        "long.csv": "metric_name,who,year,metric_value\nStaff,Elm,2024,3\nshare,Elm,2024,0.5\n",
        "old.csv": "x,y,z\nMill,1750-01-01,4\n",
    }
    cells_df = read_cells(
        make_files_df(spark, {path: text.encode() for path, text in files.items()})
    ).rows
    model = build_model(
        union_sources([build_tables_from_roles(cells_df, choose_roles(cells_df))])
    )
    assert_same_rows(
        model.query(),
        [
            ("2024-01", "Adler", "zustand", value("offen")),
            ("2024-01", "Adler", "menge", value(5000)),
            ("2024-01", "Adler", "preis", value(2.0)),
            ("2024-02", "Birke", "zustand", value("offen")),
            ("2024-02", "Birke", "menge", value(1999)),
            ("2024-02", "Birke", "preis", value(2.5)),
            ("2023", "70", "depth", value(1.5)),
            ("2024", "71", "depth", value(2.5)),
            ("2024", "007", "remark", value("fine")),
            ("2024", "Elm", "staff", value(3)),
            ("2024", "Elm", "share", value(0.5)),
            ("1750-01-01", "Mill", "z", value(4)),
        ],
    )
    quarantined_df = model.quarantine.filter("table_name = 'record'").select(
        "origin", "check_name"
    )
    assert collect_rows(quarantined_df) == [(4, "record_key_null")]


def test_auto_transformation_requires_no_mapping(spark):
    day = datetime.date(2024, 5, 1)
    rows = [("open", 1.5, day, "A"), ("open", None, day, "B")]
    df = make_df(spark, "c1 string, c2 double, c3 date, c4 string", rows)
    expected = [
        ("A", "c1", value("open")),
        ("A", "c2", value(1.5)),
        ("B", "c1", value("open")),
    ]
    assert_same_rows(
        transform([Source("auto", df)]).query(),
        [("2024-05-01", *row) for row in expected],
    )
    long_model = transform([Source("auto", df.withColumnRenamed("c1", "measure"))])
    assert_same_rows(long_model.query(), [("2024-05-01", "A", "open", value(1.5))])
    with pytest.raises(ValueError, match="reads as the time"):
        transform([Source("auto", df.drop("c3"))])


@pytest.mark.parametrize("names", ["company year metric value unit", "c1 c2 c3 c4 c5"])
def test_infers_long_format_from_values(spark, names):
    keys = [
        (firm, year, measure)
        for firm in ("Elm Works", "Fir Mills")
        for year in (2023, 2024)
        for measure in "xyz"
    ]
    rows = [(*key, i / 4, "kg" if key[2] == "x" else "m") for i, key in enumerate(keys)]
    df = make_df(spark, "a string, b int, c string, d double, e string", rows).toDF(
        *names.split()
    )
    expected = [
        (str(year), firm, measure, value(number))
        for firm, year, measure, number, _ in rows
    ]
    assert_same_rows(transform([Source("auto", df)]).query(), expected)


@pytest.mark.parametrize(
    ("time_format", "times"),
    [
        (
            "epoch_ms",
            {
                "1704067200250": "2024-01-01 00:00:00",
                "-1": "1969-12-31 23:59:59",
                "9" * 18: "9" * 18,
            },
        ),
        (
            "iso",
            {
                "2024-03-15T09:30:45.25Z": "2024-03-15 09:30:45",
                "2024-03-15T09:30": "2024-03-15 09:30",
                "Q3": "Q3",
            },
        ),
    ],
)
def test_mapping_parses_epoch_and_iso_time_formats(spark, time_format, times):
    df = make_df(spark, "time string", [(time,) for time in [*times, None]]).selectExpr(
        "*", "time AS name", "1 AS n"
    )
    result_df = (
        WideMapping("name", "time", time_format=time_format)
        .records(df)
        .select("entity_name", "datetime")
    )
    assert_same_rows(result_df, [*times.items(), (None, None)])


def test_auto_transformation_parses_epoch_timestamps_in_json(spark, tmp_path):
    (tmp_path / "f.json").write_text(
        '{"date": {"0": 1704067200000}, "name": {"0": "Elm"}, "size": {"0": 3}}'
    )
    result_df = transform([Source("auto", tmp_path / "f.json")]).query()
    assert_same_rows(result_df, [("2024-01-01 00:00:00", "Elm", "size", value(3))])


def test_failed_run_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    def tag_with_attempt(attempt: int):
        return lambda df: df.withColumn("attempt", F.lit(attempt))

    def fail_in_chunk_5(df):
        return df.withColumn(
            "attempt",
            F.when(F.col("id") == 55, F.raise_error("made-up failure")).otherwise(2),
        )

    initial_run = ChunkedRun(spark, tmp_path)
    initial_run.load(spark.range(95), "id", chunk_rows=10)
    assert initial_run.advance(tag_with_attempt(1), max_chunks=2) == 2
    with pytest.raises(Exception, match="made-up failure"):
        ChunkedRun(spark, tmp_path).advance(fail_in_chunk_5, wave=2)

    resumed_run = ChunkedRun(spark, tmp_path)
    assert (resumed_run.pending(), resumed_run.records().count()) == (range(4, 10), 40)
    resumed_run.load(spark.range(1), "id")
    assert [
        resumed_run.advance(tag_with_attempt(3), wave=4),
        resumed_run.advance(tag_with_attempt(4)),
    ] == [6, 0]
    expected = [
        (row_id, row_id // 10, 1 if row_id < 20 else 2 if row_id < 40 else 3)
        for row_id in range(95)
    ]
    assert_same_rows(
        resumed_run.records().select("id", "chunk_no", "attempt"), expected
    )
