"""Test that each fault injected into a small valid model produces the expected first error, warning or result."""

import math

import pytest
from pyspark.sql import functions as F

from factloom import Tables, ValidationError, inspect_tables, validate
from factloom.plans import validating
from factloom.plans.warehouse import load_raw_tables
from factloom.quality.checks import ERRORS
from factloom.storage import TableFolder
from tests.building import ATTRIBUTES, ENTITIES, RECORDS, a, e, tables, value
from tests.comparing import assert_same_rows, collect_rows


def tables_with_extra_rows(spark, entity=(), attribute=(), record=()) -> Tables:
    return tables(
        spark, [*ENTITIES, *entity], [*ATTRIBUTES, *attribute], [*RECORDS, *record]
    )


def test_valid_model_is_normalised(spark):
    model = validate(
        *tables_with_extra_rows(
            spark,
            record=[("2025", f"{{{e(2).upper()}}}", a(2).replace("-", ""), value(0))],
        )
    )
    expected_entities = [
        (1, e(1), "Acme", "Manufacturer"),
        (2, e(2), "Birch", ""),
        (3, e(3), "Cedar", "Retailer"),
    ]
    assert_same_rows(model.entity, expected_entities)
    assert_same_rows(
        model.attribute.select("attribute_name"),
        [(name.lower(),) for _, name, _ in ATTRIBUTES],
    )
    assert_same_rows(
        model.record.drop("record_pos"), [*RECORDS[:8], ("2025", e(2), a(2), value(0))]
    )
    assert model.warnings == {"record_value_missing": 1, "unused_attribute": 1}


# One failing case per check, in the order the checks run.
INVALID_ROWS_BY_CHECK = {
    "entity_uuid_null": {"entity": [(None, None, None)]},
    "entity_name_null": {"entity": [(e(10), None, None)]},
    "entity_uuid_repeated": {"entity": [(e(1), "Other", None)]},
    "entity_name_repeated": {"entity": [("dropped before it is parsed", "Acme", None)]},
    "entity_uuid_malformed": {"entity": [("bad", "Bad", None)]},
    "attribute_uuid_null": {"attribute": [(None, "Nameless", None)]},
    "attribute_name_null": {"attribute": [(a(10), None, None)]},
    "attribute_uuid_repeated": {"attribute": [(a(1), "Other", None)]},
    "attribute_name_repeated": {"attribute": [(a(11), "Revenue", None)]},
    "attribute_uuid_malformed": {"attribute": [("bad", "Bad", None)]},
    "record_key_null": {"record": [(None, e(1), a(1), None)]},
    "record_value_missing": {"record": [("2023", e(1), a(1), value(math.nan))]},
    "record_key_repeated": {"record": [("bad", e(1), a(1), value(1))] * 2},
    "record_datetime_malformed": {"record": [("2023/01", "bad", a(1), value(1))]},
    "record_uuid_malformed": {"record": [("2023", e(1), "bad", value("{}", "dict"))]},
    "record_value_type": {
        "record": [("2020", e(9), a(1), value("2024-01-01", "date"))]
    },
    "orphan_entity": {"record": [("2023", e(9), a(9), value(1))]},
    "orphan_attribute": {"record": [("2023", e(1), a(9), value(1))]},
    "unused_entity": {"entity": [(e(11), "Idle", None)]},
    "unused_attribute": {"attribute": [(a(12), "Idle", None)]},
}


def test_each_row_is_counted_under_its_first_failed_check(spark):
    extra_rows = {
        table: [
            row
            for case in INVALID_ROWS_BY_CHECK.values()
            for row in case.get(table, [])
        ]
        for table in Tables._fields
    }
    inspection = inspect_tables(tables_with_extra_rows(spark, **extra_rows))
    expected_counts = dict.fromkeys(INVALID_ROWS_BY_CHECK, 1) | {
        "record_value_missing": 2,
        "record_key_repeated": 2,
        "unused_attribute": 2,
    }
    expected_report = [
        (step, name, name in ERRORS, n, step == 1)
        for step, (name, n) in enumerate(expected_counts.items(), 1)
    ]
    assert_same_rows(inspection.report(), expected_report)

    for index, error in enumerate(ERRORS):
        with pytest.raises(ValidationError) as exc_info:
            inspection.model(tolerate=ERRORS[:index])
        assert (exc_info.value.check, exc_info.value.n_rows) == (
            error,
            expected_counts[error],
        )

    model = inspection.model(tolerate=ERRORS)
    assert_same_rows(model.record.drop("record_pos"), RECORDS[:8])
    del expected_counts["unused_attribute"]
    assert (
        dict(collect_rows(model.quarantine.groupBy("check_name").count()))
        == expected_counts
    )


def test_duplicate_name_orphans_records_of_second_id(spark):
    with pytest.raises(ValidationError, match="orphan_entity"):
        validate(
            *tables_with_extra_rows(
                spark,
                entity=[(e(4), "Acme", None)],
                record=[("2023", e(4), a(1), value(1))],
            )
        )


def test_ids_are_deduplicated_before_names(spark):
    entities = [(e(1), "Dune", None), (e(4), "Dune", None)]
    model = validate(
        *tables_with_extra_rows(
            spark, entity=entities, record=[("2023", e(4), a(1), value(1))]
        )
    )
    assert model.get_entity_id("Dune") == e(4)


def test_names_are_deduplicated_before_lowercasing(spark):
    model = validate(
        *tables_with_extra_rows(spark, attribute=[(a(0), "revenue", None)])
    )
    assert model.attribute.filter("attribute_name = 'revenue'").count() == 2
    assert model.get_attribute_id("revenue") == a(1)


def test_entity_with_only_missing_values_is_unused(spark):
    with pytest.raises(ValidationError, match="unused_entity"):
        validate(*tables(spark, record=[*RECORDS[:6], RECORDS[8]]))


def test_ignores_column_case_and_extra_columns_and_infers_positions_from_row_order(
    spark,
):
    raw_dfs = [
        df.drop(df.columns[0])
        for df in tables_with_extra_rows(spark, entity=[(e(1), "Aardvark", None)])
    ]
    model = validate(
        *(
            df.toDF(*map(str.upper, df.columns)).withColumn("extra", F.lit(1))
            for df in raw_dfs
        )
    )
    assert model.record.columns == [
        "record_pos",
        "datetime",
        "entity_uuid",
        "attribute_uuid",
        "record_value",
    ]
    assert_same_rows(
        model.entity.select("entity_name"), [("Acme",), ("Birch",), ("Cedar",)]
    )


def test_missing_and_ambiguous_columns_are_rejected(spark):
    entity, attribute, record = tables(spark)
    with pytest.raises(KeyError, match="entity_description"):
        validate(entity.drop("entity_description"), attribute, record)
    with pytest.raises(KeyError, match="differ only in case"):
        validate(
            entity, attribute, record.select("*", F.col("datetime").alias("DateTime"))
        )


@pytest.mark.parametrize(
    "job",
    [
        validating.validate_output,
        validating.clean_entities,
        validating.clean_attributes,
        validating.clean_records,
    ],
)
def test_strict_jobs_fail_on_invalid_tables_and_pass_on_valid_tables(
    spark, tmp_path, job
):
    invalid_tables = tables_with_extra_rows(
        spark, [(None, "x", None)], [(None, "x", None)], [(None, None, None, None)]
    )
    for folder, raw_tables in (("faulty", invalid_tables), ("valid", tables(spark))):
        for name, df in zip(
            ("raw_entities", "raw_attributes", "raw_records"), raw_tables
        ):
            df.write.parquet(f"{tmp_path}/{folder}/{name}.parquet")
    with pytest.raises(ValidationError, match="_null"):
        job(spark, f"{tmp_path}/faulty", tmp_path / "output", strict=True)
    assert not TableFolder(spark, tmp_path / "output").has("record")
    assert job(spark, f"{tmp_path}/valid", strict=True).count() > 0


def test_only_valid_sources_are_written(spark, small_warehouse, tmp_path):
    valid_sources_df = validating.validate_each_source(
        spark, small_warehouse, tmp_path
    ).filter("first_error IS NULL")
    for table, count_col in zip(
        Tables._fields, ("n_entities", "n_attributes", "n_records")
    ):
        output_df = TableFolder(spark, tmp_path).read(table)
        assert_same_rows(
            output_df.groupBy("source_id").count(),
            valid_sources_df.select("source_id", count_col),
        )


def test_every_raw_row_is_published_or_quarantined(spark, small_warehouse, tmp_path):
    for _ in range(2):
        validating.publish_clean_model(spark, small_warehouse, tmp_path)
    output_folder = TableFolder(spark, tmp_path)
    for table, raw_df in load_raw_tables(spark, small_warehouse)._asdict().items():
        quarantined_df = (
            output_folder.read("quarantine")
            .filter(F.col("table_name") == table)
            .select("pos")
        )
        assert_same_rows(
            output_folder.read(table).select(f"{table}_pos").union(quarantined_df),
            raw_df.select(f"{table}_pos"),
        )
