"""Test merging incoming batches into a saved model and resolving entity aliases."""

import pytest

from factloom import Model, Source, WideMapping, register_transformation, validate
from factloom.functions.ids import uuid_for_name
from factloom.maintenance.aliases import find_aliases, remap_entity_ids
from factloom.maintenance.merges import merge_dimensions
from factloom.maintenance.upserts import extend_model, upsert_records
from factloom.schema import ENTITY
from factloom.storage import partition_of
from tests.building import RECORDS, a, e, make_df, records, tables, value
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def folder(spark, tmp_path) -> str:
    validate(*tables(spark)).save(tmp_path)
    return str(tmp_path)


def test_merge_dimensions_appends_new_rows_and_is_idempotent(spark, folder):
    entities = [
        (e(1).upper(), "Renamed", None),
        (e(4), "Acme", None),
        (e(4), "Second name of a dropped id", None),
        (f"{{{e(5)}}}", "Dune", None),
        (e(6), "Dune", None),
        ("bad", "Elm", None),
        (e(7), "Elm", "new"),
    ]
    entity_df, attribute_df, _ = tables(
        spark, entities, [(a(8), "REVENUE", None), (a(9), "Depth", None)]
    )
    merged = merge_dimensions(spark, folder, entity_df, attribute_df)
    sorted_df = (
        merged.read("entity")
        .orderBy("entity_pos")
        .select("entity_uuid", "entity_name", "delivered_pos")
    )
    existing_rows = [(e(1), "Acme", None), (e(2), "Birch", None), (e(3), "Cedar", None)]
    assert collect_rows(sorted_df) == [
        *existing_rows,
        (e(5), "Dune", 4),
        (e(7), "Elm", 7),
    ]
    assert_same_rows(
        merged.read("not_inserted").select("pos", "check_name"),
        [
            (1, "entity_uuid_stored"),
            (2, "entity_name_stored"),
            (3, "entity_uuid_repeated"),
            (5, "entity_name_repeated"),
            (6, "entity_uuid_malformed"),
            (1, "attribute_name_stored"),
        ],
    )

    model = Model.open(spark, folder)
    merge_dimensions(spark, folder, entity_df, attribute_df)
    rerun_model = Model.open(spark, folder)
    assert rerun_model.get_attribute_id("depth") == a(9)
    for table in ("entity", "attribute", "record"):
        assert_same_rows(getattr(rerun_model, table), getattr(model, table))


def test_upsert_inserts_and_updates_without_deleting_and_is_idempotent(spark, folder):
    incoming_df = records(
        spark,
        [
            ("2023", e(1), a(1), value(100.5)),
            ("2024", e(1), a(1), None),
            ("2024-03", e(1).upper(), a(2), value(12.0)),
            ("2025", e(1), a(1), value(1.0)),
            ("2025", e(1), a(1), value(2.0)),
            ("2025", e(9), a(1), value(3.0)),
        ],
    )
    expected = [
        *RECORDS[:2],
        ("2024-03", e(1), a(2), value(12.0)),
        *RECORDS[3:8],
        ("2025", e(1), a(1), value(2.0)),
    ]

    result = upsert_records(spark, folder, incoming_df)
    assert (
        collect_rows(result.model.record.orderBy("record_pos").drop("record_pos"))
        == expected
    )
    assert_same_rows(
        result.actions().groupBy("action").count(),
        [("kept", 7), ("updated", 1), ("inserted", 1)],
    )
    existing_rejects = [(9, "record_value_missing")]
    new_rejects = [(2, "record_value_missing"), (6, "orphan_entity")]
    assert_same_rows(
        result.model.quarantine.select("pos", "check_name"),
        existing_rejects + new_rejects,
    )

    rerun = upsert_records(spark, folder, incoming_df)
    assert rerun.changes.isEmpty() and set(rerun.model.record.inputFiles()) == set(
        result.model.record.inputFiles()
    )
    assert_same_rows(rerun.model.quarantine, result.model.quarantine)


def test_upsert_rewrites_only_affected_partition_and_preserves_lineage(spark, tmp_path):
    def make_source_records(source_id: int, rows: list[tuple]):
        return records(spark, rows).selectExpr(
            "*", f"{source_id}L AS source_id", "record_pos + 100 AS origin"
        )

    existing_df = make_source_records(
        7,
        [(time, e(1), a(1), value(1)) for time in ("2022", "2023", "2023-05", "2024")],
    )
    before_df = Model(*tables(spark)[:2], existing_df).save(tmp_path).record
    after_df = upsert_records(
        spark, tmp_path, make_source_records(8, [("2023", e(1), a(1), value(2))])
    ).model.record

    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert {partition_of(path.rpartition("/")[0]) for path in changed_files} == {"2023"}
    assert after_df.columns == before_df.columns
    expected = [(1, 1, 7, 101), (2, 2, 8, 101), (3, 1, 7, 103), (4, 1, 7, 104)]
    assert_same_rows(
        after_df.select("record_pos", "record_value.v_int", "source_id", "origin"),
        expected,
    )


def test_extend_model_reuses_existing_ids_registers_new_names_and_is_idempotent(
    spark, folder
):
    register_transformation(
        "test extension", WideMapping("name", "year", description="about")
    )
    rows = [
        ("Acme", "ignored", "2024", 5.0),
        ("acme", "New", "2024", 6.0),
        ("Birch", None, "soon", 7.0),
    ]
    sources = [
        Source(
            "test extension",
            make_df(
                spark, "name string, about string, year string, Revenue double", rows
            ),
        )
    ]

    model, changes_df = extend_model(spark, folder, sources)
    expected = [
        (e(1), a(1), "updated"),
        (uuid_for_name(ENTITY, "acme"), a(1), "inserted"),
    ]
    assert_same_rows(
        changes_df.select("entity_uuid", "attribute_uuid", "action"), expected
    )
    entities = collect_rows(
        model.entity.orderBy("entity_pos").select("entity_name", "entity_description")
    )
    assert entities == [
        ("Acme", "Manufacturer"),
        ("Birch", ""),
        ("Cedar", "Retailer"),
        ("acme", "New"),
    ]
    assert (0, "record_datetime_malformed") in collect_rows(
        model.quarantine.select("source_id", "check_name")
    )

    rerun_model, changes_df = extend_model(spark, folder, sources)
    assert changes_df.isEmpty()
    for table in ("entity", "attribute", "record", "quarantine"):
        assert_same_rows(getattr(rerun_model, table), getattr(model, table))


def test_remap_entity_ids_resolves_transitive_aliases_to_first_id(spark):
    alias_rows = [(e(3), "Old", "first"), (e(1), "Newer", None), (e(2), "New", None)]
    alias_rows += [(e(3).upper(), "New", None), (e(2), "Newer", None)]
    other_rows = [
        (e(4), "old", None),
        ("bad", "Old", None),
        (e(5), None, None),
        (e(3), "Old", "copy"),
    ]
    record_rows = [("2024", e(n), a(1), value(n)) for n in (1, 3, 4, 5)] + [
        ("2025", e(2), a(1), None)
    ]
    entity_df, _, record_df = tables(
        spark, entity=alias_rows + other_rows, record=record_rows
    )

    aliases = find_aliases(entity_df)
    assert_same_rows(
        aliases.moves(),
        [*((e(n), e(3), "Old", 3, 3) for n in (1, 2, 3)), (e(4), e(4), "old", 1, 1)],
    )
    assert_same_rows(
        aliases.survivors, [(1, e(3), "Old", "first"), (6, e(4), "old", "")]
    )
    assert_same_rows(
        remap_entity_ids(record_df, aliases).select(
            "record_pos", "entity_uuid", "original_uuid", "n_rows", "verdict"
        ),
        [
            (1, e(3), e(1), 2, None),
            (2, e(3), e(3), 2, "displaced"),
            (3, e(4), e(4), 1, None),
            (4, e(5), e(5), 1, "orphan_entity"),
            (5, e(3), e(2), 1, "record_value_missing"),
        ],
    )
