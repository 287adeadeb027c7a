"""Test the file ingestion jobs against row-by-row reference readers."""

import math
import re
import uuid
from collections import Counter

import pytest

from factloom import flatten_value
from factloom.plans import reading, streaming, transforming
from factloom.sources.deliveries import read_source_files
from factloom.sources.folders import read_folder_files
from factloom.sources.landing import land_files
from factloom.storage import TableFolder
from tests import plain_cells, plain_readers
from tests.building import write_files
from tests.comparing import assert_same_rows, collect_rows, read_table_rows

pytestmark = pytest.mark.usefixtures("scalable_writes")


@pytest.fixture(scope="session")
def files(warehouse) -> list[dict]:
    """Return each source file with its expected `extension`, `outcome` and `rows`."""
    parsed_files = []
    for file in read_table_rows(warehouse, "source_files"):
        rows = plain_readers.read_file(file)
        outcome, rows = (rows, []) if isinstance(rows, str) else ("loaded", rows)
        parsed_files.append(
            {
                **file,
                "extension": plain_readers.extension(file),
                "outcome": outcome,
                "rows": rows,
            }
        )
    return parsed_files


def loaded(files: list[dict], extension: str) -> list[dict]:
    return [
        file
        for file in files
        if file["extension"] == extension and file["outcome"] == "loaded"
    ]


def model_records(files: list[dict]) -> list[tuple]:
    facts = [
        ((period, name, attribute), file["file_id"], cell)
        for file in files
        for name, period, *cells in file["rows"]
        if name is not None
        and re.fullmatch(
            r"\d{4}(-\d\d(-\d\d( \d\d:\d\d(:\d\d)?)?)?)?", period or "", re.ASCII
        )
        for attribute, cell in zip(("revenue", "staff", "status", "listed"), cells)
        if cell is not None and not (isinstance(cell, float) and math.isnan(cell))
    ]
    key_counts = Counter(key for key, _, _ in facts)
    return [
        (
            period,
            str(uuid.uuid5(uuid.NAMESPACE_OID, f"entity:{name}")),
            name,
            str(uuid.uuid5(uuid.NAMESPACE_OID, f"attribute:{attribute}")),
            attribute,
            file_id,
            type(cell).__name__,
            *(
                cell if type(cell) is value_type else None
                for value_type in (float, int, str, bool)
            ),
        )
        for (period, name, attribute), file_id, cell in facts
        if key_counts[period, name, attribute] == 1
    ]


def test_dispatch_reports_outcome_for_each_file(spark, warehouse, files):
    expected = [(file["file_id"], file["extension"], file["outcome"]) for file in files]
    assert_same_rows(reading.dispatch_source_files(spark, warehouse), expected)


@pytest.mark.parametrize(
    ("job", "extension"),
    [
        (reading.read_csv_sources, ".csv"),
        (reading.read_parquet_sources, ".parquet"),
        (reading.read_xlsx_sources, ".xlsx"),
    ],
)
def test_reader_returns_rows_and_reports_unreadable_files(
    spark, warehouse, files, tmp_path, job, extension
):
    expected = [
        (file["file_id"], *row)
        for file in loaded(files, extension)
        for row in file["rows"]
    ]
    assert_same_rows(job(spark, warehouse, tmp_path), expected)

    problems_df = (
        TableFolder(spark, tmp_path)
        .read("problems")
        .filter("problem = 'unreadable'")
        .select("file_path")
    )
    unreadable = [
        (f["file_path"],)
        for f in files
        if (f["extension"], f["outcome"]) == (extension, "unreadable")
    ]
    assert_same_rows(problems_df, unreadable)


def test_reads_record_oriented_json(spark, warehouse, files):
    json_files = [
        file
        for file in loaded(files, ".json")
        if file["content"].lstrip().startswith(b"[")
    ]
    expected = [(file["file_id"], *row) for file in json_files for row in file["rows"]]
    assert_same_rows(reading.read_json_records(spark, warehouse), expected)


def test_reads_column_oriented_json(spark, warehouse, files):
    expected = [
        (file["file_id"], label, *row)
        for file in loaded(files, ".json")
        if file["content"].lstrip().startswith(b"{")
        for label, row in plain_readers.read_json_filings(file["content"]).items()
    ]
    assert_same_rows(reading.read_json_columns(spark, warehouse), expected)


def test_infers_csv_schemas(spark, warehouse, files):
    expected = []
    for file in loaded(files, ".csv"):
        header, rows = plain_readers.read_csv_table(file["content"])
        for col_index, name in enumerate(header):
            values = [row[col_index] for row in rows if row[col_index] is not None]
            valid_types = (
                t
                for t in (int, float, bool, str)
                if None not in [plain_readers.parse_text(x, t) for x in values]
            )
            inferred_type = next(valid_types).__name__ if values else "empty"
            expected.append(
                (
                    file["file_id"],
                    col_index,
                    name,
                    inferred_type,
                    len(values),
                    len(rows) - len(values),
                )
            )
    assert_same_rows(reading.infer_csv_schemas(spark, warehouse), expected)


def test_transforms_files_into_model_records(spark, warehouse, files):
    assert_same_rows(
        transforming.transform_files(spark, warehouse), model_records(files)
    )


def test_inferred_mapping_reproduces_expected_records(
    spark, warehouse, files, tmp_path
):
    records_df = transforming.transform_unmapped_source(spark, warehouse, tmp_path)
    actual = set(collect_rows(records_df.drop("v_bytes", "v_list")))
    expected = set(model_records(files))
    assert len(actual & expected) >= 0.995 * len(expected)
    source_keys = {
        (period, name, file["file_id"])
        for file in files
        for name, period, *_ in file["rows"]
    }
    assert sum(
        (row[0], row[2], row[5]) not in source_keys for row in actual
    ) <= 0.03 * len(actual)

    roles_df = TableFolder(spark, tmp_path).read("roles").filter("role != 'value'")
    assert set(collect_rows(roles_df.select("role", "column_name"))) == {
        ("entity", "name"),
        ("time", "period"),
    }


def test_streaming_ingests_each_file_exactly_once(spark, warehouse, files):
    expected = [
        (file["file_id"], file["extension"][1:], *row)
        for file in files
        for row in file["rows"]
    ]
    assert_same_rows(streaming.stream_ingest_files(spark, warehouse), expected)


def test_folder_and_table_sources_produce_same_model(spark, small_warehouse, tmp_path):
    write_files(read_table_rows(small_warehouse, "source_files"), tmp_path)
    folder_df = transforming.transform_files(spark, small_warehouse, files=tmp_path)
    assert_same_rows(
        folder_df.drop("file_id"),
        transforming.transform_files(spark, small_warehouse).drop("file_id"),
    )


def test_folder_and_table_sources_report_same_file_errors(spark, files, tmp_path):
    write_files(files, tmp_path)
    problems_df = read_source_files(
        read_folder_files(spark, tmp_path), "name string"
    ).problems.filter("rejected_line IS NULL")
    expected = [
        (file["file_path"], file["outcome"])
        for file in files
        if file["outcome"].startswith("un")
    ]
    assert_same_rows(problems_df.select("file_path", "problem"), expected)


def test_folder_source_includes_hidden_empty_and_special_character_files(
    spark, tmp_path
):
    names = ["a.csv", "_b.csv", ".c.csv", "_2024/d.csv", ".x/[y]/{z},w/k=50% é.csv"]
    contents = {name: f'name\n"{name}"\n'.encode() for name in names} | {
        "empty.csv": b"",
        "_SUCCESS": b"",
    }
    write_files(
        [{"file_path": name, "content": content} for name, content in contents.items()],
        tmp_path,
    )
    rows_df, problems_df = read_source_files(
        read_folder_files(spark, tmp_path), "name string"
    )
    assert_same_rows(rows_df.select("name"), [(name,) for name in names])
    expected_problems = [("empty.csv", "unreadable"), ("_SUCCESS", "unsupported")]
    assert_same_rows(problems_df.select("file_path", "problem"), expected_problems)
    assert_same_rows(
        read_folder_files(spark, tmp_path / "_b.csv").drop("file_id"),
        [("_b.csv", contents["_b.csv"])],
    )


def test_lands_files_of_any_schema_as_typed_cells(spark, warehouse, tmp_path):
    files = [
        file
        for file in read_table_rows(warehouse, "unmapped_files")
        if file["content"] is not None
    ]
    write_files(files, tmp_path / "inbox")
    cells_df = land_files(
        read_folder_files(spark, tmp_path / "inbox"), tmp_path / "landed"
    ).read("cells")
    expected = [
        (file["file_path"], *row)
        for file in files
        for row in plain_cells.expected_landing_rows(file)
    ]
    assert_same_rows(flatten_value(cells_df.drop("file_id")), expected)


def test_infers_layouts_from_known_dimension_names(spark, warehouse, tmp_path):
    entity_names = {
        row["entity_name"] for row in read_table_rows(warehouse, "model_entities")
    }
    attribute_names = {
        row["attribute_name"] for row in read_table_rows(warehouse, "model_attributes")
    }
    files = read_table_rows(warehouse, "unmapped_files")
    keys_by_file = {
        file["file_id"]: plain_cells.infer_record_keys(
            file, entity_names, attribute_names
        )
        for file in files
    }
    key_counts = Counter(key for keys in keys_by_file.values() for key in keys)
    expected = {
        (*key, file_id)
        for file_id, keys in keys_by_file.items()
        for key in keys
        if key_counts[key] == 1
    }

    records_df = transforming.transform_unmapped_files(spark, warehouse, tmp_path)
    output_rows = set(
        collect_rows(
            records_df.select("datetime", "entity_name", "attribute_name", "file_id")
        )
    )
    actual = {row for row in output_rows if keys_by_file[row[3]]}
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))

    problems_df = (
        TableFolder(spark, tmp_path)
        .read("problems")
        .filter("rejected_line IS NULL")
        .select("file_id")
    )
    assert_same_rows(
        problems_df,
        [
            (file_id,)
            for file_id in keys_by_file.keys() - {row[3] for row in output_rows}
        ],
    )
