"""Edge cases for the CSV, JSON, Parquet and XLSX readers. All files, including the corrupt ones, are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pytest

from factloom.analytics.catalogue import aggregate_list_elements
from factloom.plans.warehouse import FILING_SCHEMA
from factloom.sources.arrow_columns import as_values
from factloom.sources.csv_files import infer_schemas
from factloom.sources.deliveries import get_file_outcomes, read_source_files
from tests import plain_readers
from tests.building import (
    a,
    make_files_df,
    e,
    to_parquet_bytes,
    records,
    text_cells_xml,
    value,
    workbook,
)
from tests.comparing import assert_same_rows, collect_rows


def read(spark, path: str, content: bytes, schema: str = FILING_SCHEMA):
    rows_df, problems_df = read_source_files(
        make_files_df(spark, {path: content}), schema, [path.rpartition(".")[2]]
    )
    return rows_df.drop("file_id", "file_format", "row_label"), problems_df


def test_file_outcomes_follow_precedence_and_format_depends_only_on_extension(spark):
    valid_parquet = to_parquet_bytes({"name": ["x"] * 100})
    cases = {
        "gone.txt": (None, ".txt", "not_found"),
        "a.csv.bak": (b"name\n", ".bak", "unsupported"),
        "dir.csv/plain": (b"name\n", "", "unsupported"),
        "dir/.csv": (b"name\n", "", "unsupported"),
        "dir/..hidden..CSV": (b"name\n", ".csv", "loaded"),
        "ends.": (b"name\n", ".", "unsupported"),
        "empty.csv": (b"", ".csv", "unreadable"),
        "blank.csv": (b"\xef\xbb\xbf \r\n\n", ".csv", "unreadable"),
        "latin.csv": (b"name\ncaf\xe9\n", ".csv", "unreadable"),
        "prose.csv": (b'{"any": "text', ".csv", "loaded"),
        "none.json": (b" [] ", ".json", "loaded"),
        "nothing.json": (b"{}", ".json", "loaded"),
        "no_labels.json": (b'{"name": {}}', ".json", "loaded"),
        "empty.json": (b"", ".json", "unreadable"),
        "scalar.json": (b"7", ".json", "unreadable"),
        "null.json": (b"null", ".json", "unreadable"),
        "mixed.json": (b'[{"name": "x"}, 2]', ".json", "unreadable"),
        "with_null.json": (b'[{"name": "x"}, null]', ".json", "unreadable"),
        "flat.json": (b'{"name": {"0": "x"}, "staff": 3}', ".json", "unreadable"),
        "lines.json": (b'{"name": {}}\n{"name": {}}', ".json", "unreadable"),
        "trailing.json": (b'[{"name": "x"}]]', ".json", "unreadable"),
        "quotes.json": (b"[{'name': 'x'}]", ".json", "unreadable"),
        "cut.json": (b'[{"name": "x"},', ".json", "unreadable"),
        "whole.parquet": (valid_parquet, ".parquet", "loaded"),
        "no_rows.parquet": (
            to_parquet_bytes({"name": pa.array([], pa.string())}),
            ".parquet",
            "loaded",
        ),
        "cut.parquet": (valid_parquet[:-20], ".parquet", "unreadable"),
        "bad_page.parquet": (
            valid_parquet[:4] + b"\xff" * 12 + valid_parquet[16:],
            ".parquet",
            "unreadable",
        ),
        "no_rows.xlsx": (workbook(), ".xlsx", "loaded"),
        "cut.xlsx": (workbook(text_cells_xml("name"))[:-30], ".xlsx", "unreadable"),
        "parquet_inside.xlsx": (valid_parquet, ".xlsx", "unreadable"),
    }
    outcomes_df = get_file_outcomes(
        make_files_df(spark, {path: case[0] for path, case in cases.items()})
    )
    actual = {
        list(cases)[file_id - 1]: tuple(rest)
        for file_id, *rest in collect_rows(outcomes_df)
    }
    assert actual == {path: case[1:] for path, case in cases.items()}


def test_csv_handles_quoting_null_markers_and_ragged_rows(spark):
    content = (
        '\ufeff"status",name,extra,period,revenue,staff,listed,name\r\n'
        '"a, ""b""\r\nc", x ,1,2024-03,+1.5e3,+007,TRUE,second\r\n'
        "\r\n \t\n"
        '"NA",n/a,,2024, 1,1.0,yes\n'
        'say "hi",y,,,.5,9223372036854775808,False\n'
        "too,many,1,2,3,4,5,6,7\n"
        "short"
    )
    rows_df, problems_df = read(spark, "f.csv", content.encode())
    assert_same_rows(
        rows_df,
        [
            (" x ", "2024-03", 1500.0, 7, 'a, "b"\r\nc', True),
            (None, "2024", None, None, None, None),
            ("y", None, 0.5, None, 'say "hi"', False),
            (None, None, None, None, "short", None),
        ],
    )
    assert collect_rows(problems_df) == [
        (1, "f.csv", "too_many_fields", "too,many,1,2,3,4,5,6,7")
    ]


def test_csv_round_trips_special_characters_and_long_fields(spark):
    rng = random.Random(7)
    texts = [
        "x" + "".join(rng.choices('a ,"\n\r\\é😀\u2028', k=rng.randrange(8)))
        for _ in range(600)
    ]
    rows = [
        *zip(texts[::2], (text[::-1] for text in texts[1::2])),
        ('"",\n' * 100_000, "long"),
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "b"), *rows])
    assert_same_rows(
        read(spark, "f.csv", buffer.getvalue().encode(), "a string, b string")[0], rows
    )


def test_csv_types_are_inferred_from_all_rows(spark):
    files = {
        "f.csv": b"i,f,big,b,s,e,\n1,1,9223372036854775808,true,true,NA\n-2,2.5,1,FALSE,1\n1,2,3,4,5,6,7,8\n",
        "header_only.csv": b"x",
    }
    assert_same_rows(
        infer_schemas(make_files_df(spark, files)),
        [
            (1, 0, "i", "int", 2, 0),
            (1, 1, "f", "float", 2, 0),
            (1, 2, "big", "float", 2, 0),
            (1, 3, "b", "bool", 2, 0),
            (1, 4, "s", "str", 2, 0),
            (1, 5, "e", "empty", 0, 2),
            (1, 6, "", "empty", 0, 2),
            (2, 0, "x", "empty", 0, 0),
        ],
    )


@pytest.mark.parametrize(
    "content",
    [
        rb"""[{"name": 7, "period": 2024.0, "revenue": 3, "staff": 3.0, "status": "NA", "listed": 1},
              {"name": "caf\u00e9", "period": 123456789012345678901, "revenue": 1e2, "staff": 9007199254740993},
              {"name": "first", "name": "", "revenue": "3", "staff": 9223372036854775808, "status": ["a"]},
              {"Name": "other case", "listed": false, "status": true, "revenue": 0.1}, {}]""",
        rb"""{"name": {"0": "x", "00": "y", "": null}, "extra": {"only here": 1}, "staff": {"0": 2, "00": "2"}}""",
        rb"""[{"name": "A", "extra": {"x": 1, "x": 2}}, {"name": 12345678901234567890123456789012345678901},
              {"name": "'\"\\", "status": "true", "revenue": 1e999, "'name": "other key"}]""",
    ],
    ids=["records", "columns", "repeated nested key"],
)
def test_json_fields_are_coerced_based_on_json_type(spark, content):
    assert_same_rows(
        read(spark, "f.json", content)[0], plain_readers.read_json(content)
    )


def test_parquet_handles_column_type_drift(spark):
    names = ["staff", "revenue", "name", "name", "period", "listed", "status"]
    columns = [
        pa.array([2**53 + 1, 2**63], pa.uint64()),
        pa.array([2**53 + 1, None]),
        pa.array(["NA", ""]).dictionary_encode(),
        pa.array(["second", "second"]),
        pa.array([2024, 2025]),
        pa.array(["true", "false"]),
        pa.array(["open", None], pa.large_string()),
    ]
    rows_df, _ = read(
        spark, "f.parquet", to_parquet_bytes(pa.Table.from_arrays(columns, names))
    )
    assert_same_rows(
        rows_df,
        [
            ("NA", None, float(2**53), 2**53 + 1, "open", None),
            ("", None, None, None, None, None),
        ],
    )


def test_parquet_reads_all_batches(spark):
    rows = [(f"firm {i}", i if i % 7 else None) for i in range(70_000)]
    content = to_parquet_bytes(dict(zip(("name", "staff"), zip(*rows))))
    assert_same_rows(
        read(spark, "f.parquet", content, "name string, staff bigint")[0], rows
    )


def test_xlsx_reads_all_cell_types(spark):
    content = workbook(
        text_cells_xml(
            "name", "period", "revenue", "staff", "status", "listed", "name"
        ),
        '<c t="s"><v>0</v></c><c s="1"><v>45366</v></c><c><f>1+1</f><v>2</v></c><c><v>9007199254740993</v></c>'
        '<c t="str"><f>A1</f><v>a_x000D_b</v></c><c t="b"><v>1</v></c>'
        + text_cells_xml("second"),
        '<c r="B3" s="2"><v>45366.396354166667</v></c><c r="D3"><v>1.5</v></c><c t="e"><v>#REF!</v></c>',
        "",
        '<c><v>1.5</v></c><c s="3"><v>2024.0</v></c>'
        + text_cells_xml("3", "4", "n/a", "true"),
        '<c r="AA9" s="1"/>',
        strings="<si><r><t> ri</t></r><r><t>ch </t></r><rPh><t>phonetic</t></rPh></si>",
    )
    assert_same_rows(
        read(spark, "f.xlsx", content)[0],
        [
            (" rich ", "2024-03-15", 2.0, 2**53 + 1, "a\rb", True),
            (None, "2024-03-15 09:30:45", None, None, None, None),
            (None, "2024", None, None, None, None),
            (None, None, None, None, None, None),
        ],
    )


def test_xlsx_supports_1904_date_system(spark):
    content = workbook(
        text_cells_xml("period"),
        '<c s="1"><v>1</v></c>',
        properties='<workbookPr date1904="1"/>',
    )
    assert collect_rows(read(spark, "f.xlsx", content, "period string")[0]) == [
        ("1904-01-02",)
    ]


def test_rejects_unsupported_schema_type(spark):
    with pytest.raises(ValueError, match="day"):
        read(spark, "f.csv", b"day\n", "day date")


def test_list_is_indexed_when_nested_object_has_duplicate_keys(spark):
    records_df = records(
        spark, [("2024", e(1), a(1), value('["x", {"k": 1, "k": 2}, 7, "w"]', "list"))]
    )
    assert_same_rows(
        aggregate_list_elements(records_df).select("element"), [("x",), ("w",)]
    )


def test_uint64_above_int64_max_is_invalid():
    actual = as_values(
        pa.chunked_array([[2**63 - 1, 2**63, None]], pa.uint64())
    ).to_pylist()
    assert actual == [value(2**63 - 1), value("", "invalid") | {"v_str": None}, None]
