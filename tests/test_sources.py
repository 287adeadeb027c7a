"""Tests for loading individual sources and splitting them into chunks."""

import datetime
import json
import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from factloom import Source, WideMapping
from factloom.sources.chunks import read_chunks
from tests.building import make_df, to_parquet_bytes, text_cells_xml, value, workbook
from tests.comparing import assert_same_rows, collect_rows

COLUMN_DATA = {
    "name": ['a "b",\nc', "d"],
    "a.period": ["2024-03", "2024-04"],
    "n": [2**53 + 1, None],
    "x": [1.5, 2.0],
    "ok": [True, None],
}
ROWS = list(zip(*COLUMN_DATA.values()))
FILES = {
    "f.CSV": (
        b"\xef\xbb\xbfname,a.period,n,x,ok\r\n"
        b'"a ""b"",\nc",2024-03,9007199254740993,1.5,True\r\n'
        b"d,2024-04,NA,2\r\n"
    ),
    "f.parquet": to_parquet_bytes(COLUMN_DATA),
    "records.json": json.dumps(
        [dict(zip(COLUMN_DATA, row)) for row in ROWS], indent=1
    ).encode(),
    "columns.json": json.dumps(
        {name: dict(enumerate(cells)) for name, cells in COLUMN_DATA.items()}
    ).encode(),
    "f.xlsx": workbook(
        text_cells_xml(*COLUMN_DATA),
        text_cells_xml(*ROWS[0][:2])
        + '<c><v>9007199254740993</v></c><c><v>1.5</v></c><c t="b"><v>1</v></c>',
        text_cells_xml(*ROWS[1][:2], "NA") + "<c><v>2</v></c>",
    ),
}


@pytest.mark.parametrize("name", FILES)
def test_all_formats_load_same_schema_and_rows(spark, tmp_path, name):
    (tmp_path / name).write_bytes(FILES[name])
    df = Source("any", tmp_path / name).data_frame
    assert df.dtypes == list(
        zip(COLUMN_DATA, ["string", "string", "bigint", "double", "boolean"])
    )
    assert_same_rows(df, ROWS)


def test_loads_line_delimited_files_from_glob(spark, tmp_path):
    for number in (1, 2):
        (tmp_path / f"{number}.json").write_text(
            f'{{"n": {number}}}\n{{"n": {-number}}}\n'
        )
        (tmp_path / f"{number}.csv").write_text(f"n\n{number}\n{-number}\n")
    for extension in ("json", "csv"):
        source = Source("any", f"{tmp_path}/*.{extension}", {"multiLine": False})
        assert_same_rows(source.data_frame, [(1,), (-1,), (2,), (-2,)])


@pytest.mark.parametrize("name", FILES)
def test_loads_paths_with_special_characters(spark, tmp_path, name):
    folder = tmp_path / "{new},more [2] 50%"
    folder.mkdir()
    for path in (folder / f"_{name}", folder / f"a*{name}"):
        path.write_bytes(FILES[name])
        assert_same_rows(Source("any", path).data_frame, ROWS)


def test_encoding_option_does_not_affect_json_layout_detection(spark, tmp_path):
    (tmp_path / "f.json").write_bytes(
        '{"name": {"0": "café", "1": "b"}}'.encode("latin-1")
    )
    assert_same_rows(
        Source("any", tmp_path / "f.json", {"encoding": "ISO-8859-1"}).data_frame,
        [("café",), ("b",)],
    )
    with pytest.raises(ValueError, match="do not apply"):
        Source("any", tmp_path / "f.json", {"allowComments": True})


def test_loads_nested_and_mixed_type_json_columns(spark, tmp_path):
    rows = [
        {"tags": ["a"], "place": {"VOID": 1.5, "z": None}, "mixed": 1},
        {"tags": [], "mixed": "one"},
    ]
    (tmp_path / "f.json").write_text(json.dumps(rows))
    df = Source("any", tmp_path / "f.json").data_frame
    assert dict(df.dtypes) == {
        "tags": "array<string>",
        "place": "struct<VOID:double,z:string>",
        "mixed": "variant",
    }
    assert_same_rows(
        df.selectExpr("tags", "place.VOID", "to_json(mixed)"),
        [(["a"], 1.5, "1"), ([], None, '"one"')],
    )


def test_invalid_sources_raise_errors_in_fixed_order(spark, tmp_path):
    with pytest.raises(TypeError):
        Source("any", 42)
    with pytest.raises(FileNotFoundError):
        Source("any", tmp_path / "f.txt")
    # The malformed file contents are synthetic test data.
    malformed = {
        "cut.json": '[{"a": 1',
        "empty.json": "",
        "text.xlsx": "a,b",
        "empty.csv": "",
        "long.csv": "a\n1\n1,2",
    }
    malformed |= {"gap.csv": "a,b\n1,2,,9\n", "trailing.csv": 'a,b\n1\n"x\ny",2,\n'}
    for name, content in {"f.txt": "a,b", **malformed}.items():
        (tmp_path / name).write_text(content)
        with pytest.raises(ValueError, match="Cannot read"):
            Source("any", tmp_path / name)


def test_spark_dataframe_is_passed_through_unchanged(spark):
    df = spark.range(3)
    assert Source("any", df).data_frame is df


def test_mixed_type_pandas_column_preserves_cell_types(spark):
    cells = [1, math.inf, "1", True, b"\xff", ["a", 1], None, math.nan]
    times = [2020, "2021-01", datetime.date(2022, 1, 2), *range(2023, 2028)]
    pdf = pd.DataFrame({"name": "x", "time": times, 7: cells, "none": None})
    result_df = (
        WideMapping("name", "time")
        .records(Source("any", pdf).data_frame)
        .select("datetime", "record_value")
    )
    expected = [*map(value, cells[:5]), value('["a",1]', "list")]
    assert_same_rows(
        result_df,
        zip(["2020", "2021-01", "2022-01-02", "2023", "2024", "2025"], expected),
    )


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(30_000, [30_000]), (30_001, [30_000, 1]), (60_000, [30_000, 30_000])],
)
def test_chunks_are_full_except_last_and_preserve_row_order(spark, n_rows, sizes):
    chunks_df = Source("any", spark.range(n_rows, numPartitions=7)).split_data()
    assert_same_rows(chunks_df.groupBy("chunk_no").count(), enumerate(sizes))
    assert chunks_df.where("row_no != id").isEmpty()


def test_exports_one_compressed_file_per_chunk_in_source_order(spark, tmp_path):
    rows = [
        (number**3 - 500, [str(number), None], bytes([number])) for number in range(100)
    ]
    source = Source(
        "any",
        make_df(spark, "pos bigint, tags array<string>, logo binary", rows).repartition(
            6
        ),
    )
    source.export_chunks(tmp_path / "export", 30, position="pos")
    for chunk_no in range(4):
        (path,) = (tmp_path / f"export/chunk_no={chunk_no}").glob("*.parquet")
        parquet_file = pq.ParquetFile(path)
        assert (
            parquet_file.metadata.row_group(0).column(0).compression != "UNCOMPRESSED"
        )
        assert [
            tuple(row.values())[:3] for row in parquet_file.read().to_pylist()
        ] == rows[30 * chunk_no :][:30]


def test_empty_source_export_is_readable(spark, tmp_path):
    Source("any", make_df(spark, "name string", [])).export_chunks(tmp_path / "export")
    chunks_df = read_chunks(spark, tmp_path / "export")
    assert (chunks_df.columns, collect_rows(chunks_df)) == (
        ["name", "row_no", "chunk_no"],
        [],
    )
