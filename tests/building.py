"""Builders for small test DataFrames and files. All names, ids and figures are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factloom import Tables
from factloom.schema import KINDS, VALUE_TYPE

VALUE_DDL = VALUE_TYPE.simpleString()
ENTITY_SCHEMA = "entity_uuid string, entity_name string, entity_description string"
ATTRIBUTE_SCHEMA = (
    "attribute_uuid string, attribute_name string, attribute_description string"
)
RECORD_SCHEMA = f"datetime string, entity_uuid string, attribute_uuid string, record_value {VALUE_DDL}"


def e(number: int) -> str:
    return f"e0000000-0000-0000-0000-{number:012d}"


def a(number: int) -> str:
    return f"a0000000-0000-0000-0000-{number:012d}"


def value(cell: object, kind: str | None = None) -> dict | None:
    """Convert a Python value to a record value struct. Pass a list as a JSON string, with the kind `list`."""
    if cell is None:
        return None
    kind = kind or type(cell).__name__
    return {
        **dict.fromkeys(VALUE_TYPE.names),
        "kind": kind,
        f"v_{kind if kind in KINDS else 'str'}": cell,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def make_numbered_df(
    spark: SparkSession, position_col: str, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame with a 1-based position column that follows the input order."""
    return make_df(
        spark,
        f"{position_col} bigint, {schema}",
        [(index, *row) for index, row in enumerate(rows, 1)],
    )


def records(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_numbered_df(spark, "record_pos", RECORD_SCHEMA, rows)


ENTITIES = [
    (e(1), "Acme", "Manufacturer"),
    (e(2), "Birch", None),
    (e(3), "Cedar", "Retailer"),
]
ATTRIBUTES = [(a(1), "Revenue", "Sales")] + [
    (a(number), name, None)
    for number, name in enumerate(
        ["Staff", "Status", "Listed", "Tags", "Logo", "Unused"], 2
    )
]
RECORDS = [
    ("2023", e(1), a(1), value(100.5)),
    ("2024", e(1), a(1), value(120.0)),
    ("2024-03", e(1), a(2), value(12)),
    ("2024-03-15", e(2), a(1), value(80.25)),
    ("2024-03-15 09:30", e(2), a(3), value("open")),
    ("2024-03-15 09:30:45", e(2), a(4), value(True)),
    ("2024-06-01", e(3), a(5), value('["a","b"]', "list")),
    ("2024-06-01", e(3), a(6), value(b"\x00\xff")),
    ("2024-06-01", e(3), a(1), None),
]


def tables(
    spark: SparkSession, entity=ENTITIES, attribute=ATTRIBUTES, record=RECORDS
) -> Tables:
    """Create the entity, attribute and record input tables. The defaults form a small valid model."""
    return Tables(
        make_numbered_df(spark, "entity_pos", ENTITY_SCHEMA, entity),
        make_numbered_df(spark, "attribute_pos", ATTRIBUTE_SCHEMA, attribute),
        records(spark, record),
    )


def make_files_df(spark: SparkSession, files: dict[str, bytes | None]) -> DataFrame:
    return make_numbered_df(
        spark, "file_id", "file_path string, content binary", files.items()
    )


def write_files(files: Iterable[dict], folder: Path) -> None:
    """Write each non-null `content` to its `file_path` under `folder`."""
    for file in files:
        if file["content"] is not None:
            path = folder / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["content"])


def to_parquet_bytes(table: pa.Table | dict) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(table), buffer)
    return buffer.getvalue()


def workbook(*rows: str, strings: str = "", properties: str = "") -> bytes:
    """Build an XLSX workbook whose first tab has the given rows of cell XML and is stored after a decoy sheet.

    Cell style 1 is a built-in date, style 2 a custom date and time, and style 3 a number with a quoted unit.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
    office_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{index}" Type="{office_ns}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{package_ns}">{elements}</Relationships>'

    def build_sheet_xml(sheet_rows: Sequence[str]) -> str:
        elements = "".join(f"<row>{row}</row>" for row in sheet_rows)
        return f"<worksheet {main_xmlns}><sheetData>{elements}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{office_ns}">{properties}<sheets>
            <sheet name="Data" sheetId="2" r:id="rId2"/><sheet name="Decoy" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            [text_cells_xml("name"), text_cells_xml("Decoy")]
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings}</sst>",
        "xl/styles.xml": f"""<styleSheet {main_xmlns}><numFmts>
            <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
            </styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def text_cells_xml(*texts: str) -> str:
    return "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
