"""Pure-Python, row-by-row reference readers used to validate the Spark readers."""

import csv
import datetime
import io
import json
import os
import re
import zipfile
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq

from factloom.functions.text import NA_VALUES

FILING_COLUMN_TYPES = {
    "name": str,
    "period": str,
    "revenue": float,
    "staff": int,
    "status": str,
    "listed": bool,
}

csv.field_size_limit(1 << 30)


def extension(file: dict) -> str:
    return os.path.splitext(file["file_path"])[1].lower()


def read_file(file: dict) -> list[tuple] | str:
    """Return the file's filing rows, or an error status if it cannot be read."""
    if file["content"] is None:
        return "not_found"
    reader = {
        ".csv": read_csv,
        ".parquet": read_parquet,
        ".xlsx": read_xlsx,
        ".json": read_json,
    }.get(extension(file))
    if reader is None:
        return "unsupported"
    try:
        return reader(file["content"])
    except (ValueError, OSError, zipfile.BadZipFile):
        return "unreadable"


def read_csv_table(content: bytes) -> tuple[list[str], list[list[str | None]]]:
    """Return the header and data rows, dropping rows with extra fields and setting missing or NA fields to None."""
    header, *rows = filter(
        None, csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    )
    padded_rows = [
        row + [""] * (len(header) - len(row)) for row in rows if len(row) <= len(header)
    ]
    return header, [
        [None if field in NA_VALUES else field for field in row] for row in padded_rows
    ]


def parse_text(text: str | None, dtype: type) -> object:
    if text is None or dtype is str:
        return text
    if dtype is bool:
        return {"true": True, "false": False}.get(text.lower())
    if set(text) - set("0123456789+-.eE"):
        return None
    try:
        return coerce_cell(dtype(text), dtype)
    except ValueError:
        return None


def coerce_cell(cell: object, dtype: type) -> object:
    if type(cell) is int and dtype is not bool:
        return dtype(cell) if dtype is not int or -(2**63) <= cell < 2**63 else None
    return cell if type(cell) is dtype else None


def read_csv(content: bytes) -> list[tuple]:
    header, rows = read_csv_table(content)
    return [
        tuple(
            parse_text(row[header.index(name)], dtype) if name in header else None
            for name, dtype in FILING_COLUMN_TYPES.items()
        )
        for row in rows
    ]


def read_parquet(content: bytes) -> list[tuple]:
    table = pq.ParquetFile(pa.BufferReader(content)).read()
    columns = []
    for name, dtype in FILING_COLUMN_TYPES.items():
        cells = (
            table[table.column_names.index(name)].to_pylist()
            if name in table.column_names
            else [None] * len(table)
        )
        columns.append(
            [
                None if dtype is str and type(cell) is int else coerce_cell(cell, dtype)
                for cell in cells
            ]
        )
    return list(zip(*columns))


def read_json_filings(content: bytes) -> dict[object, tuple]:
    return {
        label: _to_filing_row(record)
        for label, record in read_json_records(content).items()
    }


def read_json_records(content: bytes) -> dict[object, dict]:
    """Return records keyed by array index (record-oriented JSON) or by row label (column-oriented JSON)."""
    document = json.loads(content.decode("utf-8-sig"), parse_constant=int)
    entries = document.values() if isinstance(document, dict) else document
    if not isinstance(document, (dict, list)) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError("not a table")
    if isinstance(document, list):
        return dict(enumerate(document))
    labels = {label for column in entries for label in column}
    return {
        label: {name: column.get(label) for name, column in document.items()}
        for label in labels
    }


def read_json(content: bytes) -> list[tuple]:
    return list(read_json_filings(content).values())


def read_xlsx(content: bytes) -> list[tuple]:
    return [_to_filing_row(record) for record in read_xlsx_records(content)]


def read_xlsx_records(content: bytes) -> list[dict]:
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId") for style in read_elements("styles.xml", "xf")
    ]

    def parse_cell(cell) -> object:
        raw_value = get_text(cell, "v")
        cell_type = cell.getAttribute("t")
        if cell_type in ("s", "inlineStr"):
            text = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else get_text(cell, "t")
            )
            return None if text in NA_VALUES else text
        if cell_type in ("b", "e"):
            return raw_value == "1" if cell_type == "b" else None
        if format_ids[int(cell.getAttribute("s") or 0)] == "14":
            timestamp = datetime.datetime(1899, 12, 30) + datetime.timedelta(
                days=float(raw_value), seconds=0.5
            )
            return timestamp.strftime("%Y-%m-%d %H:%M:%S").replace(" 00:00:00", "")
        number = json.loads(raw_value)
        return int(number) if number == int(number) else number

    header, *rows = [
        {
            re.sub("[0-9]", "", cell.getAttribute("r")): parse_cell(cell)
            for cell in row.childNodes
        }
        for row in read_elements(
            targets[read_elements("workbook.xml", "sheet")[0].getAttribute("r:id")],
            "row",
        )
    ]
    return [
        {name: row.get(letter) for letter, name in reversed(header.items())}
        for row in rows
        if row
    ]


def _to_filing_row(record: dict) -> tuple:
    return tuple(
        coerce_cell(record.get(name), dtype)
        for name, dtype in FILING_COLUMN_TYPES.items()
    )
