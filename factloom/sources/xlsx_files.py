"""Read the first sheet of Excel workbooks, using the first row as the header.

Spark has no built-in Excel reader, so each task converts sheet rows to JSON objects. Column selection and type
conversion then use the same Spark logic as JSON documents.
"""

import json
import math
import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factloom.functions.json_text import parse_marked_json
from factloom.functions.text import NA_VALUES
from factloom.operators.frames import with_columns_evaluated_once
from factloom.sources import members
from factloom.sources.payloads import Columns, decode_files

# IDs of the built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}


def read_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Read each data row into a `row` struct with the given schema."""
    return members.apply_declared_schema(read_members(files), schema)


def read_cells(files: DataFrame) -> DataFrame:
    """Read each data cell with its position, kind and text."""
    return members.cells(read_members(files))


def read_members(files: DataFrame) -> DataFrame:
    """Read each data row with its `row_label` and `members`."""
    objects = decode_files(
        files, _decode, StructType.fromDDL("row_label string, object string")
    )
    entries = members.object_entries(
        parse_marked_json(F.col("object"), "map<string,string>")
    )
    return with_columns_evaluated_once(objects, members=entries).drop("object")


def _decode(content: bytes) -> Iterator[Columns]:
    with ZipFile(BytesIO(content)) as archive:
        rows = _FirstSheetReader(archive).rows()
        col_numbers: dict[str, int] = {}
        for col_no, name in next(rows, {}).items():
            if name is not None:
                col_numbers.setdefault(str(name), col_no)
        cleaned_rows = (
            {col_no: cell for col_no, cell in row.items() if cell not in NA_VALUES}
            for row in rows
        )
        objects = [
            json.dumps({name: row.get(col_no) for name, col_no in col_numbers.items()})
            for row in cleaned_rows
        ]
    yield {
        "row_label": pa.array(map(str, range(len(objects))), pa.string()),
        "object": pa.array(objects, pa.string()),
    }


class _FirstSheetReader:
    """Reader for a workbook's first sheet in tab order, which may differ from archive order."""

    def __init__(self, archive: ZipFile):
        self._archive = archive
        workbook_path = self._links("")["officeDocument"]
        workbook = self._xml(workbook_path)
        relationships = self._links(workbook_path)
        self._ns = workbook.tag[: workbook.tag.find("}") + 1]
        sheet = workbook.find("{*}sheets/{*}sheet")
        self._sheet_path = relationships[
            next(value for name, value in sheet.items() if name.endswith("}id"))
        ]
        self._strings = [
            self._rich_text(item)
            for item in self._xml(relationships.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._xml(relationships.get("styles")))
        self._from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )

    def rows(self) -> Iterator[dict[int, object]]:
        """Yield each row's values keyed by column number, skipping rows with no cells."""
        for _, element in ElementTree.iterparse(self._archive.open(self._sheet_path)):
            if element.tag == f"{self._ns}row":
                values, col_no = {}, 0
                for cell in element.findall(f"{self._ns}c"):
                    col_no = (
                        _column_number(cell.get("r")) if cell.get("r") else col_no + 1
                    )
                    values[col_no] = self._value(cell)
                element.clear()
                if values:
                    yield values

    def _value(self, cell: Element) -> object:
        cell_type = cell.get("t", "n")
        text = cell.findtext(f"{self._ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._rich_text, cell.findall(f"{self._ns}is")))
        if not text or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(text)]
        if cell_type == "str":
            return _unescape(text)
        if cell_type == "b":
            return text in ("1", "true")
        if cell_type == "d":
            return text.replace("T", " ")[:19].removesuffix(" 00:00:00")
        number = float(text)
        if not math.isfinite(number):
            return None
        if int(cell.get("s", 0)) in self._date_styles:
            return _format_serial_date(number, self._from_1904)
        return (
            int(text)
            if text.lstrip("-").isdigit()
            else int(number) if number.is_integer() else number
        )

    def _rich_text(self, item: Element) -> str:
        runs = [item, *item.findall(f"{self._ns}r")]
        return _unescape("".join(run.findtext(f"{self._ns}t", "") for run in runs))

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of an archive part's relationships, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        return {
            key: posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
                "/"
            )
            for rel in self._xml(posixpath.join(folder, "_rels", f"{name}.rels"))
            for key in (rel.get("Id"), posixpath.basename(rel.get("Type")))
        }

    def _xml(self, path: str | None) -> Element:
        return (
            ElementTree.fromstring(self._archive.read(path))
            if path
            else Element("absent")
        )


def _date_styles(styles: Element) -> set[int]:
    """Return the indices of the cell styles that format a number as a date."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date[int(custom_format.get("numFmtId"))] = bool(
            re.search("[ymdhs]", symbols, re.IGNORECASE)
        )
    formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        index
        for index, style in enumerate(formats)
        if is_date.get(int(style.get("numFmtId", 0)))
    }


def _format_serial_date(days: float, from_1904: bool) -> str | None:
    """Format an Excel serial date. The 1900 date system counts the nonexistent 29 February 1900 as day 60."""
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return str(epoch + timedelta(seconds=round(days * 86_400))).removesuffix(
            " 00:00:00"
        )
    except OverflowError:
        return None


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _unescape(text: str) -> str:
    """Decode escape sequences such as `_x000D_`, which workbooks use for characters that XML cannot represent."""
    return (
        re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
