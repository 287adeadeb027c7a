"""Pure-Python reference for cell extraction and layout inference on files without a declared schema."""

import datetime
import json
import re

import pyarrow as pa
import pyarrow.parquet as pq

from factloom.schema import KINDS
from tests import plain_readers

TIME_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d( \d\d:\d\d(:\d\d)?)?)?)?", re.ASCII)


def expected_landing_rows(file: dict) -> list[tuple]:
    """Return the outcome, row label, column name, kind and six value columns per cell, or one placeholder if none."""
    outcome = (
        result if isinstance(result := plain_readers.read_file(file), str) else "loaded"
    )
    rows = []
    for name, column in read_columns(file).items():
        for label, cell in column.items():
            kind, value = _to_typed_value(cell)
            rows.append(
                (
                    outcome,
                    str(label),
                    name,
                    kind,
                    *(value if kind == field else None for field in KINDS),
                )
            )
    return rows or [(outcome, "", "", *[None] * 7)]


def read_columns(file: dict) -> dict[str, dict]:
    """Return the non-null, non-NaN cells of each named column, keyed by row label."""
    if isinstance(plain_readers.read_file(file), str):
        return {}
    content = file["content"]
    extension = plain_readers.extension(file)
    if extension == ".json":
        records = plain_readers.read_json_records(content)
    elif extension == ".xlsx":
        records = dict(enumerate(plain_readers.read_xlsx_records(content)))
    else:
        header, rows = (
            plain_readers.read_csv_table(content)
            if extension == ".csv"
            else _read_parquet_table(content)
        )
        records = {
            index: dict(zip(header[::-1], row[::-1])) for index, row in enumerate(rows)
        }

    columns = {}
    for label, record in records.items():
        for name, cell in record.items():
            if name and cell is not None and cell == cell:
                columns.setdefault(name, {})[label] = cell
    cast_column = {".csv": _infer_column_type, ".json": _convert_epoch_times}.get(
        extension, lambda name, column: column
    )
    return {name: cast_column(name, column) for name, column in columns.items()}


def infer_record_keys(
    file: dict, entities: set[str], attributes: set[str]
) -> list[tuple]:
    """Return each value's (time, entity, attribute) key if known names and timestamps make the layout unambiguous."""
    columns = read_columns(file)
    texts = {
        n: {row: str(c) for row, c in column.items() if type(c) in (str, int)}
        for n, column in columns.items()
    }

    def find_columns(predicate) -> list[str]:
        match_counts = {
            name: sum(bool(predicate(text)) for text in texts[name].values())
            for name in columns
        }
        return [
            name
            for name, n in match_counts.items()
            if n >= 4 and 2 * n > len(columns[name])
        ]

    candidates = (
        find_columns(_time),
        find_columns(entities.__contains__),
        find_columns(lambda text: text.lower() in attributes),
    )
    key_cols = [name for names in candidates for name in names]
    if [len(names) for names in candidates] not in ([1, 1, 0], [1, 1, 1]) or len(
        set(key_cols)
    ) < len(key_cols):
        return []
    value_cols = [name for name in columns if name not in key_cols]
    if candidates[2]:
        value_cols = [
            max(
                value_cols, key=lambda name: len(set(map(repr, columns[name].values())))
            )
        ]
    keys = (
        (
            _time(texts[key_cols[0]].get(row, "")),
            texts[key_cols[1]].get(row),
            texts[key_cols[2]].get(row) if candidates[2] else name,
        )
        for name in value_cols
        for row in columns[name]
    )
    return [
        (time, entity, attribute.lower())
        for time, entity, attribute in keys
        if time and entity and attribute
    ]


def _time(text: str) -> str | None:
    normalized = re.sub(r"(?<=:\d\d)(\.\d+)?Z?$", "", text.replace("T", " "))
    return normalized if TIME_PATTERN.fullmatch(normalized) else None


def _read_parquet_table(content: bytes) -> tuple[list[str], list[tuple]]:
    table = pq.ParquetFile(pa.BufferReader(content)).read()
    return table.column_names, list(
        zip(*(column.to_pylist() for column in table.columns))
    )


def _infer_column_type(name: str, column: dict) -> dict:
    for candidate_type in (int, float, bool, str):
        parsed = {
            label: plain_readers.parse_text(text, candidate_type)
            for label, text in column.items()
        }
        if None not in parsed.values():
            return parsed


def _convert_epoch_times(name: str, column: dict) -> dict:
    name = name.lower()
    has_date_name = (
        name in ("date", "datetime", "modified")
        or name[:9] == "timestamp"
        or name.endswith(("_at", "_time"))
    )
    if not has_date_name or not all(
        type(cell) is int and 31_536_000 < cell < 2**63 for cell in column.values()
    ):
        return column
    ns_per_unit = next(
        factor
        for factor in (10**9, 10**6, 10**3, 1)
        if max(column.values()) * factor < 2**63
    )
    times = {label: divmod(cell * ns_per_unit, 10**9) for label, cell in column.items()}
    epoch = datetime.datetime(1970, 1, 1)
    second = datetime.timedelta(seconds=1)
    return {
        label: f"{epoch + n * second}.{nanos:09d}".rstrip("0").rstrip(".")
        for label, (n, nanos) in times.items()
    }


def _to_typed_value(cell: object) -> tuple[str, object]:
    if isinstance(cell, datetime.date):
        return "str", str(cell).rstrip("0") if "." in str(cell) else str(cell)
    if type(cell) is int and not -(2**63) <= cell < 2**63:
        return "float", float(cell)
    if isinstance(cell, list):
        return "list", json.dumps(cell, ensure_ascii=False, separators=(",", ":"))
    if isinstance(cell, bytes):
        return "bytes", cell.hex().upper()
    return (
        (type(cell).__name__, cell)
        if type(cell).__name__ in KINDS
        else ("invalid", None)
    )
