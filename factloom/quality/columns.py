"""The columns that a delivered table must have. Case and order do not matter, and extra columns are dropped."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from factloom.functions.values import to_record_value
from factloom.schema import (
    ATTRIBUTE,
    ENTITY,
    RECORD_KEY,
    REQUIRED_COLUMNS,
    Dimension,
    Tables,
)
from factloom.storage import stage

# Optional columns that say where a row came from. They stay with it, also in quarantine.
PROVENANCE_COLUMNS = ("source_id", "origin")


class ColumnMatch(NamedTuple):
    """How a table's column names compare with the required ones: `ambiguous`, `missing` or `ok`."""

    verdict: str
    missing: list[str]
    n_extra: int


def match_columns(names: Sequence[str], table: str) -> ColumnMatch:
    """Compare column names, ignoring case, with those that `table` requires."""
    lowered = [name.lower() for name in names]
    required = REQUIRED_COLUMNS[table]
    missing = [name for name in required if name not in lowered]
    verdict = (
        "ambiguous"
        if len(set(lowered)) < len(lowered)
        else "missing" if missing else "ok"
    )
    return ColumnMatch(verdict, missing, sum(name not in required for name in lowered))


def require_columns(rows: DataFrame, table: str) -> DataFrame:
    """Keep the table's required columns, its position and its provenance, under lower-case names."""
    match = match_columns(rows.columns, table)
    if match.verdict == "ambiguous":
        raise KeyError(
            f"The {table} table has columns that differ only in case: {rows.columns}"
        )
    if match.missing:
        raise KeyError(f"The {table} table lacks the columns {match.missing}")
    lowered = [name.lower() for name in rows.columns]
    optional = [
        name for name in (f"{table}_pos", *PROVENANCE_COLUMNS) if name in lowered
    ]
    return rows.toDF(*lowered).select(*optional, *REQUIRED_COLUMNS[table])


def conform_tables(tables: Tables) -> Tables:
    """All three delivered tables with the model's columns and types. No job is run."""
    entity, attribute, record = tables
    return Tables(
        conform_dimension(entity, ENTITY),
        conform_dimension(attribute, ATTRIBUTE),
        conform_records(record),
    )


def conform_dimension(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """A delivered dimension with the model's columns and types. Entity names keep their own type; NaN is null."""
    rows = require_columns(rows, dimension.table)
    texts = [
        dimension.uuid,
        dimension.description,
        *([dimension.name] if dimension.lowercase_names else []),
    ]

    def conformed(name: str, data_type: str) -> Column:
        cell = (
            F.nanvl(name, F.lit(None))
            if data_type in ("float", "double")
            else F.col(name)
        )
        return (cell.cast("string") if name in texts else cell).alias(name)

    return rows.select([conformed(name, data_type) for name, data_type in rows.dtypes])


def ensure_integer_positions(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """The dimension with unique integer positions. Integer positions that it has already are trusted to be unique.

    A position of another type, such as a struct of source and row, is replaced by numbers in the same order, found
    by a range sort. Without any, the present row order counts. New numbers are staged, because a recomputed
    DataFrame need not repeat them.
    """
    if dimension.pos in rows.columns:
        if isinstance(rows.schema[dimension.pos].dataType, IntegralType):
            return rows
        rows = rows.orderBy(dimension.pos).drop(dimension.pos)
    return stage(rows.select(F.monotonically_increasing_id().alias(dimension.pos), "*"))


def conform_records(rows: DataFrame) -> DataFrame:
    """Delivered records with text keys and tagged values."""
    rows = require_columns(rows, "record")
    value = to_record_value(F.col("record_value"), rows.schema["record_value"].dataType)
    return rows.withColumns(
        {
            "record_value": value,
            **{name: F.col(name).cast("string") for name in RECORD_KEY},
        }
    )
