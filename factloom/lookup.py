"""Name-to-id lookups. A name resolves to the id of the first dimension row with exactly that name.

Terms are cast to the type of the name column, so `"7"` matches the entity named 7. They are neither trimmed
nor lower-cased.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
)

from factloom.errors import UnknownNameError
from factloom.functions.text import parse_text
from factloom.operators.frames import hint_hash_join
from factloom.operators.groups import join_aggregate
from factloom.schema import Dimension

_PYTHON_TYPES = (
    (StringType, str),
    (IntegralType, int),
    (DecimalType, Decimal),
    (FractionalType, float),
)


def build_name_lookup(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per name: `name`, its `uuid`, and `n_matches`, the number of rows with that name."""
    pos = (
        F.col(dimension.pos)
        if dimension.pos in dimension_df.columns
        else F.monotonically_increasing_id()
    )
    return (
        dimension_df.select(
            F.col(dimension.name).alias("name"), dimension.uuid, pos.alias("pos")
        )
        .groupBy("name")
        .agg(
            F.min_by(dimension.uuid, "pos").alias("uuid"),
            F.count("*").alias("n_matches"),
        )
    )


def find_ids(
    dimension_df: DataFrame, dimension: Dimension, terms: Sequence[Any]
) -> list[str]:
    """Look up each term's id in one job that collects at most one row per term. Raise `UnknownNameError` on a miss."""
    if not terms:
        return []
    name_type = dimension_df.schema[dimension.name].dataType
    names = [_cast_term_value(term, name_type) for term in terms]
    matches = dimension_df.filter(F.col(dimension.name).isin(*dict.fromkeys(names)))
    ids_by_name = dict(
        build_name_lookup(matches, dimension).select("name", "uuid").collect()
    )
    unknown_terms = [
        term for term, name in zip(terms, names) if name not in ids_by_name
    ]
    if unknown_terms:
        hint = (
            " (attribute names are stored in lower case)"
            if dimension.lowercase_names
            else ""
        )
        raise UnknownNameError(
            f"The {dimension.table} table has no name {', '.join(map(repr, unknown_terms))}{hint}"
        )
    return [ids_by_name[name] for name in names]


def _cast_term_value(term: Any, name_type: DataType) -> Any:
    target_type = next(
        (
            python_type
            for spark_type, python_type in _PYTHON_TYPES
            if isinstance(name_type, spark_type)
        ),
        None,
    )
    if term is None or target_type is None:
        return term
    try:
        name = target_type(term)
    except (TypeError, ValueError, ArithmeticError):
        return None
    if target_type is int and not (
        -(2**63) <= name < 2**63 and (isinstance(term, str) or name == term)
    ):
        return None
    return name


def resolve_terms(
    terms: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Resolve the string column `term`, adding the cast `name`, its `uuid` (null if unmatched) and `n_matches`."""
    typed_terms = terms.withColumn(
        "name",
        _cast_term_column(F.col("term"), dimension_df.schema[dimension.name].dataType),
    )
    name_lookup = build_name_lookup(dimension_df, dimension).filter(F.isnotnull("name"))
    return join_aggregate(typed_terms, name_lookup, ["name"]).fillna(0, "n_matches")


def _cast_term_column(term: Column, name_type: DataType) -> Column:
    if isinstance(name_type, IntegralType):
        term = parse_text(F.btrim(term, F.lit(" \t\n\v\f\r")), "int")
    return term.try_cast(name_type)


def with_dimension_name(
    records: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add the name of the first dimension row matching each record's id, or null. No record is dropped or duplicated."""
    names = dimension_df.groupBy(dimension.uuid).agg(
        F.min_by(dimension.name, dimension.pos).alias(dimension.name)
    )
    return join_aggregate(records, hint_hash_join(names), [dimension.uuid])
