"""Parsing and type inference for plain text, such as CSV fields and search terms. Unparseable text yields null."""

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values in CSV files and workbooks.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"(?i)\A(true|false)\z"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark (BOM). Returns null for invalid UTF-8."""
    has_bom = F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8)
    without_bom = F.when(
        has_bom, F.substr(content, F.lit(len(BOM_UTF8) + 1))
    ).otherwise(content)
    return F.try_validate_utf8(without_bom.cast("string"))


def nullify_na_values(text: Column) -> Column:
    """Replace any of `NA_VALUES` with null."""
    return F.when(~text.isin(*NA_VALUES), text)


def parse_text(text: Column, kind: str) -> Column:
    """Parse the text as `str`, `int`, `float` or `bool`. Unlike a cast, this neither trims nor truncates."""
    if kind == "int":
        return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
    if kind == "float":
        return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    if kind == "bool":
        return F.when(text.rlike(_BOOLEAN_PATTERN), text.try_cast("boolean"))
    if kind == "str":
        return text
    raise ValueError(f"Text cannot be read as {kind!r}")


def infer_text_kind(text: Column) -> Column:
    """Infer the narrowest kind that `parse_text` can parse the text as. Returns null for null input."""
    return (
        F.when(parse_text(text, "int").isNotNull(), "int")
        .when(text.rlike(_DECIMAL_PATTERN), "float")
        .when(text.rlike(_BOOLEAN_PATTERN), "bool")
        .when(text.isNotNull(), "str")
    )


def common_kind(kind: Column) -> Column:
    """Aggregate a group's `infer_text_kind` results to the narrowest common kind, or `empty` if all are null."""
    n_values = F.count(kind)
    return (
        F.when(n_values == 0, "empty")
        .when(F.count_if(kind == "int") == n_values, "int")
        .when(F.count_if(kind.isin("int", "float")) == n_values, "float")
        .when(F.count_if(kind == "bool") == n_values, "bool")
        .otherwise("str")
    )
