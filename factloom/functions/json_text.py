"""Strict JSON parsing. Spark's built-in functions accept single quotes and ignore anything after the first value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WHITESPACE = " \t\r\n"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*+)\z"
_NUMBER_PATTERN = r"\A-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?\z"
_STRING_PATTERN = r'\A"([^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"\z'
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_MARKER = "'"


def trim_json(text: Column) -> Column:
    """Strip leading and trailing JSON whitespace."""
    return F.btrim(text, F.lit(_JSON_WHITESPACE))


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first non-whitespace character is `bracket`."""
    return F.ltrim(text, F.lit(_JSON_WHITESPACE)).startswith(bracket)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value.

    The text is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel is
    parsed as the second and last element only if the text is not truncated and has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(sentinel))


def parse_marked_json(text: Column, schema: str) -> Column:
    """Parse the text as `schema` (nested arrays and maps of strings); null unless it is exactly one such JSON value.

    Spark reads any JSON value into a string, so every JSON string, including keys, is prefixed with a marker to
    distinguish it from other types. VARIANT is not an option: it rejects duplicate keys and rounds large integers.
    """
    marked = F.regexp_replace(
        text, f'"({_STRING_TAIL_PATTERN})', f'"{_STRING_MARKER}$1'
    )
    return F.when(is_json(text), F.from_json(marked, schema, _STRICT_JSON_OPTIONS))


def unmarked(string: Column) -> Column:
    """Strip the marker from a key or string returned by `parse_marked_json`."""
    return F.substr(string, F.lit(len(_STRING_MARKER) + 1))


def is_marked_integer(value: Column) -> Column:
    """Check whether a value from `parse_marked_json` is an integer literal of any size."""
    return value.rlike(_INTEGER_PATTERN)


def infer_marked_kind(value: Column) -> Column:
    """Infer the kind of a value from `parse_marked_json`, using the same kind names as `infer_json_kind`."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(first_char == _STRING_MARKER, "str")
        .when(first_char == "[", "list")
        .when(first_char == "{", "dict")
        .when(first_char.isin("t", "f"), "bool")
        .when(is_marked_integer(value) & value.try_cast("bigint").isNotNull(), "int")
        .when(value.isNotNull(), "float")
    )


def extract_marked_content(value: Column) -> Column:
    """Return a value from `parse_marked_json` as plain text, with arrays and objects as compact JSON."""
    first_char = F.substring(value, 1, 1)
    compact_json = F.regexp_replace(
        value,
        f'(")(?:{_STRING_MARKER})?({_STRING_TAIL_PATTERN})|[{_JSON_WHITESPACE}]++',
        "$1$2",
    )
    # The parser quotes numbers that overflow to infinity.
    scalar = F.btrim(value, F.lit('"'))
    return (
        F.when(first_char == _STRING_MARKER, unmarked(value))
        .when(first_char.isin("[", "{"), compact_json)
        .otherwise(scalar)
    )


def infer_json_kind(text: Column) -> Column:
    """Infer the kind of a JSON value: `dict` for an object, `not_json` for invalid JSON, null for null.

    Integer literals that overflow 64 bits are classified as `float`. Scalars are matched by regex to skip the parser.
    """
    trimmed = trim_json(text)
    return (
        F.when(
            trimmed.rlike(_INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull(),
            "int",
        )
        .when(trimmed.rlike(_NUMBER_PATTERN), "float")
        .when(trimmed.isin("true", "false"), "bool")
        .when(trimmed.rlike(_STRING_PATTERN), "str")
        .when(text.isNull() | (trimmed == "null"), None)
        .when(~is_json(text), "not_json")
        .when(trimmed.startswith("["), "list")
        .otherwise("dict")
    )


def extract_json_content(text: Column, kind: Column) -> Column:
    """Return a JSON value as plain text, given its `infer_json_kind`. Unescapes strings and trims other scalars."""
    return (
        F.when(kind.isin("int", "float", "bool"), trim_json(text))
        .when(kind == "str", F.try_parse_json(text).cast("string"))
        .otherwise(text)
    )


def parse_json_number(text: Column) -> Column:
    """Parse a single JSON number as a double. Returns null for anything else, including quoted numbers."""
    trimmed = trim_json(text)
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double"))
