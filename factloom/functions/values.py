"""Record values: mixed-type values stored in a single column as the tagged struct `schema.VALUE_TYPE`.

Values are tagged before any union or unpivot. Otherwise Spark would coerce them to a common type, and large
integers would lose precision as doubles.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
)

from factloom.schema import KIND_TYPES, KINDS, VALUE_TYPE

# Maps Spark types to kinds. Values whose kind is not in `KINDS` are stored as strings so validation can report them.
_KIND_BY_SPARK_TYPE = (
    ((FloatType, DoubleType), "float"),
    (IntegralType, "int"),
    ((StringType, CharType, VarcharType), "str"),
    (BooleanType, "bool"),
    (BinaryType, "bytes"),
    (ArrayType, "list"),
    ((MapType, StructType), "dict"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)

# Maps variant types to kinds. JSON numbers with a fractional part are reported as DECIMAL.
_KIND_BY_VARIANT_TYPE = {
    "FLOAT": "float",
    "DOUBLE": "float",
    "DECIMAL": "float",
    "BIGINT": "int",
    "STRING": "str",
    "UUID": "str",
    "BOOLEAN": "bool",
    "BINARY": "bytes",
    "ARRAY": "list",
    "OBJECT": "dict",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP_NTZ": "timestamp",
}


def get_kind_for_type(data_type: DataType) -> str:
    """Return the value kind for a Spark data type."""
    return next(
        (kind for types, kind in _KIND_BY_SPARK_TYPE if isinstance(data_type, types)),
        data_type.typeName(),
    )


def infer_variant_kind(variant: Column) -> Column:
    """Infer the kind of a variant value. Returns null for both SQL null and JSON null."""
    type_name = F.substring_index(
        F.substring_index(F.schema_of_variant(variant), "<", 1), "(", 1
    )
    return F.create_map(
        *(F.lit(part) for entry in _KIND_BY_VARIANT_TYPE.items() for part in entry)
    )[type_name]


def to_record_value(column: Column, data_type: DataType) -> Column:
    """Convert a column of the given Spark type to record values. Null and NaN become null.

    A variant column may contain mixed kinds. A column that is already tagged is passed through.
    """
    if isinstance(data_type, StructType) and data_type.names == VALUE_TYPE.names:
        return column.cast(VALUE_TYPE)
    if isinstance(data_type, VariantType):
        return build_record_value(infer_variant_kind(column), column)
    kind = get_kind_for_type(data_type)
    field = kind if kind in KINDS else "str"
    content = (
        F.to_json(column, {"ignoreNullFields": "false"})
        if kind in ("list", "dict")
        else column
    )
    has_value = (
        column.isNotNull() & ~F.isnan(column) if kind == "float" else column.isNotNull()
    )
    return F.when(has_value, _value(F.lit(kind), {field: content}))


def build_record_value(kind: Column, content: Column) -> Column:
    """Build a record value from a string or variant column whose kind varies by row; null where `kind` is null."""
    field = F.when(kind.isin(*KINDS), kind).otherwise("str")
    fields = {
        name: F.when(field == name, content.try_cast(dtype.simpleString()))
        for name, dtype in KIND_TYPES.items()
    }
    return F.when(kind.isNotNull(), _value(kind, fields))


def _value(kind: Column, fields: Mapping[str, Column]) -> Column:
    null = F.lit(None)
    return F.struct(kind, *(fields.get(name, null) for name in KINDS)).cast(
        VALUE_TYPE.simpleString()
    )


def value_is_missing() -> Column:
    """Check whether `record_value` is null or NaN. Empty strings, zero, false and empty lists are not missing."""
    return F.isnull("record_value") | F.isnan("record_value.v_float")


def value_is_allowed() -> Column:
    """Check whether `record_value` has a kind that a model accepts. Never returns null."""
    return F.coalesce(F.col("record_value.kind").isin(*KINDS), F.lit(False))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def get_numeric_value() -> Column:
    """Return `record_value` as a double if it is a finite number, otherwise null."""
    return finite_or_null(
        F.coalesce("record_value.v_float", F.col("record_value.v_int").cast("double"))
    )


def flatten_value(df: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Flatten `record_value` into `kind` and one top-level column for each of `kinds`. Bytes are hex-encoded."""
    fields = [
        (
            F.hex("record_value.v_bytes").alias("v_bytes")
            if k == "bytes"
            else f"record_value.v_{k}"
        )
        for k in kinds
    ]
    return df.select("*", "record_value.kind", *fields).drop("record_value")
