"""Helpers for semi-structured rows in which each cell has its own type, as in JSON documents and workbooks.

Each row is stored in the `members` column: an array of `key` and `value` structs, with values encoded by
`json_text.parse_marked_json`. For duplicate keys, the last occurrence is used.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from factloom.functions.json_text import (
    extract_marked_content,
    is_marked_integer,
    infer_marked_kind,
    unmarked,
)
from factloom.functions.values import get_kind_for_type
from factloom.operators.frames import with_columns_evaluated_once


def object_entries(marked_object: Column) -> Column:
    """Return the entries of a map from `parse_marked_json`, with markers removed from the keys."""
    return F.transform(
        F.map_entries(marked_object),
        lambda entry: entry.withField("key", unmarked(entry.key)),
    )


def apply_declared_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace `members` with a `row` struct matching `schema`. Missing members and type mismatches become null.

    String columns also accept integers of any size, and float columns accept any number.
    """
    member_cols = {
        f"_member_{index}": _member_value(name)
        for index, name in enumerate(schema.names)
    }

    def cast_member(member: Column, data_type: DataType) -> Column:
        kind = get_kind_for_type(data_type)
        is_compatible = (infer_marked_kind(member) == kind) | (
            is_marked_integer(member) if kind in ("str", "float") else False
        )
        return F.when(is_compatible, extract_marked_content(member).try_cast(data_type))

    typed_cols = [
        cast_member(F.col(name), field.dataType).alias(field.name)
        for name, field in zip(member_cols, schema)
    ]
    row = F.when(F.isnotnull("members"), F.struct(*typed_cols))
    return (
        with_columns_evaluated_once(df, **member_cols)
        .withColumn("row", row)
        .drop("members", *member_cols)
    )


def cells(df: DataFrame) -> DataFrame:
    """Deduplicate `members` by key and explode it into one row per cell, with its position, kind and text."""
    keys = F.col("members.key")
    last_per_key = F.filter(
        "members", lambda member, index: _member_index(member.key) == index
    )
    deduped_members = F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), last_per_key
    ).otherwise(F.col("members"))
    return df.select(
        "*", F.posexplode_outer(deduped_members).alias("column_no", "member")
    ).select(
        "file_id",
        "problem",
        "row_label",
        "column_no",
        F.col("member.key").alias("column_name"),
        infer_marked_kind(F.col("member.value")).alias("kind"),
        extract_marked_content(F.col("member.value")).alias("text"),
    )


def to_inferred_table(df: DataFrame) -> DataFrame:
    """Expand `members` to one column per key, inferring each type from all its values. Mixed types become variants."""
    df = df.filter(F.isnotnull("members"))
    column_types = (
        df.select(F.posexplode("members"))
        .groupBy("col.key")
        .agg(
            F.schema_of_variant_agg(_to_variant(F.col("col.value"))).alias("type"),
            F.max("pos").alias("pos"),
        )
        .orderBy("pos", "key")
        .collect()
    )
    return df.select(
        [
            _to_variant(_member_value(key)).try_cast(_to_spark_type(dtype)).alias(key)
            for key, dtype, _ in column_types
        ]
    )


def _member_index(key: Column | str) -> Column:
    return F.size("members") - F.array_position(F.reverse("members.key"), key).cast(
        "int"
    )


def _member_value(key: str) -> Column:
    return F.get("members", _member_index(key))["value"]


def _to_variant(value: Column) -> Column:
    """Convert a marked value to a variant. Variants cannot hold duplicate keys, so such objects stay JSON strings."""
    content = extract_marked_content(value)
    return F.coalesce(
        F.when(infer_marked_kind(value) != "str", F.try_parse_json(content)),
        content.cast("variant"),
    )


def _to_spark_type(variant_type: str) -> str:
    """Convert a variant schema string to a Spark type. Names followed by a colon are field names and are left unchanged."""
    type_mapping = {"OBJECT": "STRUCT", "DECIMAL": "DOUBLE", "VOID": "STRING"}
    type_pattern = r"`[^`]*`|\b(OBJECT|DECIMAL|VOID)\b(?!:)(\([0-9,]+\))?"
    return re.sub(
        type_pattern, lambda match: type_mapping.get(match[1], match[0]), variant_type
    )
