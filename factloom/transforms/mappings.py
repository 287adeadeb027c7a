"""Built-in transformations for wide and long tables.

Ids are generated deterministically from names, so they match across sources without a lookup. Attribute names are
lowercased first; entity names keep their case, whitespace and type. Null and NaN values produce no record. All other
data quality issues are left to validation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.datetimes import parse_source_time
from factloom.functions.ids import uuid_for_name, generate_uuid
from factloom.functions.json_text import extract_json_content, infer_json_kind
from factloom.functions.values import to_record_value, build_record_value
from factloom.operators.frames import column_named, spread, with_columns_evaluated_once
from factloom.operators.groups import split_duplicate_candidates
from factloom.schema import ATTRIBUTE, ENTITY, RECORD_KEY, Dimension, Tables
from factloom.storage import stage

# A few source bytes expand into a full record, so even a small source benefits from several tasks.
_BYTES_PER_TASK = 64 << 10


@dataclass(frozen=True)
class WideMapping:
    """Unpivot a table with one row per entity and time: value columns become attributes, and cells become records.

    Attributes:
        entity: The entity name column.
        datetime: The time column.
        values: The value columns. Defaults to all columns that have no other role.
        description: The entity description column. The value from the entity's first row is used.
        position: An integer column that orders the rows. Records keep it as `origin`.
        precision: The unit to truncate times to, such as `"day"`. Times are not truncated by default.
        time_format: `"iso"` to also accept ISO 8601 times, or a Unix epoch unit such as `"epoch_ms"`.
    """

    entity: str
    datetime: str
    values: Sequence[str] | None = None
    description: str | None = None
    position: str | None = None
    precision: str | None = None
    time_format: str | None = None

    def __call__(self, source: DataFrame) -> Tables:
        attribute_names_df = source.sparkSession.tvf.explode(
            F.lit(self.value_columns(source))
        )
        return Tables(
            build_dimension_table(
                source,
                ENTITY,
                _name(source, self.entity),
                self.description,
                self.position,
            ),
            build_dimension_table(attribute_names_df, ATTRIBUTE, F.lower("col")),
            self.records(spread(source, _BYTES_PER_TASK)),
        )

    def value_columns(self, source: DataFrame) -> list[str]:
        role_cols = (self.entity, self.datetime, self.description, self.position)
        names = (
            [name for name in source.columns if name not in role_cols]
            if self.values is None
            else list(self.values)
        )
        if not names:
            raise ValueError("A wide source needs at least one value column")
        return names

    def records(self, source: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return one record per non-null cell, with names, ids and the passthrough columns listed in `carry`.

        The entity id is generated once per source row, and the attribute ids are literals.
        """
        cells = [
            F.struct(
                F.lit(uuid_for_name(ATTRIBUTE, name.lower())).alias("attribute_uuid"),
                F.lit(name.lower()).alias("attribute_name"),
                to_record_value(column_named(name), source.schema[name].dataType).alias(
                    "record_value"
                ),
            )
            for name in self.value_columns(source)
        ]
        entity_name = _name(source, self.entity)
        df = source.select(
            *carry,
            _origin_column(self.position),
            parse_source_time(
                column_named(self.datetime), self.time_format, self.precision
            ).alias("datetime"),
            entity_name.alias("entity_name"),
            F.array(*cells).alias("_cells"),
        )
        df = with_columns_evaluated_once(
            df, entity_uuid=generate_uuid(ENTITY, F.col("entity_name"))
        )
        return (
            df.select("*", F.inline_outer("_cells"))
            .drop("_cells")
            .filter(F.isnotnull("record_value"))
        )


@dataclass(frozen=True)
class LongMapping:
    """Transform a table with one row per entity, attribute and time.

    Attributes:
        entity: The entity name column.
        attribute: The attribute name column.
        datetime: The time column.
        value: The value column. A variant column may mix types.
        value_is_json: Whether `value` is a JSON string, whose type can differ from row to row.
        description: The entity description column. The value from the entity's first row is used.
        position: An integer column that orders the rows. Records keep it as `origin`.
        precision: The unit to truncate times to, such as `"second"`. Times are not truncated by default.
        redelivered: Whether the source may contain duplicate rows. If so, exact duplicates are dropped.
        time_format: `"iso"` to also accept ISO 8601 times, or a Unix epoch unit such as `"epoch_ms"`.
    """

    entity: str
    attribute: str
    datetime: str
    value: str
    value_is_json: bool = False
    description: str | None = None
    position: str | None = None
    precision: str | None = None
    redelivered: bool = False
    time_format: str | None = None

    def __call__(self, source: DataFrame) -> Tables:
        records = with_columns_evaluated_once(
            self.facts(spread(self._without_copies(source), _BYTES_PER_TASK)),
            entity_uuid=generate_uuid(ENTITY, F.col("entity_name")),
            attribute_uuid=generate_uuid(ATTRIBUTE, F.col("attribute_name")),
        )
        first_rows = self._first_mentions(source)
        return Tables(
            build_dimension_table(
                first_rows,
                ENTITY,
                F.col("entity"),
                self.description and "description",
                "origin",
            ),
            build_dimension_table(
                first_rows, ATTRIBUTE, F.col("attribute"), position="origin"
            ),
            records.select("origin", *RECORD_KEY, "record_value"),
        )

    def facts(self, source: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the names, time and typed value of each row with a non-null value. Supports streaming DataFrames."""
        df = source.select(
            *carry,
            _origin_column(self.position),
            parse_source_time(
                column_named(self.datetime), self.time_format, self.precision
            ).alias("datetime"),
            _name(source, self.entity).alias("entity_name"),
            self._attribute_name().alias("attribute_name"),
            column_named(self.value).alias("_value"),
        )
        raw_value, kind = F.col("_value"), F.col("_kind")
        if self.value_is_json:
            df = with_columns_evaluated_once(
                df, _kind=infer_json_kind(raw_value)
            ).withColumn("_value", extract_json_content(raw_value, kind))
            value = build_record_value(kind, raw_value)
        else:
            value = to_record_value(raw_value, source.schema[self.value].dataType)
        return (
            with_columns_evaluated_once(df, record_value=value)
            .drop("_value", "_kind")
            .filter(F.isnotnull("record_value"))
        )

    def _first_mentions(self, source: DataFrame) -> DataFrame:
        """Return the first row of each `entity` and of each `attribute`, using a single scan of the source."""
        name_cols = _name(source, self.entity).alias(
            "entity"
        ), self._attribute_name().alias("attribute")
        df = source.select(
            *name_cols, _origin_column(self.position), _description(self.description)
        )
        grouped = df.groupingSets([["entity"], ["attribute"]], "entity", "attribute")
        return stage(
            grouped.agg(_first_row(self.description)).select(
                "entity", "attribute", "first.*"
            )
        )

    def _attribute_name(self) -> Column:
        return F.lower(column_named(self.attribute).cast("string"))

    def _without_copies(self, source: DataFrame) -> DataFrame:
        """Deduplicate a `redelivered` source. Only rows that may share position, names and time are shuffled."""
        if not self.redelivered:
            return source
        keys = list(
            filter(None, (self.position, self.entity, self.attribute, self.datetime))
        )
        df = source.select(
            [column_named(name) for name in dict.fromkeys([*keys, self.value])]
        )
        unique_df, candidates_df = split_duplicate_candidates(
            df, [column_named(name) for name in keys]
        )
        return candidates_df.distinct().union(unique_df)


def build_dimension_table(
    source: DataFrame,
    dimension: Dimension,
    name: Column,
    description: str | None = None,
    position: str | None = None,
) -> DataFrame:
    """Return one row per distinct non-null name, with a generated UUID and the description from its first row.

    The description breaks ties between rows with equal or missing positions, so the result does not depend on how
    the source is partitioned.
    """
    return (
        source.select(
            name.alias("name"), _origin_column(position), _description(description)
        )
        .filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(_first_row(description))
        .select(
            F.zeroifnull("first.origin"),
            generate_uuid(dimension, F.col("name")),
            "name",
            F.col("first.description") if description else _description(None),
        )
        .toDF(*dimension.columns)
    )


def _first_row(description: str | None) -> Column:
    first = (
        F.min(F.struct("origin", "description"))
        if description
        else F.struct(F.min("origin").alias("origin"))
    )
    return first.alias("first")


def _description(column: str | None) -> Column:
    return (
        (column_named(column) if column else F.lit(None))
        .cast("string")
        .alias("description")
    )


def _origin_column(position: str | None) -> Column:
    return (
        (column_named(position) if position else F.lit(None))
        .cast("bigint")
        .alias("origin")
    )


def _name(source: DataFrame, column: str) -> Column:
    """Return the entity name column in its source type, except that NaN becomes null and variant becomes string."""
    type_name = source.schema[column].dataType.typeName()
    if type_name in ("float", "double"):
        return F.nanvl(column_named(column), F.lit(None))
    return (
        column_named(column).cast("string")
        if type_name == "variant"
        else column_named(column)
    )
