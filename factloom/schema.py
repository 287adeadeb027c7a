"""Column names and types for the three tables of a model.

The entity table (what is described) and the attribute table (which properties are recorded) are the dimensions.
Each record holds one value for a datetime, entity and attribute. Spark tables are unordered, so each table
has a position column, and "first" always means the lowest position.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Supported value kinds and their Spark storage types. Lists are stored as JSON strings.
KIND_TYPES = {
    "float": DoubleType(),
    "int": LongType(),
    "str": StringType(),
    "bool": BooleanType(),
    "bytes": BinaryType(),
    "list": StringType(),
}
KINDS = tuple(KIND_TYPES)

# Tagged union for a value of any kind: `kind` identifies the single `v_<kind>` field that is populated.
VALUE_TYPE = StructType(
    [StructField("kind", StringType())]
    + [StructField(f"v_{kind}", data_type) for kind, data_type in KIND_TYPES.items()]
)

SERIES_KEY = ("entity_uuid", "attribute_uuid")
RECORD_KEY = ("datetime", *SERIES_KEY)
KEYS_AND_NAMES = (
    "datetime",
    "entity_uuid",
    "entity_name",
    "attribute_uuid",
    "attribute_name",
)


@dataclass(frozen=True)
class Dimension:
    """Column names of a dimension table, so that the same rule can apply to both entities and attributes."""

    table: str
    lowercase_names: bool

    @property
    def pos(self) -> str:
        return f"{self.table}_pos"

    @property
    def uuid(self) -> str:
        return f"{self.table}_uuid"

    @property
    def name(self) -> str:
        return f"{self.table}_name"

    @property
    def description(self) -> str:
        return f"{self.table}_description"

    @property
    def columns(self) -> tuple[str, str, str, str]:
        return self.pos, self.uuid, self.name, self.description


ENTITY = Dimension("entity", lowercase_names=False)
ATTRIBUTE = Dimension("attribute", lowercase_names=True)
DIMENSIONS = (ENTITY, ATTRIBUTE)

# Columns that every transformation must output, in the required order.
REQUIRED_COLUMNS = {
    "entity": ("entity_uuid", "entity_name", "entity_description"),
    "attribute": ("attribute_uuid", "attribute_name", "attribute_description"),
    "record": ("datetime", "entity_uuid", "attribute_uuid", "record_value"),
}


class Tables(NamedTuple):
    """The entity, attribute and record DataFrames, before or after validation."""

    entity: DataFrame
    attribute: DataFrame
    record: DataFrame
