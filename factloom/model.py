"""The entity-attribute-value model: its three tables, query API and persistence."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom import layout
from factloom.functions.ids import canonical_id
from factloom.lookup import find_ids
from factloom.operators.frames import hint_hash_join
from factloom.schema import ATTRIBUTE, ENTITY, Dimension, Tables
from factloom.storage import TableFolder, TableWrite

RESULT_COLUMNS = ("datetime", "entity_name", "attribute_name", "record_value")

# Columns returned by `query(all=...)` for each table.
_LISTING_COLUMNS = {
    "entity": ("entity_name", "entity_description"),
    "attribute": ("attribute_name", "attribute_description"),
    "record": ("record_value",),
}


@dataclass(frozen=True)
class Model:
    """Entity, attribute and record tables. Constructing or opening a model does not validate it.

    A model produced by validation also holds the rejected rows in `quarantine` and their count per check in
    `warnings`. Results are lazy, unordered DataFrames.
    """

    entity: DataFrame
    attribute: DataFrame
    record: DataFrame
    quarantine: DataFrame | None = None
    warnings: Mapping[str, int] = field(default_factory=dict)

    def query(
        self,
        *,
        all: str | None = None,
        entity: Any = None,
        attribute: Any = None,
        after_date: str | None = None,
        before_date: str | None = None,
    ) -> DataFrame:
        """Return the records that match all given filters, with their entity and attribute names.

        Args:
            all: `"entity"`, `"attribute"` or `"record"` lists that table instead, and the filters are ignored.
            entity: A name, a `UUID`, or a list of them. A string is always a name; an empty list matches nothing.
            attribute: Same as `entity`, for attributes.
            after_date: Exclusive lower bound, compared as a string, so `"2024"` keeps `2024-01` but not `2024`.
            before_date: Exclusive upper bound, compared as a string.

        Names are resolved eagerly. An unknown name raises `UnknownNameError` immediately, and the ids are pushed
        down to the record scan as literals. The few dimension rows with those ids are broadcast.
        """
        if all is not None:
            if all not in _LISTING_COLUMNS:
                raise ValueError(
                    f"all must be one of {list(_LISTING_COLUMNS)}, not {all!r}"
                )
            return getattr(self, all).select(*_LISTING_COLUMNS[all])

        records_df, id_filters = self.record, {}
        if after_date is not None:
            records_df = records_df.filter(
                F.col("datetime") > _to_string_bound(after_date)
            )
        if before_date is not None:
            records_df = records_df.filter(
                F.col("datetime") < _to_string_bound(before_date)
            )
        for dimension, selector in ((ENTITY, entity), (ATTRIBUTE, attribute)):
            if selector is not None:
                is_selected = F.col(dimension.uuid).isin(
                    self._selected_ids(dimension, selector)
                )
                records_df = records_df.filter(is_selected)
                id_filters[dimension] = is_selected
        return self.with_names(records_df, id_filters).select(*RESULT_COLUMNS)

    def get_entity_id(self, name: Any) -> str:
        """Return the id of the first entity with this name."""
        return find_ids(self.entity, ENTITY, [name])[0]

    def get_attribute_id(self, name: Any) -> str:
        """Return the id of the first attribute with this name."""
        return find_ids(self.attribute, ATTRIBUTE, [name])[0]

    def attribute_ids(self, names: Sequence[str]) -> dict[str, str]:
        """Map each of the given attribute names to its id."""
        return dict(zip(names, find_ids(self.attribute, ATTRIBUTE, names)))

    def describe_entity(self, entity_id: str | UUID) -> DataFrame:
        """Return `attribute_name` and `record_value` for an entity's records. The id need not be canonical."""
        return self._describe(ENTITY, entity_id, by=ATTRIBUTE)

    def describe_attribute(self, attribute_id: str | UUID) -> DataFrame:
        """Return `entity_name` and `record_value` for an attribute's records. The id need not be canonical."""
        return self._describe(ATTRIBUTE, attribute_id, by=ENTITY)

    def records_of(self, attribute: Any) -> DataFrame:
        """Return the stored records for an attribute or list of attributes, without joining names."""
        return self.record.filter(
            F.col(ATTRIBUTE.uuid).isin(self._selected_ids(ATTRIBUTE, attribute))
        )

    def entities_with(self, attribute: Any) -> DataFrame:
        """Return the entity rows that have a record for the attribute, or for any attribute in a list."""
        entity_ids_df = self.records_of(attribute).select(ENTITY.uuid).distinct()
        return self.entity.join(entity_ids_df, ENTITY.uuid, "left_semi").select(
            self.entity.columns
        )

    def with_names(
        self,
        records_df: DataFrame,
        id_filters: Mapping[Dimension, Column] | None = None,
    ) -> DataFrame:
        """Inner-join `entity_name` and `attribute_name`. Duplicate dimension ids fan out rows; missing ids drop them.

        `id_filters` maps a dimension to a predicate that matches only a few ids, whose names are then broadcast.
        Records are never sorted by entity, so a hot entity needs no extra memory.
        """
        name_lookups = {
            ENTITY: hint_hash_join(self._names(ENTITY)),
            ATTRIBUTE: self._names(ATTRIBUTE),
        }
        for dimension, is_selected in (id_filters or {}).items():
            name_lookups[dimension] = F.broadcast(
                self._names(dimension).filter(is_selected)
            )
        return records_df.join(name_lookups[ENTITY], ENTITY.uuid).join(
            name_lookups[ATTRIBUTE], ATTRIBUTE.uuid
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the entity or attribute table."""
        return getattr(self, dimension.table)

    def save(self, folder: str, period: str | None = None) -> "Model":
        """Write the tables as Parquet, atomically replacing any existing model, and return the saved model.

        Records are partitioned by `period` (`year`, `month` or `day`; chosen from the record count by default) and
        clustered by entity; see `layout`.
        """
        position = "record_pos" if "record_pos" in self.record.columns else F.lit(0)
        stats_df = self.record.agg(
            F.count("*"), layout.estimate_sort_bytes(self.record), F.max(position)
        )
        n_records, n_bytes, last_pos = stats_df.first()
        period = period or layout.choose_partition_period(n_records)
        tables = Tables(
            self.entity,
            self.attribute,
            layout.cluster_for_write(self.record, period, n_bytes),
        )._asdict()
        tables |= {"quarantine": self.quarantine, "changes": None}
        writes = {
            name: None if df is None else TableWrite(df, None)
            for name, df in tables.items()
        }
        table_folder = TableFolder(self.record.sparkSession, folder)
        table_folder.commit(writes, period=period, last_record_pos=last_pos or 0)
        return replace(self._read(table_folder), warnings=self.warnings)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Model":
        """Load the model most recently saved in `folder`."""
        return cls._read(TableFolder(spark, folder))

    @classmethod
    def _read(cls, table_folder: TableFolder) -> "Model":
        return cls(
            *map(table_folder.read, Tables._fields),
            table_folder.read("quarantine") if table_folder.has("quarantine") else None,
        )

    def _names(self, dimension: Dimension) -> DataFrame:
        return self.dimension(dimension).select(dimension.uuid, dimension.name)

    def _selected_ids(self, dimension: Dimension, selector: Any) -> list[str]:
        terms = (
            list(selector)
            if isinstance(selector, (list, tuple, set, frozenset))
            else [selector]
        )
        explicit_ids = [str(term) for term in terms if isinstance(term, UUID)]
        names = [term for term in terms if not isinstance(term, UUID)]
        return sorted(
            {*explicit_ids, *find_ids(self.dimension(dimension), dimension, names)}
        )

    def _describe(
        self, dimension: Dimension, raw_id: str | UUID, by: Dimension
    ) -> DataFrame:
        raw_id_df = self.record.sparkSession.sql("VALUES (?)", [str(raw_id)])
        normalised_id = raw_id_df.select(canonical_id(raw_id_df[0])).first()[0]
        if normalised_id is None:
            raise ValueError(f"{raw_id!r} is not a well-formed {dimension.table} id")
        records_df = self.record.filter(F.col(dimension.uuid) == normalised_id)
        return records_df.join(self._names(by), by.uuid).select(by.name, "record_value")


def _to_string_bound(bound: Any) -> str:
    """Require a string date bound. Any other type would make Spark cast the column, which fails on invalid dates."""
    if not isinstance(bound, str):
        raise TypeError(
            f"A date bound must be text such as '2024-03', not {type(bound).__name__}"
        )
    return bound
