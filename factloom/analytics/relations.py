"""Relationships between entities: parent-child hierarchies and fuzzy name matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.analytics.current import pivot_latest_by_entity
from factloom.lookup import resolve_terms
from factloom.model import Model
from factloom.operators.frames import spread
from factloom.operators.graphs import find_roots
from factloom.operators.similarity import similar_pairs
from factloom.schema import ENTITY


def find_hierarchy_roots(model: Model, attribute: str) -> DataFrame:
    """Return each entity id's root and `depth`, using its latest value of `attribute` as the parent reference.

    An entity with a missing or unknown parent is its own root. One that never reaches a root is flagged `cyclic`.
    """
    parent_refs = pivot_latest_by_entity(
        model, {attribute: F.col("record_value.v_str")}
    ).toDF("node", "term", "datetime")
    edges = (
        resolve_terms(parent_refs, model.entity, ENTITY)
        .select("node", F.col("uuid").alias("parent"))
        .dropna()
    )
    ids = model.entity.select("entity_uuid").distinct()
    return ids.join(
        find_roots(edges), F.col("entity_uuid") == F.col("node"), "left"
    ).selectExpr(
        "entity_uuid",
        "if(node IS NULL, entity_uuid, root) AS root_uuid",
        "int(if(node IS NULL, 0, depth)) AS depth",
        "node IS NOT NULL AND root IS NULL AS cyclic",
    )


def find_similar_names(entity: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find entity pairs whose name trigram similarity is at least `threshold`, ignoring case and extra spaces."""
    normalized = F.trim(F.regexp_replace(F.lower("entity_name"), " +", " "))
    encoded = spread(entity, bytes_per_task=32 << 10).withColumn(
        "points", F.transform(F.split(normalized, ""), F.ascii)
    )

    def encode_trigram(code_point: Column, index: Column) -> Column:
        """Pack three 21-bit code points losslessly into one bigint, or return null past the end of the name."""
        second = F.get("points", index + 1)
        third = F.get("points", index + 2)
        return (
            F.shiftleft(F.shiftleft(code_point.cast("bigint"), 21) + second, 21) + third
        )

    trigrams = F.array_compact(F.transform("points", encode_trigram))
    items = encoded.select(
        F.struct("entity_pos", "entity_name").alias("item"), trigrams.alias("tokens")
    )
    return similar_pairs(items, threshold).selectExpr(
        "item_a.entity_pos AS pos_a",
        "item_b.entity_pos AS pos_b",
        "item_a.entity_name AS name_a",
        "item_b.entity_name AS name_b",
        "similarity",
    )
