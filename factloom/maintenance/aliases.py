"""Entity resolution for entities whose name or id changed at the source.

Plain deduplication keeps one id of such an entity and orphans the records of the others. Instead, rows that share
an id or a name are linked, and each connected component becomes one entity, represented by its first row.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.operators.frames import spread, union_all
from factloom.operators.graphs import connected_components
from factloom.operators.groups import join_aggregate
from factloom.quality.checks import flag_violations, passing
from factloom.quality.dimensions import normalise
from factloom.quality.records import flag_staged_orphans, check_and_normalise_rows
from factloom.schema import ENTITY, RECORD_KEY
from factloom.storage import stage


class AliasGroups(NamedTuple):
    """Groups of linked ids and names, each keyed by `survivor_pos`, the position of its first row.

    `members` holds the distinct (id, name) pairs, and `survivors` holds each group's first row as an entity table.
    """

    members: DataFrame
    survivors: DataFrame

    def moves(self) -> DataFrame:
        """Map each id to its group's survivor, along with the number of ids and names in the group."""
        survivors = self.survivors.drop(ENTITY.description).toDF(
            "survivor_pos", "survivor_uuid", "survivor_name"
        )
        group_sizes = self.members.groupBy("survivor_pos").agg(
            F.count_if("is_first_of_id").alias("n_ids"),
            F.count_if("is_first_of_name").alias("n_names"),
        )
        ids = self.members.filter("is_first_of_id").select(ENTITY.uuid, "survivor_pos")
        return join_aggregate(
            ids, survivors.join(group_sizes, "survivor_pos", "left"), ["survivor_pos"]
        ).drop("survivor_pos")


def find_aliases(raw_entities: DataFrame) -> AliasGroups:
    """Build alias groups from the entity rows that have a name and a well-formed id.

    Each id is represented by the position of its first row. An (id, name) pair links only to the first row with its id
    and the first row with its name, so a name shared by many ids produces a star graph rather than all pairwise edges.
    """
    entities = (
        normalise(raw_entities, ENTITY)
        .dropna(subset=[ENTITY.uuid, ENTITY.name])
        .select(*ENTITY.columns)
    )
    pairs = stage(
        entities.groupBy(ENTITY.uuid, ENTITY.name).agg(F.min(ENTITY.pos).alias("pos"))
    )
    linked = pairs
    for key_col, pos_col in ((ENTITY.uuid, "id_pos"), (ENTITY.name, "name_pos")):
        linked = join_aggregate(
            linked, pairs.groupBy(key_col).agg(F.min("pos").alias(pos_col)), [key_col]
        )
    linked = stage(linked)

    edges = union_all(
        linked.select("pos", pos_col).toDF("a", "b")
        for pos_col in ("id_pos", "name_pos")
    )
    members = stage(
        linked.join(
            connected_components(edges).withColumnRenamed("node", "pos"), "pos", "left"
        ).selectExpr(
            ENTITY.uuid,
            ENTITY.name,
            "coalesce(component, pos) AS survivor_pos",
            "component IS NULL AS is_survivor",
            "pos = id_pos AS is_first_of_id",
            "pos = name_pos AS is_first_of_name",
        )
    )
    survivor_positions = members.filter("is_survivor").select(
        F.col("survivor_pos").alias(ENTITY.pos)
    )
    return AliasGroups(
        members, entities.join(survivor_positions, ENTITY.pos, "left_semi")
    )


def remap_entity_ids(records: DataFrame, aliases: AliasGroups) -> DataFrame:
    """Remap records to their entity's surviving id, keeping the previous id as `original_uuid`.

    Every row is returned with its validation result. When records collide on a key, the first passes and the others
    are flagged as `displaced`; `n_rows` counts all of them.
    """
    validated = flag_staged_orphans(
        stage(check_and_normalise_rows(spread(records))), {ENTITY: aliases.members}
    )
    id_mapping = stage(
        aliases.moves()
        .filter("entity_uuid != survivor_uuid")
        .select(ENTITY.uuid, "survivor_uuid")
    )
    id_columns = {
        "original_uuid": F.col(ENTITY.uuid),
        ENTITY.uuid: F.coalesce("survivor_uuid", ENTITY.uuid),
    }
    remapped = (
        validated.join(id_mapping, ENTITY.uuid, "left")
        .withColumns(id_columns)
        .drop("survivor_uuid")
    )

    by_key = passing(remapped).groupBy(*RECORD_KEY)
    key_stats = by_key.agg(
        F.min("record_pos").alias("kept_pos"), F.count("*").alias("n_rows")
    )
    with_key_stats = join_aggregate(
        remapped, stage(key_stats.filter("n_rows > 1")), RECORD_KEY
    ).fillna(1, "n_rows")
    return flag_violations(
        with_key_stats, {"displaced": F.col("record_pos") != F.col("kept_pos")}
    )
