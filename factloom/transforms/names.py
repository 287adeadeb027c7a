"""A registry of the names used across sources, with the id that each name has in every model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.operators.frames import union_all
from factloom.schema import Dimension


def build_name_registry(
    dimension_dfs: Sequence[DataFrame], dimension: Dimension
) -> DataFrame:
    """Merge the `build_dimension_table` output of each source into one row per name.

    `n_sources` counts the sources that contain the name, and the description comes from the first of them.
    """
    unioned_df = union_all(
        df.select(
            F.col(dimension.name).cast("string").alias("name"),
            F.col(dimension.uuid).alias("uuid"),
            F.coalesce(dimension.description, F.lit("")).alias("description"),
            F.lit(source_index).alias("source_no"),
        )
        for source_index, df in enumerate(dimension_dfs)
    )
    return unioned_df.groupBy(
        F.lit(dimension.table).alias("table_name"), "name", "uuid"
    ).agg(
        F.min_by("description", "source_no").alias("description"),
        F.count("*").cast("int").alias("n_sources"),
    )
