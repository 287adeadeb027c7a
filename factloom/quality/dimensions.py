"""Data quality checks for the entity and attribute dimension tables.

`scope` lists grouping columns, such as `source_id`. Each group is validated independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.ids import canonical_id
from factloom.operators.frames import with_columns_evaluated_once
from factloom.operators.groups import join_aggregate
from factloom.quality.checks import flag_violations, passing
from factloom.schema import Dimension


def check_dimension(
    df: DataFrame, dimension: Dimension, scope: Sequence[str] = ()
) -> DataFrame:
    """Flag nulls, then duplicates, then malformed ids, and normalise the rows.

    Duplicates are detected on the raw values, so `Revenue` and `revenue`, or two formats of an id, are both kept.
    """
    df = normalise(
        flag_duplicates(flag_nulls(df, dimension), dimension, scope), dimension
    )
    return flag_violations(
        df, {f"{dimension.uuid}_malformed": F.isnull(dimension.uuid)}
    )


def flag_nulls(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Flag rows with a null id, then rows with a null name."""
    return flag_violations(
        df,
        {
            f"{column}_null": F.isnull(column)
            for column in (dimension.uuid, dimension.name)
        },
    )


def flag_duplicates(
    checked_df: DataFrame, dimension: Dimension, scope: Sequence[str] = ()
) -> DataFrame:
    """Flag all but the first passing row per id and, among the remaining rows, all but the first per name.

    `kept_pos` is the position of the earlier row that a flagged row duplicates. First rows are found with an
    aggregation rather than a window, to avoid skew when the same row appears in every source.
    """
    pos, uuid, name, _ = dimension.columns
    by_id = (
        passing(checked_df)
        .groupBy(*scope, uuid)
        .agg(F.min(pos).alias("_id_pos"), F.min_by(name, pos).alias(name))
    )
    by_name = by_id.groupBy(*scope, name).agg(F.min("_id_pos").alias("_name_pos"))
    df = join_aggregate(
        join_aggregate(checked_df, by_id.drop(name), [*scope, uuid]),
        by_name,
        [*scope, name],
    )

    min_positions = {
        f"{uuid}_repeated": F.col("_id_pos"),
        f"{name}_repeated": F.col("_name_pos"),
    }
    df = flag_violations(
        df, {check: F.col(pos) != min_pos for check, min_pos in min_positions.items()}
    )
    kept_pos = F.coalesce(
        *(
            F.when(F.col("verdict") == check, min_pos)
            for check, min_pos in min_positions.items()
        )
    )
    return df.withColumn("kept_pos", kept_pos).drop("_id_pos", "_name_pos")


def normalise(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Canonicalise ids (null if malformed), fill null descriptions and lower-case attribute names.

    The raw id and name are preserved in the `as_delivered` struct.
    """
    _, uuid, name, description = dimension.columns
    return (
        with_columns_evaluated_once(df, _canonical=canonical_id(F.col(uuid)))
        .withColumns(
            {
                "as_delivered": F.struct(uuid, name),
                uuid: F.col("_canonical"),
                name: F.lower(name) if dimension.lowercase_names else F.col(name),
                description: F.coalesce(description, F.lit("")),
            }
        )
        .drop("_canonical")
    )
