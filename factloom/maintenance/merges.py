"""Merge incoming entities and attributes into a saved model.

The merged tables are published in a single commit, so a merge is atomic. It is also idempotent and therefore
safe to rerun.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators.frames import union_all
from factloom.operators.groups import with_membership_flag
from factloom.quality.checks import get_failed_rows, flag_violations, passing
from factloom.quality.dimensions import flag_nulls, flag_duplicates, normalise
from factloom.quality.validation import to_quarantine_rows
from factloom.schema import ATTRIBUTE, ENTITY, Dimension
from factloom.session import run_concurrently
from factloom.storage import TableFolder, TableWrite, scratch_scope, stage


def merge_dimensions(
    spark: SparkSession, folder: str, entity: DataFrame, attribute: DataFrame
) -> TableFolder:
    """Insert new entities and attributes after the stored rows, which are never modified.

    Inserted rows keep their position in the incoming batch as `delivered_pos`. All other incoming rows are written
    to the `not_inserted` table with the rejection reason.
    """
    table_folder = TableFolder(spark, folder)

    def merge_dimension(
        dimension: Dimension, incoming_df: DataFrame
    ) -> tuple[TableWrite, DataFrame]:
        stored_df = table_folder.read(dimension.table)
        checked_df = stage(validate_incoming_rows(incoming_df, stored_df, dimension))
        inserts_df = (
            passing(checked_df)
            .select(*dimension.columns)
            .withColumn("delivered_pos", F.col(dimension.pos))
        )
        inserts_df = inserts_df.withColumn(
            dimension.pos, offset_positions(stored_df, inserts_df, dimension.pos)
        )
        return TableWrite(inserts_df), to_quarantine_rows(
            get_failed_rows(checked_df), dimension.table
        )

    with scratch_scope():
        merge_tasks = [
            lambda: merge_dimension(ENTITY, entity),
            lambda: merge_dimension(ATTRIBUTE, attribute),
        ]
        inserts, rejected_dfs = zip(*run_concurrently(spark, merge_tasks))
        writes = {
            "entity": inserts[0],
            "attribute": inserts[1],
            "not_inserted": TableWrite(union_all(rejected_dfs), None),
        }
        return table_folder.commit(writes)


def validate_incoming_rows(
    incoming_df: DataFrame, stored_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Flag incoming rows that are invalid, already stored, or duplicated.

    Rows are normalised before comparison so that an insert can never collide with a stored id or name.
    """
    df = normalise(flag_nulls(incoming_df, dimension), dimension)
    df = with_membership_flag(df, stored_df, [dimension.uuid], "_id_is_stored")
    df = stage(with_membership_flag(df, stored_df, [dimension.name], "_name_is_stored"))
    id_checks = {
        "malformed": F.isnull(dimension.uuid),
        "stored": F.col("_id_is_stored"),
    }
    df = flag_duplicates(
        flag_violations(
            df,
            {
                f"{dimension.uuid}_{name}": condition
                for name, condition in id_checks.items()
            },
        ),
        dimension,
    )
    return flag_violations(
        df, {f"{dimension.name}_stored": F.col("_name_is_stored")}
    ).drop("_id_is_stored", "_name_is_stored")


def offset_positions(
    stored_df: DataFrame, incoming_df: DataFrame, pos_col: str
) -> Column:
    """Return a column that offsets the incoming positions to start after the highest stored position."""
    positions_df = union_all(
        [
            stored_df.select(F.col(pos_col).alias("stored")),
            incoming_df.select(F.col(pos_col).alias("delivered")),
        ]
    )
    max_stored_pos, min_incoming_pos = positions_df.agg(
        F.max("stored"), F.min("delivered")
    ).first()
    return F.col(pos_col) - (min_incoming_pos or 0) + (max_stored_pos or 0) + 1
