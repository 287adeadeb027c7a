"""Land files of any schema as typed cells, so that they can be queried before a mapping is defined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.datetimes import EPOCH_UNITS, format_epoch
from factloom.functions.text import common_kind
from factloom.functions.values import build_record_value
from factloom.operators.frames import hint_hash_join, union_all
from factloom.operators.groups import join_aggregate
from factloom.schema import KINDS
from factloom.sources.deliveries import read_cells
from factloom.storage import TableFolder, scratch_scope

# Column names that JSON writers use for epoch timestamps, and the minimum value treated as one (over a year in seconds).
EPOCH_COLUMN_PATTERN = r"(?s)\A(date|datetime|modified|timestamp.*|.*_at|.*_time)\z"
MIN_EPOCH_VALUE = 31_536_001


def land_files(files: DataFrame, output_path: str) -> TableFolder:
    """Write a delivery's `cells` and `problems` tables to `output_path`, overwriting any previous landing.

    `cells` has one row per non-null cell of a named column, with its file, `row_label`, `column_name` and `record_value`.
    Every file is represented: a file with no cells gets a single row with its `outcome`, empty labels and a null value.
    """
    with scratch_scope():
        cells_df, problems_df = read_cells(files)
        kind = F.when(F.col("kind").isin(*KINDS), F.col("kind"))
        validated_cols = {
            "kind": F.coalesce(kind, F.lit("invalid")),
            "text": F.when(kind.isNotNull(), F.col("text")),
        }
        named_cells_df = cells_df.filter("column_name != ''")

        failures_df = problems_df.filter(F.isnull("rejected_line")).select(
            "file_id", F.col("problem").alias("outcome")
        )
        outcomes_df = files.select("file_id", "file_path").join(
            failures_df, "file_id", "left"
        )
        typed_df = apply_column_types(named_cells_df, files=outcomes_df).withColumns(
            validated_cols
        )
        typed_df = typed_df.withColumn(
            "record_value", build_record_value(F.col("kind"), F.col("text"))
        )
        no_cells_df = outcomes_df.join(
            named_cells_df.select("file_id").distinct(), "file_id", "left_anti"
        )
        landed_df = union_all(
            [
                typed_df.select(
                    *outcomes_df.columns, "row_label", "column_name", "record_value"
                ),
                no_cells_df,
            ]
        )
        landed_df = landed_df.fillna(
            {"outcome": "loaded", "row_label": "", "column_name": ""}
        )
        return TableFolder(files.sparkSession, output_path).replace(
            {"cells": landed_df, "problems": problems_df}
        )


def apply_column_types(
    cells_df: DataFrame, unify_csv: bool = True, files: DataFrame | None = None
) -> DataFrame:
    """Apply column-level type inference to the cells from `read_cells`.

    JSON epoch columns become timestamp strings. With `unify_csv`, each CSV cell takes the common kind of its column.
    The columns of `files` are added by `file_id` in the same join, so the cells are shuffled once and never sorted.
    """
    kind, text = F.col("kind"), F.col("text")
    column_types_df = cells_df.groupBy("file_id", "column_name").agg(
        common_kind(kind).alias("column_kind"),
        infer_epoch_units_per_second().alias("per_second"),
    )
    file_cols = []
    if files is not None:
        column_types_df = column_types_df.join(files, "file_id")
        file_cols = files.drop("file_id").columns
    is_epoch = (F.col("file_format") == "json") & F.isnotnull("per_second")
    should_unify = (F.col("file_format") == "csv") & unify_csv
    updated_cols = {
        "kind": F.when(is_epoch, "str")
        .when(should_unify, F.col("column_kind"))
        .otherwise(kind),
        "text": F.when(
            is_epoch, format_epoch(text.try_cast("bigint"), F.col("per_second"))
        ).otherwise(text),
    }
    joined_df = join_aggregate(
        cells_df, hint_hash_join(column_types_df), ["file_id", "column_name"], "inner"
    )
    return joined_df.withColumns(updated_cols).select(*cells_df.columns, *file_cols)


def infer_epoch_units_per_second() -> Column:
    """Aggregate the cells of one `column_name` to their epoch units per second, or null if they are not epoch timestamps.

    Picks the coarsest unit that keeps every timestamp within 2^63 nanoseconds.
    """
    int_value = F.when(F.col("kind") == "int", F.col("text").try_cast("bigint"))
    is_epoch = F.lower("column_name").rlike(EPOCH_COLUMN_PATTERN) & (
        F.min(F.zeroifnull(int_value)) >= MIN_EPOCH_VALUE
    )
    candidates = (
        F.when(F.max(int_value) <= (2**63 - 1) * rate // 10**9, rate)
        for rate in EPOCH_UNITS.values()
    )
    return F.when(is_epoch, F.coalesce(*candidates))
