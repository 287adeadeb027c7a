"""Transform files and tables of unknown layout without a user-supplied mapping. `roles` infers the layout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factloom.functions.datetimes import EPOCH_UNITS
from factloom.functions.values import to_record_value, build_record_value
from factloom.operators.frames import column_named
from factloom.schema import Tables
from factloom.sources.landing import infer_epoch_units_per_second, apply_column_types
from factloom.storage import scratch_scope, stage
from factloom.transforms.mappings import LongMapping, WideMapping
from factloom.transforms.roles import choose_roles


def build_tables_from_roles(cells: DataFrame, roles: DataFrame) -> Tables:
    """Build the entity, attribute and record tables from cells and column roles. A record's `origin` is its file id.

    Decimals are cast to float. In a wide file, so are integers in a column that also contains floats. Records from a
    file with no time or entity column have null keys, so validation quarantines them.
    """
    row_window = Window.partitionBy("file_id", "row_label")

    def get_text_for_role(role: str) -> Column:
        return (
            F.min(F.when(F.col("role") == role, F.col("text")))
            .over(row_window)
            .alias(role)
        )

    is_float = F.expr("kind = 'decimal' OR has_floats AND kind = 'int' AND NOT is_long")
    facts = stage(
        cells.join(
            roles.select("file_id", "column_name", "role", "has_floats", "is_long"),
            ["file_id", "column_name"],
        )
        .select("*", *map(get_text_for_role, ("entity", "attribute", "time")))
        .filter("role = 'value'")
        .withColumn("kind", F.when(is_float, "float").otherwise(F.col("kind")))
        .withColumn("attribute", F.expr("if(is_long, attribute, column_name)"))
        .select(
            "file_id",
            "entity",
            "attribute",
            "time",
            build_record_value(F.col("kind"), F.col("text")).alias("value"),
        )
    )
    return LongMapping(
        "entity", "attribute", "time", "value", position="file_id", time_format="iso"
    )(facts)


def find_files_without_records(
    files: DataFrame, problems: DataFrame, records: DataFrame
) -> DataFrame:
    """Return a `problems`-style row for each file that loaded successfully but produced no records."""
    excluded_ids = (
        problems.filter(F.isnull("rejected_line"))
        .select("file_id")
        .union(records.select("origin"))
        .distinct()
    )
    return files.select(
        "file_id", "file_path", F.lit("no_records").alias("problem")
    ).join(excluded_ids, "file_id", "anti")


def infer_mapping(source: DataFrame) -> WideMapping | LongMapping:
    """Infer a table's mapping from its column roles. Raises `ValueError` if no entity or time column is found."""
    cell_structs = [
        F.struct(
            F.lit(index).alias("column_no"),
            F.lit(field.name).alias("column_name"),
            to_record_value(column_named(field.name), field.dataType)["kind"].alias(
                "kind"
            ),
            column_named(field.name).cast("string").alias("text"),
        )
        for index, field in enumerate(source.schema)
    ]
    # Any table may have come from JSON, so label it as JSON to enable epoch timestamp detection.
    metadata_cols = {
        "file_id": F.lit(0),
        "file_format": F.lit("json"),
        "row_label": F.xxhash64("cells"),
    }
    df = source.select(F.array(*cell_structs).alias("cells")).withColumns(metadata_cols)
    cells = df.select(*metadata_cols, F.inline("cells")).dropna(subset="kind")
    with scratch_scope():
        roles = choose_roles(stage(apply_column_types(cells)))
        cols_by_role = dict(
            roles.groupBy("role").agg(F.collect_list("column_name")).collect()
        )
    for role in ("entity", "time"):
        if role not in cols_by_role:
            raise ValueError(
                f"No column of {source.columns} reads as the {role}; register a mapping for this source"
            )

    (entity_col,), (time_col,) = cols_by_role["entity"], cols_by_role["time"]
    units_per_second = (
        cells.filter(F.col("column_name") == time_col)
        .groupBy("column_name")
        .agg(infer_epoch_units_per_second())
        .first()[1]
    )
    time_format = next(
        (
            unit
            for unit, per_second in EPOCH_UNITS.items()
            if per_second == units_per_second
        ),
        "iso",
    )
    value_cols = [
        name for name in source.columns if name in cols_by_role.get("value", ())
    ]
    if "attribute" in cols_by_role:
        return LongMapping(
            entity_col,
            cols_by_role["attribute"][0],
            time_col,
            value_cols[0],
            time_format=time_format,
        )
    return WideMapping(entity_col, time_col, value_cols, time_format=time_format)
