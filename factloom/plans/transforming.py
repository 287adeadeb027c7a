"""Jobs that transform sources into a validated model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.functions.datetimes import format_datetime
from factloom.functions.values import flatten_value
from factloom.model import Model
from factloom.operators.frames import union_all
from factloom.operators.groups import keep_first_per_group
from factloom.plans.source_kinds import FILINGS, load_all_sources
from factloom.plans.warehouse import (
    FILING_SCHEMA,
    output_path,
    publish,
    read_table,
    read_tables,
    source_files,
    load_stored_model,
)
from factloom.schema import ATTRIBUTE, ENTITY, KEYS_AND_NAMES, KINDS
from factloom.sources.deliveries import read_cells, read_source_files
from factloom.sources.landing import apply_column_types
from factloom.sources.source import Source
from factloom.storage import scratch_scope, stage
from factloom.streaming.readings import READINGS
from factloom.transforms.build import build_model, transform, union_sources
from factloom.transforms.mappings import build_dimension_table
from factloom.transforms.names import build_name_registry
from factloom.transforms.roles import choose_roles
from factloom.transforms.unmapped import (
    build_tables_from_roles,
    find_files_without_records,
)


def transform_sources(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Build and save one model from filings, readings and sites, and return its records."""
    return _list_records(
        _build_and_save_model(spark, load_all_sources(spark, warehouse), output)
    )


def transform_wide(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Build and save a model by unpivoting filing columns into attributes, and return its records."""
    return _list_records(
        _build_and_save_model(
            spark,
            [Source("filings", read_table(spark, warehouse, "source_wide"))],
            output,
        )
    )


def transform_long(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Build and save a model from readings with mixed-type JSON values, and return its records."""
    model = _build_and_save_model(
        spark, [Source("readings", read_table(spark, warehouse, "source_long"))], output
    )
    return _list_records(model, ("float", "int", "str", "bool", "list"))


def transform_custom(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Build and save a model from nested site rows using a custom transformation, and return its records."""
    return _list_records(
        _build_and_save_model(
            spark,
            [Source("sites", read_table(spark, warehouse, "source_sites"))],
            output,
        ),
        ("float",),
    )


def transform_files(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Build and save a model from CSV, Parquet, XLSX and JSON filings, and return its records with their file IDs."""
    output_dir = output_path(spark, output, "model")
    with scratch_scope():
        read_result = read_source_files(
            source_files(spark, warehouse, files), FILING_SCHEMA
        )
        publish(spark, output_dir, "file problems", problems=read_result.problems)
        model = _build_and_save_model(
            spark, [Source("filed_filings", read_result.rows)], output_dir
        )
    return _list_records(model, ("float", "int", "str", "bool"), origin="file_id")


def transform_unmapped_source(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Infer column roles for files with an unknown schema, save the roles and the model, and return its records."""
    return _transform_with_inferred_roles(
        source_files(spark, warehouse, files), None, output
    )


def transform_unmapped_files(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Build and save a model from files with differing schemas, using the stored model's names to help infer roles."""
    files_df = source_files(spark, warehouse, files, "unmapped_files")
    return _transform_with_inferred_roles(
        files_df, load_stored_model(spark, warehouse), output
    )


def transform_and_query(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build a model from orders and query three customers' order totals and statuses from 1996 to June 1999."""
    orders_df, customers_df = read_tables(spark, warehouse, "orders", "customer")
    customer_orders_df = orders_df.join(
        customers_df, F.col("o_custkey") == F.col("c_custkey")
    ).select(
        F.col("o_orderkey").alias("position"),
        F.col("c_name").alias("customer"),
        F.col("c_mktsegment").alias("segment"),
        format_datetime(F.col("o_orderdate"), "day").alias("day"),
        F.col("o_totalprice").alias("total_price"),
        F.col("o_orderstatus").alias("order_status"),
        F.col("o_orderkey").alias("order_key"),
        (F.col("o_orderpriority") == "1-URGENT").alias("is_urgent"),
    )
    first_daily_orders_df = stage(
        keep_first_per_group(
            customer_orders_df.dropna(subset=["customer", "day"]),
            ["customer", "day"],
            ["position"],
        )
    )
    result_df = transform([Source("orders", first_daily_orders_df)], strict=True).query(
        entity=["Customer#000000001", "Customer#000000002", "Customer#000000003"],
        attribute=["total_price", "order_status"],
        after_date="1996",
        before_date="1999-07",
    )
    return flatten_value(result_df, ("float", "str"))


def generate_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Generate a deterministic ID for every entity and attribute name in the three sources."""
    wide_df, long_df, sites_df = read_tables(
        spark, warehouse, "source_wide", "source_long", "source_sites"
    )
    filing_tables = FILINGS(wide_df)
    reading_tables = READINGS(long_df)
    site_entities_df = build_dimension_table(sites_df, ENTITY, F.col("site_no"))
    gauge_attributes_df = build_dimension_table(
        sites_df.select(F.inline("gauges")), ATTRIBUTE, F.lower("name")
    )
    entities_df = build_name_registry(
        [filing_tables.entity, reading_tables.entity, site_entities_df], ENTITY
    )
    return entities_df.union(
        build_name_registry(
            [filing_tables.attribute, reading_tables.attribute, gauge_attributes_df],
            ATTRIBUTE,
        )
    )


def _build_and_save_model(
    spark: SparkSession, sources: Sequence[Source], output: str | None
) -> Model:
    with scratch_scope():
        return transform(sources).save(output_path(spark, output, "model"))


def _transform_with_inferred_roles(
    files: DataFrame, known: Model | None, output: str | None
) -> DataFrame:
    output_dir = output_path(files.sparkSession, output, "model")
    with scratch_scope():
        cells_df, problems_df = read_cells(files)
        cells_df = stage(apply_column_types(cells_df, unify_csv=False))
        roles_df = choose_roles(cells_df, known)
        model = build_model(
            union_sources([build_tables_from_roles(cells_df, roles_df)])
        ).save(output_dir)
        problems_df = union_all(
            [problems_df, find_files_without_records(files, problems_df, model.record)]
        )
        publish(
            files.sparkSession,
            output_dir,
            "column roles",
            roles=roles_df,
            problems=problems_df,
        )
    return _list_records(model, origin="file_id")


def _list_records(
    model: Model, kinds: Sequence[str] = KINDS, origin: str | None = None
) -> DataFrame:
    provenance_cols = [F.col("origin").alias(origin)] if origin else []
    return flatten_value(
        model.with_names(model.record).select(
            *KEYS_AND_NAMES, *provenance_cols, "record_value"
        ),
        kinds,
    )
