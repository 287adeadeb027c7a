"""Jobs that clean, validate and audit the transformed tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from factloom.errors import ValidationError
from factloom.functions.values import flatten_value
from factloom.model import RESULT_COLUMNS
from factloom.operators.frames import spread, union_all
from factloom.plans.warehouse import (
    load_raw_tables,
    output_path,
    publish,
    read_table,
    read_tables,
    load_stored_model,
)
from factloom.quality import audits
from factloom.quality.checks import ERRORS, enforce_checks, get_failed_rows, passing
from factloom.quality.columns import (
    conform_dimension,
    conform_records,
    ensure_integer_positions,
)
from factloom.quality.dimensions import check_dimension
from factloom.quality.records import check_records
from factloom.quality.validation import inspect_tables, validate_sources
from factloom.schema import ATTRIBUTE, DIMENSIONS, ENTITY, RECORD_KEY, Dimension, Tables
from factloom.storage import stage

logger = logging.getLogger(__name__)


def validate_output(
    spark: SparkSession, warehouse: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run all checks in order, count the violations of each, and flag the error that blocks the load.

    If there are no errors, the cleaned tables are saved as a model. Otherwise, the error is raised if `strict` is set
    and logged if not.
    """
    validation_result = inspect_tables(_read_validation_input(spark, warehouse))
    try:
        validation_result.model().save(output_path(spark, output, "model"))
    except ValidationError as error:
        if strict:
            raise
        logger.warning("No model was saved. %s", error)
    return validation_result.report()


def validate_each_source(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Validate each source independently, write the tables of those that pass, and return the outcome per source."""
    outcomes_df, valid_tables = validate_sources(
        _read_validation_input(spark, warehouse)
    )
    publish(spark, output, "passing sources", **valid_tables._asdict())
    return outcomes_df


def publish_clean_model(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid rows, save the rest as a model, and return its records joined to both dimensions."""
    clean_model = inspect_tables(_read_validation_input(spark, warehouse)).model(
        tolerate=ERRORS
    )
    model = clean_model.save(output_path(spark, output, "model"))
    joined_df = model.record.join(model.entity, ENTITY.uuid).join(
        model.attribute, ATTRIBUTE.uuid
    )
    return flatten_value(
        joined_df.select("record_pos", ENTITY.pos, ATTRIBUTE.pos, *RESULT_COLUMNS)
    )


def clean_entities(
    spark: SparkSession, warehouse: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Deduplicate entities by ID and then by name, keeping the first; normalise IDs and fill missing descriptions."""
    return _clean_dimension(
        read_table(spark, warehouse, "raw_entities"), ENTITY, output, strict
    )


def clean_attributes(
    spark: SparkSession, warehouse: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Deduplicate attributes by ID and then by name, keeping the first.

    IDs are normalised, names are lowercased and missing descriptions are filled.
    """
    return _clean_dimension(
        read_table(spark, warehouse, "raw_attributes"), ATTRIBUTE, output, strict
    )


def clean_records(
    spark: SparkSession, warehouse: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Return records with a unique key, a well-formed datetime, valid normalised IDs and a supported value."""
    checked_df = check_records(
        conform_records(spread(read_table(spark, warehouse, "raw_records")))
    )
    return flatten_value(
        _clean(checked_df, output, strict).select(
            "record_pos", *RECORD_KEY, "record_value"
        )
    )


def duplicate_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """List every entity and attribute row dropped by deduplication, along with the row that took precedence."""
    raw_dfs = read_tables(spark, warehouse, "raw_entities", "raw_attributes")
    return union_all(map(audits.dropped_repeats, raw_dfs, DIMENSIONS))


def check_null_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """List every null in a required column."""
    return audits.find_null_keys(load_raw_tables(spark, warehouse))


def check_record_unique(spark: SparkSession, warehouse: str) -> DataFrame:
    """List duplicate record keys."""
    return audits.find_duplicate_record_keys(
        read_table(spark, warehouse, "raw_records")
    )


def check_datetime_format(spark: SparkSession, warehouse: str) -> DataFrame:
    """List records whose datetime matches none of the five accepted formats."""
    return audits.find_malformed_datetimes(read_table(spark, warehouse, "raw_records"))


def check_value_types(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count each source's values by type and flag unsupported types."""
    return audits.count_value_types(read_table(spark, warehouse, "raw_records"))


def normalize_uuids(spark: SparkSession, warehouse: str) -> DataFrame:
    """Map every raw UUID string to its canonical form, or to null if it is malformed."""
    return audits.count_id_variants(load_raw_tables(spark, warehouse))


def orphan_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """List cleaned records that reference a missing entity or attribute, and flag whether cleaning removed it."""
    return audits.orphans(load_raw_tables(spark, warehouse))


def unused_dimension_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """List cleaned entities (an error) and attributes (a warning) that no record references."""
    return audits.find_unused_dimension_rows(load_raw_tables(spark, warehouse))


def model_collisions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Audit the stored model for ID, name and key collisions caused by normalisation."""
    return audits.find_collisions(load_stored_model(spark, warehouse))


def _read_validation_input(spark: SparkSession, warehouse: str) -> Tables:
    entity_df, attribute_df, record_df = load_raw_tables(spark, warehouse)
    return Tables(entity_df, attribute_df, spread(record_df))


def _clean_dimension(
    raw_df: DataFrame, dimension: Dimension, output: str | None, strict: bool
) -> DataFrame:
    conformed_df = ensure_integer_positions(
        conform_dimension(raw_df, dimension), dimension
    )
    return _clean(check_dimension(conformed_df, dimension), output, strict).select(
        *dimension.columns
    )


def _clean(checked_df: DataFrame, output: str | None, strict: bool) -> DataFrame:
    """Write failed rows to the `rejected` table and return the valid rows.

    Failures are logged as warnings. If `strict` is set, the first error is raised instead.
    """
    checked_df = stage(checked_df)
    rejected_df = publish(
        checked_df.sparkSession,
        output,
        "rejected rows",
        rejected=get_failed_rows(checked_df),
    ).read("rejected")
    enforce_checks(rejected_df, tolerate=() if strict else ERRORS)
    return passing(checked_df)
