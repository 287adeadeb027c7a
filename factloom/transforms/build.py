"""Main entry point: transform sources, union them, validate once, and return a single model."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.model import Model
from factloom.operators.frames import union_all
from factloom.quality.columns import conform_tables, ensure_integer_positions
from factloom.quality.records import COMPLETENESS_CHECKS, COMPLETENESS_AND_FORMAT_CHECKS
from factloom.quality.validation import inspect_tables
from factloom.schema import ATTRIBUTE, ENTITY, Dimension, Tables
from factloom.session import run_concurrently
from factloom.sources.source import Source
from factloom.storage import scratch_scope, stage_dense
from factloom.transforms.registry import get_transformation

# These checks fail on bad source data and reject only the affected rows. Any other failure is a transformation bug.
DATA_QUALITY_CHECKS = (
    "record_key_null",
    "record_key_repeated",
    "record_datetime_malformed",
    "record_value_type",
    "unused_entity",
)


def transform(sources: Iterable[Source], *, strict: bool = False) -> Model:
    """Transform sources into a single validated model.

    Each source uses the transformation registered under its key. If several sources contain the same id or name,
    the first source takes precedence. Duplicate records are detected across all sources, and all copies are rejected.

    Records that fail `DATA_QUALITY_CHECKS`, and entities left without records, go to the model's `quarantine`, where
    `source_id` is the source's index in the list. With `strict`, they raise like any other validation failure.

    Raises:
        ValueError: The list is empty, or contains an item that is not a `Source` or has an unknown key.
        KeyError: A transformation's output is missing a required column.
        ValidationError: The unioned tables failed a check.
    """
    sources = list(sources)
    if not sources:
        raise ValueError("transform needs at least one source")
    invalid_types = [
        type(source).__name__ for source in sources if not isinstance(source, Source)
    ]
    if invalid_types:
        raise ValueError(
            f"transform takes Source objects, not {', '.join(invalid_types)}"
        )
    transformations = [
        get_transformation(source.transformation_key) for source in sources
    ]
    with scratch_scope() as retain:
        tasks = [
            partial(func, source.data_frame)
            for func, source in zip(transformations, sources)
        ]
        model = build_model(
            union_sources(run_concurrently(sources[0].data_frame.sparkSession, tasks)),
            strict=strict,
        )
        retain(model.entity, model.attribute, model.record)
    return model


def build_model(tables: Tables, *, strict: bool = False) -> Model:
    """Validate transformed tables as `transform` does and return the model.

    An invalid record never causes a valid record with the same key to be rejected. Records are materialized once in
    scratch space, and duplicate detection reads them from there.
    """
    pre_dedup_checks = COMPLETENESS_CHECKS if strict else COMPLETENESS_AND_FORMAT_CHECKS
    validation_result = inspect_tables(
        tables, before_repeats=pre_dedup_checks, hold=stage_dense
    )
    return validation_result.model(tolerate=() if strict else DATA_QUALITY_CHECKS)


def union_sources(source_tables: Sequence[Tables]) -> Tables:
    """Union the tables of several sources in order, after checking columns and tagging value types per source."""
    entities, attributes, records = (
        [
            df.withColumn("source_id", F.lit(source_id).cast("bigint"))
            for source_id, df in enumerate(dfs)
        ]
        for dfs in zip(*map(conform_tables, source_tables))
    )
    record_df = union_all(records).drop("record_pos")
    return Tables(
        _union_dimension(entities, ENTITY),
        _union_dimension(attributes, ATTRIBUTE),
        record_df,
    )


def _union_dimension(dfs: Sequence[DataFrame], dimension: Dimension) -> DataFrame:
    """Union dimension tables with a sort key of source, then position. Cast names to string if their types differ."""
    if len({df.schema[dimension.name].dataType for df in dfs}) > 1:
        dfs = [
            df.withColumn(dimension.name, F.col(dimension.name).cast("string"))
            for df in dfs
        ]
    unioned_df = union_all(ensure_integer_positions(df, dimension) for df in dfs)
    return unioned_df.withColumn(
        dimension.pos, F.struct("source_id", dimension.pos, dimension.uuid)
    )
