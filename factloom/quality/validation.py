"""End-to-end validation of the three raw tables, producing clean tables, quarantined rows and a report."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factloom.model import Model
from factloom.operators.frames import union_all
from factloom.quality.checks import CHECKS, ERRORS, enforce_checks, passing
from factloom.quality.columns import (
    PROVENANCE_COLUMNS,
    conform_tables,
    ensure_integer_positions,
)
from factloom.quality.dimensions import check_dimension
from factloom.quality.records import (
    COMPLETENESS_CHECKS,
    flag_staged_orphans,
    flag_unused,
    check_records,
)
from factloom.schema import DIMENSIONS, Dimension, Tables
from factloom.session import run_concurrently
from factloom.storage import scratch_scope, stage, stage_dense

_IS_RETAINED = "verdict IS NULL OR verdict = 'unused_attribute'"


@dataclass(frozen=True)
class ValidationResult:
    """All input rows with their verdicts. The rows are staged, so the published data matches what was validated."""

    judged: Tables

    def verdicts(self, *columns: str) -> DataFrame:
        """Return `table_name`, `verdict` and the given columns for every row of the three tables."""
        return union_all(
            df.select(F.lit(table).alias("table_name"), "verdict", *columns)
            for table, df in self.judged._asdict().items()
        )

    def report(self) -> DataFrame:
        """Return each check's `step` and violation count. `first_error` marks the check that fails a strict load."""
        counts = (
            self.verdicts()
            .groupBy(F.col("verdict").alias("check_name"))
            .agg(F.count("*").alias("n_rows"))
        )
        first_failed_step = F.min(F.when(F.col("n_rows") > 0, F.col("step"))).over(
            Window.partitionBy("is_error")
        )
        return (
            _build_check_catalogue(counts.sparkSession)
            .join(counts, "check_name", "left")
            .fillna(0, "n_rows")
            .withColumn(
                "first_error",
                F.col("is_error") & first_failed_step.eqNullSafe(F.col("step")),
            )
            .select("step", "check_name", "is_error", "n_rows", "first_error")
        )

    def clean(self) -> Tables:
        """Return the rows to load into a model: those that passed all checks, plus unused attributes."""
        return Tables(
            *(df.filter(_IS_RETAINED).select(passing(df).columns) for df in self.judged)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows of all three tables, in the schema produced by `to_quarantine_rows`."""
        tables = self.judged._asdict()
        return union_all(
            to_quarantine_rows(df.filter(f"NOT ({_IS_RETAINED})"), table)
            for table, df in tables.items()
        )

    def model(self, tolerate: Collection[str] = ()) -> Model:
        """Build a model from the clean tables. Raises `ValidationError` for the first error not in `tolerate`."""
        warnings = enforce_checks(self.verdicts(), tolerate)
        return Model(*self.clean(), quarantine=self.quarantine(), warnings=warnings)


def to_quarantine_rows(rejected: DataFrame, table: str) -> DataFrame:
    """Convert rejected rows to the common quarantine schema: table, position, provenance, check and JSON `content`."""
    content_cols = rejected.drop(f"{table}_pos", *PROVENANCE_COLUMNS, "verdict").columns
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(f"{table}_pos").alias("pos"),
        *(name for name in PROVENANCE_COLUMNS if name in rejected.columns),
        F.col("verdict").alias("check_name"),
        F.to_json(F.struct(*content_cols)).alias("content"),
    )


def _build_check_catalogue(spark: SparkSession) -> DataFrame:
    check_names = spark.tvf.posexplode(F.lit([check.name for check in CHECKS]))
    return check_names.select(
        (F.col("pos") + 1).alias("step"),
        F.col("col").alias("check_name"),
        F.col("col").isin(*ERRORS).alias("is_error"),
    )


def inspect_tables(
    tables: Tables,
    scope: Sequence[str] = (),
    before_repeats: Sequence[str] = COMPLETENESS_CHECKS,
    hold: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ValidationResult:
    """Run all checks in order. Missing or ambiguous columns raise `KeyError`; invalid rows are only flagged.

    With `scope`, each group of those columns is validated as a separate model, all within the same Spark jobs. The
    records are read twice, so pass `stage` as `hold` if they are expensive to compute.
    """
    spark = tables.record.sparkSession
    conformed = conform_tables(tables)

    def check_and_stage_dimension(df: DataFrame, dimension: Dimension) -> DataFrame:
        return stage_dense(
            check_dimension(ensure_integer_positions(df, dimension), dimension, scope)
        )

    def check_and_stage_records() -> DataFrame:
        df = check_records(hold(conformed.record), scope, before_repeats)
        if "record_pos" not in df.columns:
            df = df.select(F.monotonically_increasing_id().alias("record_pos"), "*")
        return stage_dense(df)

    def flag_unused_and_stage(df: DataFrame, dimension: Dimension) -> DataFrame:
        return stage_dense(flag_unused(df, dimension, passing(record), scope))

    with scratch_scope() as retain:
        dimension_tasks = [
            partial(check_and_stage_dimension, df, dim)
            for df, dim in zip(conformed, DIMENSIONS)
        ]
        *checked_dims, record = run_concurrently(
            spark, [*dimension_tasks, check_and_stage_records]
        )
        record = flag_staged_orphans(
            record, dict(zip(DIMENSIONS, map(passing, checked_dims))), scope
        )
        flag_unused_tasks = [
            partial(flag_unused_and_stage, df, dim)
            for df, dim in zip(checked_dims, DIMENSIONS)
        ]
        entity, attribute = run_concurrently(spark, flag_unused_tasks)
        retain(entity, attribute, record)
    return ValidationResult(Tables(entity, attribute, record))


def validate(entity: DataFrame, attribute: DataFrame, record: DataFrame) -> Model:
    """Validate and clean the three raw tables into a model, or raise `ValidationError` for the first error."""
    return inspect_tables(Tables(entity, attribute, record)).model()


def validate_sources(tables: Tables) -> tuple[DataFrame, Tables]:
    """Validate the rows of each `source_id` independently.

    Returns a summary with one row per source (its first error, or its row counts if it passed) and the clean
    tables of the sources that passed.
    """
    result = inspect_tables(tables, scope=["source_id"])
    count_filters = {
        "n_entities": f"table_name = 'entity' AND ({_IS_RETAINED})",
        "n_attributes": f"table_name = 'attribute' AND ({_IS_RETAINED})",
        "n_records": f"table_name = 'record' AND ({_IS_RETAINED})",
        "n_unused_attributes": "verdict = 'unused_attribute'",
    }
    error_rank = F.nullifzero(F.array_position(F.lit(list(ERRORS)), F.col("verdict")))
    summary = stage(
        result.verdicts("source_id")
        .groupBy("source_id", "table_name", "verdict")
        .count()
        .groupBy("source_id")
        .agg(
            F.min_by("verdict", error_rank).alias("first_error"),
            *(
                F.expr(f"sum(if({condition}, count, 0))").alias(name)
                for name, condition in count_filters.items()
            ),
        )
        .withColumns(
            {
                name: F.when(F.isnull("first_error"), F.col(name))
                for name in count_filters
            }
        )
    )
    valid_sources = summary.filter("first_error IS NULL").select("source_id")
    return summary, Tables(
        *(df.join(valid_sources, "source_id", "left_semi") for df in result.clean())
    )
