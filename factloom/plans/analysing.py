"""Analytics jobs on the stored model: snapshots, time series, data profiling and entity relationships."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.analytics import catalogue, current, relations, series, sketches
from factloom.analytics.outliers import outliers
from factloom.functions.values import finite_or_null, flatten_value
from factloom.plans.warehouse import publish, read_table, load_stored_model


def latest_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the latest value for each entity and attribute."""
    return flatten_value(current.get_latest_records(_records(spark, warehouse)))


def entity_snapshot_as_of(
    spark: SparkSession, warehouse: str, before_date: str = "2023-07"
) -> DataFrame:
    """Build a wide point-in-time snapshot of all entities from records before `before_date`."""
    attribute_kinds = {
        "revenue": "float",
        "staff": "int",
        "status": "str",
        "listed": "bool",
        "tags": "list",
    }
    return current.build_snapshot(
        load_stored_model(spark, warehouse), attribute_kinds, before_date
    )


def screen_entities(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return open, unlisted entities whose latest values show at least a million in revenue and under 250 staff."""
    attribute_kinds = {
        "revenue": "float",
        "staff": "int",
        "status": "str",
        "listed": "bool",
    }
    return (
        current.build_snapshot(load_stored_model(spark, warehouse), attribute_kinds)
        .filter(finite_or_null(F.col("revenue")) >= 1_000_000)
        .filter("staff < 250 AND status = 'open' AND listed IS NOT TRUE")
        .select("entity_name", "entity_uuid", "revenue", "staff")
    )


def pivot_records_to_wide(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pivot revenue, costs, assets and staff into columns, with one row per entity and timestamp."""
    return current.build_panel(
        load_stored_model(spark, warehouse), ["revenue", "costs", "assets", "staff"]
    )


def top_entities_per_attribute(
    spark: SparkSession, warehouse: str, n: int = 10
) -> DataFrame:
    """Return the top `n` entities for each numeric attribute, ranked by latest value."""
    return current.get_top_entities(load_stored_model(spark, warehouse), n)


def value_change_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the change history of each series as validity intervals (SCD Type 2)."""
    return flatten_value(series.build_change_history(_records(spark, warehouse)))


def resolve_periods(spark: SparkSession, warehouse: str) -> DataFrame:
    """Resolve each datetime to a calendar interval, flagging invalid dates that pass the format check."""
    return series.build_period_bounds(_records(spark, warehouse))


def monthly_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate each numeric series of monthly or finer precision to one row per month."""
    return series.aggregate_by_month(_records(spark, warehouse))


def fill_monthly_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Forward-fill missing months in each entity's `units_made` series."""
    return series.forward_fill_months(
        load_stored_model(spark, warehouse), "units_made", "int"
    )


def yearly_growth(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute year-over-year growth for each yearly numeric series."""
    return series.compute_year_over_year(_records(spark, warehouse))


def align_series_as_of(spark: SparkSession, warehouse: str) -> DataFrame:
    """As-of join each power reading to the entity's most recent temperature reading."""
    return series.align_attributes_as_of(
        load_stored_model(spark, warehouse), "power_draw", "temperature"
    )


def value_outliers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return values more than ten median absolute deviations from their series median."""
    return outliers(_records(spark, warehouse))


def profile_attributes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile each attribute's coverage, time span, value kinds and numeric range for the data catalogue."""
    return catalogue.profile_attribute_stats(load_stored_model(spark, warehouse))


def entity_coverage(
    spark: SparkSession, warehouse: str, stale_before: str = "2023"
) -> DataFrame:
    """Report data completeness and freshness for each entity."""
    return catalogue.profile_entity_stats(
        load_stored_model(spark, warehouse), stale_before
    )


def totals_by_category(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate yearly revenue by entity sector."""
    return catalogue.aggregate_by_category(
        load_stored_model(spark, warehouse), "revenue", "sector"
    )


def count_list_elements(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count occurrences, records and entities for each string element in each attribute's list values."""
    return catalogue.aggregate_list_elements(_records(spark, warehouse))


def attribute_cooccurrence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure attribute co-occurrence across entities to reveal implicit schemas in the sparse model."""
    return catalogue.compute_cooccurrence(_records(spark, warehouse))


def entity_hierarchy_roots(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find the root of each entity's parent hierarchy."""
    return relations.find_hierarchy_roots(load_stored_model(spark, warehouse), "parent")


def similar_entity_names(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fuzzy-match entity names to find near-duplicate pairs that exact deduplication missed."""
    return relations.find_similar_names(read_table(spark, warehouse, "model_entities"))


def approx_distinct_entities(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write a mergeable sketch per attribute and year, then estimate distinct entity counts from the sketches."""
    published = publish(
        spark,
        output,
        "entity sketches",
        sketches=sketches.build_entity_sketches(_records(spark, warehouse)),
    )
    return sketches.estimate_distinct_entities(published.read("sketches"))


def approx_value_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of each numeric attribute."""
    return sketches.estimate_quantiles(_records(spark, warehouse), [1, 25, 50, 75, 99])


def approx_frequent_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the most frequent values of each string attribute, with approximate counts."""
    return sketches.estimate_frequent_texts(_records(spark, warehouse))


def _records(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "model_records")
