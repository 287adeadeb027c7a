"""Tests for the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from factloom import Model
from factloom.analytics.current import deduplicate_records, drop_superseded_records
from factloom.analytics.relations import find_similar_names
from factloom.functions.ids import uuid_for_name, generate_uuid
from factloom.operators import similarity
from factloom.operators.frames import (
    ensure_splittable,
    spread,
    with_columns_evaluated_once,
)
from factloom.plans import transforming, validating
from factloom.plans.warehouse import load_stored_model
from factloom.quality.dimensions import check_dimension
from factloom.quality.records import (
    flag_orphans,
    flag_staged_orphans,
    check_records,
    check_and_normalise_rows,
)
from factloom.schema import ATTRIBUTE, ENTITY
from factloom.session import session_settings
from factloom.storage import stage
from tests.building import VALUE_DDL, a, tables
from tests.comparing import assert_same_rows, get_executed_plan

# Thresholds that make a table of a few megabytes behave like one of terabytes: nothing is small enough to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def skewed(spark) -> Model:
    """Return a skewed model in which a third of the records share one key."""
    entity_name = F.expr("if(id % 3 = 0, 'hot', string(id))")
    records_df = stage(
        spark.range(60_000, numPartitions=8).select(
            F.col("id").alias("record_pos"),
            F.lit("2024").alias("datetime"),
            generate_uuid(ENTITY, entity_name).alias("entity_uuid"),
            entity_name.alias("entity_name"),
            F.lit(a(1)).alias("attribute_uuid"),
            F.expr("struct('str', NULL, NULL, md5(string(id)), NULL, NULL, NULL)")
            .cast(VALUE_DDL)
            .alias("record_value"),
        )
    )
    entity_df = stage(records_df.select("entity_uuid", "entity_name").distinct())
    return Model(entity_df, tables(spark).attribute, records_df.drop("entity_name"))


def get_dimension_tables(model: Model) -> dict:
    return {ENTITY: model.entity, ATTRIBUTE: model.attribute}


def to_entity_schema(records_df: DataFrame) -> DataFrame:
    columns = (
        "record_pos",
        "entity_uuid",
        F.upper("entity_uuid"),
        "record_value.v_str",
    )
    return records_df.select(*columns).toDF(*ENTITY.columns)


@pytest.mark.parametrize(
    "build",
    [
        pytest.param(lambda model: model.query(), id="query"),
        pytest.param(lambda model: check_records(model.record), id="repeated records"),
        pytest.param(
            lambda model: flag_orphans(model.record, get_dimension_tables(model)),
            id="orphans",
        ),
        pytest.param(
            lambda model: check_dimension(to_entity_schema(model.record), ENTITY),
            id="repeated entities",
        ),
    ],
)
def test_joins_on_hot_key_use_skew_join(spark, skewed, build):
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = build(skewed)
        assert result_df.toArrow().num_rows == 60_000
    joins = re.findall(
        r"SortMergeJoin\S*",
        get_executed_plan(result_df).partition("== Initial Plan ==")[0],
    )
    assert joins and set(joins) == {"SortMergeJoin(skew=true)"}


@pytest.mark.parametrize("few_ids", [1, 2], ids=["staged again", "broadcast"])
def test_reading_flagged_orphans_does_not_shuffle_records(skewed, monkeypatch, few_ids):
    monkeypatch.setattr("factloom.quality.records._FEW_IDS", few_ids)
    dimensions = get_dimension_tables(skewed) | {
        ENTITY: skewed.entity.filter("entity_name NOT IN ('hot', '1')")
    }
    flagged_df = flag_staged_orphans(
        stage(check_and_normalise_rows(skewed.record)), dimensions
    )
    assert "hashpartitioning" not in get_executed_plan(flagged_df)
    assert_same_rows(
        flagged_df.groupBy("verdict").count(),
        [("orphan_entity", 20_001), (None, 39_999)],
    )


def test_duplicate_keys_are_dropped_before_shuffle(skewed):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(deduplicate_records(skewed.record)),
    )


def test_drop_superseded_records_avoids_shuffle_or_uses_skew_join(spark, skewed):
    latest_df = drop_superseded_records(skewed.record)
    assert "hashpartitioning" not in get_executed_plan(latest_df)
    assert_same_rows(latest_df, deduplicate_records(skewed.record))
    with session_settings(spark, LARGE_SCALE_CONF):
        latest_df = drop_superseded_records(skewed.record)
        assert latest_df.toArrow().num_rows == 40_001
    assert "SortMergeJoin(skew=true)" in get_executed_plan(latest_df)


def test_query_pushes_down_filters_and_prunes_columns(spark, small_warehouse):
    result_df = load_stored_model(spark, small_warehouse).query(
        entity="Zorvane Quillet Grid",
        attribute=["revenue", "status"],
        after_date="2021",
        before_date="2024",
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(result_df.select("record_value.v_float"))
    for predicate in (
        "EqualTo(entity_uuid,",
        "In(attribute_uuid,",
        "GreaterThan(datetime,",
        "LessThan(datetime,",
    ):
        assert predicate in plan
    assert "record_value:struct<v_float:double>" in plan and "description" not in plan


def test_expensive_column_is_not_inlined_into_filters(spark):
    df = with_columns_evaluated_once(spark.range(9), digest=F.expr("sha1(string(id))"))
    assert (
        get_executed_plan(df.filter("digest > '3' AND digest < 'c'")).count("sha1(")
        == 1
    )


def test_spread_repartitions_only_small_inputs(spark):
    tiny_df = spark.range(10)
    small_df = spark.range(100_000)
    large_df = spark.range(10**12)
    assert spread(tiny_df) is tiny_df and spread(large_df) is large_df
    assert (
        "RoundRobin" in get_executed_plan(spread(small_df))
        or spark.sparkContext.defaultParallelism == 1
    )


def test_ensure_splittable_rewrites_only_tables_with_one_large_row_group(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(20_000, numPartitions=num_cores).selectExpr(
        "id", "md5(string(id)) AS text"
    )
    single_file_df = stage(df.coalesce(1))
    multi_file_df = stage(df)
    split_df = ensure_splittable(single_file_df, bytes_per_task=1024)
    assert_same_rows(split_df, df)
    assert 2 * split_df.select(F.spark_partition_id()).distinct().count() >= num_cores
    assert ensure_splittable(multi_file_df, bytes_per_task=1024) is multi_file_df
    assert ensure_splittable(single_file_df, bytes_per_task=1 << 20) is single_file_df


def test_unused_dimension_rows_validates_records_once(
    spark, small_warehouse, monkeypatch
):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, path: (plans.append(get_executed_plan(w._df)), write(w, path)),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans.append(
            get_executed_plan(validating.unused_dimension_rows(spark, small_warehouse))
        )
    # One scan validates the records; the other checks for duplicate keys.
    assert len(re.findall(r"FileScan.*raw_records", "".join(plans))) == 2


def test_saved_model_statistics_prune_most_files(spark, skewed, tmp_path):
    records_df = skewed.record.withColumn(
        "datetime", F.expr("string(2017 + record_pos % 8)")
    )
    with session_settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        files = (
            Model(skewed.entity, skewed.attribute, records_df)
            .save(tmp_path)
            .record.inputFiles()
        )
    fragments = list(
        ds.dataset([path.removeprefix("file://") for path in files]).get_fragments()
    )

    def count_files_read(predicate: ds.Expression) -> int:
        return sum(
            bool(fragment.split_by_row_group(predicate)) for fragment in fragments
        )

    assert (
        count_files_read(ds.field("entity_uuid") == uuid_for_name(ENTITY, "7"))
        <= len(files) / 4
    )
    assert count_files_read(ds.field("datetime") > "2023") <= len(files) / 4
    assert (
        count_files_read(ds.field("entity_uuid") == uuid_for_name(ENTITY, "hot")) >= 16
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (transforming.transform_long, "value_json"),
        (transforming.transform_files, "content"),
    ],
)
def test_transform_scans_values_once_and_cleans_up_scratch_tables(
    spark, small_warehouse, tmp_path, monkeypatch, job, column
):
    # Use an isolated directory, since other applications may be using the session's shared folder.
    monkeypatch.setattr("factloom.storage.shared_folder", lambda _: str(tmp_path))
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda w, path: (plans.append(get_executed_plan(w._df)), write(w, path)),
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        job(spark, small_warehouse)
    assert (
        len(
            re.findall(
                rf"FileScan.*{re.escape(small_warehouse)}.*ReadSchema.*{column}",
                "".join(plans),
            )
        )
        == 1
    )
    assert [
        folder.name.partition("-")[0] for folder in (tmp_path / "factloom").iterdir()
    ] == ["model"]


def test_candidate_pairs_grow_near_linearly_for_names_with_common_prefix(
    spark, monkeypatch
):
    candidate_counts = []
    generate_candidates = similarity._proposals

    def spy_on_candidates(*args) -> DataFrame:
        candidate_counts.append((pairs_df := generate_candidates(*args)).count())
        return pairs_df

    monkeypatch.setattr(similarity, "_proposals", spy_on_candidates)
    name_expr = "concat('Northern Holding Company ', lpad(pmod(xxhash64(id), 10000000000), 10, '0')) AS entity_name"
    for n_names in (5000, 10_000):
        find_similar_names(
            spark.range(n_names).selectExpr("id AS entity_pos", name_expr)
        )
    assert candidate_counts[1] < 2.5 * candidate_counts[0]
