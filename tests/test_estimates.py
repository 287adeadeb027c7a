"""Test that approximate and ML jobs stay within their error bounds against exact counts or held-out rows."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from factloom import Model
from factloom.analytics.learning import cluster_entities, predict_figure, predict_label
from factloom.analytics.sketches import (
    estimate_distinct_entities,
    build_entity_sketches,
    estimate_frequent_texts,
)
from factloom.plans import analysing, estimating
from factloom.plans.terms_sql import (
    DEDUPLICATED_RECORDS,
    IS_YEAR,
    NUMBER,
    id_lookup_sql,
    latest_record_sql,
)
from factloom.plans.warehouse import load_stored_model
from factloom.storage import TableFolder
from tests.building import a, e, tables, value
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_table_rows,
)

pytestmark = pytest.mark.usefixtures("scalable_writes")


def run_duckdb_query(warehouse: str, sql: str) -> list[tuple]:
    with connect_duckdb(warehouse) as connection:
        return connection.sql(sql).fetchall()


def get_latest_metrics(warehouse: str) -> dict[str, list[float]]:
    metrics = [
        dict(
            run_duckdb_query(
                warehouse, f"SELECT entity_uuid, {NUMBER} FROM {latest_record_sql(n)}"
            )
        )
        for n in estimating.FIGURES
    ]
    rows = {
        entity: [metric.get(entity) or 0 for metric in metrics] for entity in metrics[0]
    }
    return {entity: row for entity, row in rows.items() if min(row) > 0}


def assign_split(entity: str, label: object) -> str:
    return "unlabelled" if label is None else "test" if entity[0] in "0123" else "train"


def test_approx_distinct_entities_within_error_bounds(spark, warehouse):
    counts_sql = "count(*), count(DISTINCT entity_uuid) FROM model_records GROUP BY ALL"
    sql = f"SELECT attribute_uuid, datetime[1:4], {counts_sql} UNION ALL SELECT attribute_uuid, 'all years', {counts_sql}"
    expected = sorted(run_duckdb_query(warehouse, sql))
    actual = sorted(collect_rows(analysing.approx_distinct_entities(spark, warehouse)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(estimate[3] - exact[3]) <= max(2, 0.03 * exact[3])
        for estimate, exact in zip(actual, expected)
    )


def test_merges_sketches_from_overlapping_batches(spark):
    def build_batch_sketches(start: int, end: int):
        columns = (
            "'a' AS attribute_uuid",
            "'2024' AS datetime",
            "hex(id) AS entity_uuid",
        )
        records_df = spark.range(start, end).selectExpr(*columns)
        return build_entity_sketches(records_df)

    single_batch_estimate = (
        estimate_distinct_entities(build_batch_sketches(0, 200_000))
        .first()
        .approx_entities
    )
    assert single_batch_estimate == pytest.approx(200_000, rel=0.03)
    merged_df = estimate_distinct_entities(
        build_batch_sketches(0, 150_000).union(build_batch_sketches(50_000, 200_000))
    )
    assert_same_rows(
        merged_df,
        [
            ("a", "2024", 300_000, single_batch_estimate),
            ("a", "all years", 300_000, single_batch_estimate),
        ],
    )


def test_approx_quantiles_within_rank_error_bounds(spark, warehouse):
    sql = f"SELECT attribute_uuid, list(n ORDER BY n) FROM (SELECT *, {NUMBER} AS n FROM model_records)"
    sorted_values = dict(
        run_duckdb_query(warehouse, f"{sql} WHERE n IS NOT NULL GROUP BY ALL")
    )
    actual = collect_rows(analysing.approx_value_quantiles(spark, warehouse))
    assert sorted(row[:2] for row in actual) == sorted(
        (key, p) for key in sorted_values for p in (1, 25, 50, 75, 99)
    )
    for attribute, percentile, n, estimate in actual:
        ranks = range(
            bisect_left(sorted_values[attribute], estimate) + 1,
            bisect_right(sorted_values[attribute], estimate) + 1,
        )
        assert n == len(sorted_values[attribute])
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.005 * n + 1


def assert_frequent_items_within_bounds(
    actual: list[tuple], texts: list[tuple]
) -> None:
    counts = Counter(texts)
    totals = Counter(attribute for attribute, _ in texts)
    assert {key for key, n in counts.items() if n >= 0.02 * totals[key[0]]} <= {
        row[:2] for row in actual
    }
    for attribute, text, n_values, estimate in actual:
        assert n_values == totals[attribute]
        assert counts[attribute, text] >= 0.01 * n_values
        assert abs(estimate - counts[attribute, text]) <= 0.01 * n_values


def test_approx_frequent_values_within_error_bounds(spark, warehouse):
    sql = "SELECT attribute_uuid, record_value.v_str FROM model_records WHERE record_value.kind = 'str'"
    texts = run_duckdb_query(warehouse, sql)
    actual = collect_rows(analysing.approx_frequent_values(spark, warehouse))
    assert_frequent_items_within_bounds(
        actual, [row for row in texts if row[1] is not None]
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 50 = 0 THEN '' WHEN id % 101 = 1 THEN 'rare' WHEN id > 80000 THEN 'late' ELSE hex(id) END"
    records_df = spark.range(100_000).selectExpr(
        "'a' AS attribute_uuid",
        f"named_struct('kind', 'str', 'v_str', {text_expr}) AS record_value",
    )
    texts = collect_rows(records_df.select("attribute_uuid", "record_value.v_str"))
    assert_frequent_items_within_bounds(
        collect_rows(estimate_frequent_texts(records_df)), texts
    )


def test_similar_names_match_exact_jaccard_similarity(spark, warehouse):
    names = {
        row["entity_pos"]: row["entity_name"]
        for row in read_table_rows(warehouse, "model_entities")
    }
    normalized = {
        pos: re.sub(" +", " ", name.lower()).strip(" ") for pos, name in names.items()
    }
    trigrams = {
        pos: {text[i : i + 3] for i in range(len(text) - 2)}
        for pos, text in normalized.items()
        if len(text) > 2
    }
    pairs = (
        (
            pos_a,
            pos_b,
            names[pos_a],
            names[pos_b],
            len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b),
        )
        for (pos_a, trigrams_a), (pos_b, trigrams_b) in combinations(
            sorted(trigrams.items()), 2
        )
    )
    assert_same_rows(
        analysing.similar_entity_names(spark, warehouse),
        [pair for pair in pairs if pair[4] >= 0.8],
    )


def test_sector_prediction_meets_accuracy_threshold(spark, warehouse, tmp_path):
    sectors = dict(
        run_duckdb_query(
            warehouse,
            f"SELECT entity_uuid, record_value.v_str FROM {latest_record_sql('sector')}",
        )
    )
    actual = collect_rows(estimating.predict_missing_sector(spark, warehouse, tmp_path))
    expected = [
        (key, assign_split(key, sectors.get(key)), sectors.get(key))
        for key in get_latest_metrics(warehouse)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert {row[3] for row in actual} <= {row[2] for row in actual if row[1] == "train"}

    is_correct = [
        label == predicted for _, split, label, predicted in actual if split == "test"
    ]
    assert np.mean(is_correct) >= 0.85
    assert_same_rows(
        TableFolder(spark, tmp_path).read("score"),
        [(len(is_correct), float(np.mean(is_correct)))],
    )


def test_revenue_imputation_within_error_bounds(spark, warehouse):
    metrics = defaultdict(dict)
    for name in estimating.FIGURES:
        sql = f"""SELECT entity_uuid, datetime::INT, {NUMBER} AS n FROM {DEDUPLICATED_RECORDS}
                  WHERE attribute_uuid IN {id_lookup_sql("attribute", name)} AND {IS_YEAR} AND n > 0"""
        for entity, year, metric_value in run_duckdb_query(warehouse, sql):
            metrics[entity, year][name] = metric_value
    expected = [
        (entity, year, assign_split(entity, row.get("revenue")), row.get("revenue"))
        for (entity, year), row in metrics.items()
        if row.keys() >= {"costs", "assets", "staff"}
    ]
    actual = collect_rows(estimating.impute_missing_revenue(spark, warehouse))
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 < row[4] < np.inf for row in actual)
    assert (
        np.median(
            [
                abs(predicted / label - 1)
                for _, _, split, label, predicted in actual
                if split == "test"
            ]
        )
        <= 0.2
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_warehouse):
    model = load_stored_model(spark, small_warehouse)

    def replace_held_out_values(
        attribute: str, field: str, replacement: object
    ) -> Model:
        is_held_out = (F.col("attribute_uuid") == model.get_attribute_id(attribute)) & (
            F.col("entity_uuid") < "4"
        )
        replaced_value = F.when(
            is_held_out, F.col("record_value").withField(field, F.lit(replacement))
        )
        records_df = model.record.withColumn(
            "record_value", F.coalesce(replaced_value, "record_value")
        )
        return Model(model.entity, model.attribute, records_df)

    for predict, target, features, modified_model in [
        (
            predict_label,
            "sector",
            estimating.FIGURES,
            replace_held_out_values("sector", "v_str", "changed"),
        ),
        (
            predict_figure,
            "revenue",
            estimating.FIGURES[1:],
            replace_held_out_values("revenue", "v_float", 1.0),
        ),
    ]:
        before_df, after_df = (
            predict(m, target, features).rows.drop("known", "split")
            for m in (model, modified_model)
        )
        assert_same_rows(after_df, before_df)


def test_peer_clusters_are_compact_and_converged(spark, warehouse):
    metrics = get_latest_metrics(warehouse)
    entities, clusters, distances = map(
        np.array, zip(*collect_rows(estimating.cluster_entity_peers(spark, warehouse)))
    )
    assert sorted(entities) == sorted(metrics) and set(clusters) <= set(range(6))

    log_metrics = np.log([metrics[entity] for entity in entities])
    points = (log_metrics - log_metrics.mean(axis=0)) / log_metrics.std(axis=0)
    centroids = {
        cluster: points[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    np.testing.assert_allclose(
        distances,
        np.linalg.norm(points - [centroids[c] for c in clusters], axis=1),
        atol=1e-8,
    )
    min_distances = np.min(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-8) >= 0.97
    assert np.mean(distances**2) <= 1.0


@pytest.mark.parametrize("n_entities", [0, 1, 3])
def test_training_handles_few_rows_and_constant_features(spark, n_entities):
    cells = {a(1): value(8.0), a(2): value(2), a(3): value("retail")}
    rows = [
        ("2024", e(i), attribute, cell)
        for i in range(n_entities)
        for attribute, cell in cells.items()
    ]
    model = Model(*tables(spark, record=rows))
    labels = collect_rows(
        predict_label(model, "Status", ["Revenue", "Staff"]).rows.select("predicted")
    )
    assert labels == [("retail",)] * n_entities
    predictions = collect_rows(
        predict_figure(model, "Revenue", ["Staff"]).rows.select("predicted")
    )
    assert predictions == [(pytest.approx(8.0),)] * n_entities
    assert (
        collect_rows(
            cluster_entities(model, ["Revenue", "Staff"], 6).drop("entity_uuid")
        )
        == [(0, 0.0)] * n_entities
    )


def test_fit_is_robust_to_values_in_wrong_units(spark):
    rows = []
    for i in range(200):
        staff, revenue_per_employee = 1 + i, (1e4, 1e6)[i % 2] * (1 + i % 7 / 100)
        unit_error_factor = {0: 1e150, 1: 1e6, 2: 1e-6}.get(i % 50, 1)
        cells = {
            a(1): staff * revenue_per_employee * unit_error_factor,
            a(2): staff,
            a(3): ("farming", "energy")[i % 2],
        }
        rows += [
            ("2024", e(i), key, value(cell))
            for key, cell in (cells | {a(4): staff * revenue_per_employee / 2}).items()
        ]
    model = Model(*tables(spark, record=rows))
    assert (
        predict_label(model, "Status", ["Revenue", "Staff"])
        .rows.filter("predicted = known")
        .count()
        >= 188
    )
    predictions_df = predict_figure(model, "Revenue", ["Listed"]).rows
    assert predictions_df.filter("abs(predicted / known - 1) < 0.001").count() == 188


def test_learns_separable_minority_class_when_classes_span_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr("factloom.analytics.learning._CLASSES_PER_PASS", 2)
    rows = []
    for i in range(600):
        label, revenue = (
            ("bank", 1e12) if i < 15 else ("shop", 1e4) if i % 2 else ("farm", 3e4)
        )
        cells = {a(1): revenue * (1 + i % 11 / 50), a(2): 5 + i % 7, a(3): label}
        rows += [("2024", e(i), key, value(cell)) for key, cell in cells.items()]
    predictions_df = predict_label(
        Model(*tables(spark, record=rows)), "Status", ["Revenue", "Staff"]
    ).rows
    assert predictions_df.filter("predicted = known").count() == 600
