"""Impute sparse attributes and cluster entities into peer groups using their numeric attributes.

Values span orders of magnitude, so all features are log-transformed. The classifier and the regression need only
means and covariances, which are computed with aggregations. A few values in the wrong units would dominate the
covariance, so training rows are down-weighted by their distance from their class mean. No row or class is dropped.
"""

import json
import logging
from collections.abc import Sequence
from functools import reduce
from itertools import islice
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.analytics.current import pivot_latest_by_entity, build_panel
from factloom.functions.datetimes import parse_year
from factloom.functions.values import get_numeric_value
from factloom.model import Model
from factloom.operators.frames import column_named
from factloom.operators.groups import join_aggregate
from factloom.storage import stage

logger = logging.getLogger(__name__)

# Entities whose id starts with one of these digits (25% of all entities) are held out for evaluation.
TEST_SPLIT_DIGITS = ("0", "1", "2", "3")

# Mahalanobis distance at which a training row gets weight 0.5. About 1 in 2,000 clean rows exceeds it.
OUTLIER_DISTANCE = 4.5
_REWEIGHTING_ITERATIONS = 4
_WEIGHT_STEEPNESS = 16
_CLASSES_PER_PASS = 10_000
_CLASS_COEFFICIENTS_SCHEMA = (
    "array<struct<label: string, weights: array<double>, offset: double>>"
)

_RIDGE = 1e-6
_MAX_EXPONENT = 700.0


class Predictions(NamedTuple):
    """Rows with `split` and `predicted` columns, and a single-row evaluation metric on the test split."""

    rows: DataFrame
    score: DataFrame


def predict_label(
    model: Model,
    label: str,
    features: Sequence[str],
    outlier_distance: float = OUTLIER_DISTANCE,
) -> Predictions:
    """Predict each entity's string attribute `label` from its latest `features`, by linear discriminant analysis."""
    value_exprs = {
        label: F.col("record_value.v_str"),
        **dict.fromkeys(features, get_numeric_value()),
    }
    latest = pivot_latest_by_entity(model, value_exprs).withColumnRenamed(
        label, "known"
    )
    examples = stage(
        _with_log_features(latest, features).select(
            "entity_uuid", _assign_split(), "known", "point"
        )
    )

    train_df = examples.filter("split = 'train'").selectExpr("known AS label", "point")
    predictions = _with_predicted_label(
        examples, *_fit_robust_gaussians(train_df, len(features), outlier_distance)
    )
    accuracy = F.avg((F.col("predicted") == F.col("known")).cast("double"))
    return _evaluate_predictions(predictions, accuracy.alias("accuracy"))


def predict_figure(
    model: Model,
    target: str,
    features: Sequence[str],
    outlier_distance: float = OUTLIER_DISTANCE,
) -> Predictions:
    """Predict each entity's yearly `target` value from its `features` for the same year, by log-linear regression."""
    panel = build_panel(model, [target, *features]).withColumns(
        {
            "year": parse_year(F.col("datetime")),
            "known": F.when(column_named(target) > 0, column_named(target)),
        }
    )
    features_df = _with_log_features(panel.dropna(subset="year"), features)
    examples = stage(
        features_df.select("entity_uuid", "year", _assign_split(), "known", "point")
    )

    train_df = examples.filter("split = 'train'").selectExpr(
        "'' AS label", "array_append(point, ln(known)) AS point"
    )
    stats, covariance = _fit_robust_gaussians(
        stage(train_df), len(features) + 1, outlier_distance
    )
    if covariance is not None:
        mean = np.array(stats.first()["mean"])
        weights = np.linalg.lstsq(
            covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-8
        )[0]
        exponent = _linear_score(weights, mean[-1] - weights @ mean[:-1])
    else:
        exponent = F.lit(0.0)
    predicted = F.exp(
        F.greatest(F.least(exponent, F.lit(_MAX_EXPONENT)), F.lit(-_MAX_EXPONENT))
    )
    error = F.percentile_approx(F.abs(F.col("predicted") / F.col("known") - 1), 0.5)
    return _evaluate_predictions(
        examples.withColumn("predicted", predicted),
        error.alias("median_relative_error"),
    )


def cluster_entities(
    model: Model, features: Sequence[str], n_clusters: int
) -> DataFrame:
    """Run k-means on each entity's latest standardised log features. `distance` is measured to the cluster centroid."""
    latest = pivot_latest_by_entity(model, dict.fromkeys(features, get_numeric_value()))
    features_df = stage(
        _with_log_features(latest, features).select("entity_uuid", "point")
    )
    stats, covariance, _ = _compute_weighted_moments(
        features_df.selectExpr("point", "'' AS label", "1D AS weight"), len(features)
    )
    if covariance is None or not covariance.any():
        return features_df.selectExpr(
            "entity_uuid", "0 AS peer_group", "0D AS distance"
        )

    dims = range(len(features))
    mean = stats.first()["mean"]
    stddevs = np.sqrt(np.diag(covariance))
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    standardised = [(F.col("point")[i] - mean[i]) * float(scales[i]) for i in dims]
    points = features_df.withColumn("point", F.array(*standardised)).withColumn(
        "features", array_to_vector("point")
    )

    clustered = (
        KMeans(k=n_clusters, predictionCol="peer_group", maxIter=50, tol=0.02, seed=0)
        .fit(points)
        .transform(points)
    )
    centroid = F.array(*(F.avg(F.col("point")[i]) for i in dims))
    centroids = clustered.groupBy("peer_group").agg(centroid.alias("centre"))
    distance = F.sqrt(
        reduce(add, ((F.col("point")[i] - F.col("centre")[i]) ** 2 for i in dims))
    )
    return join_aggregate(clustered, F.broadcast(centroids), ["peer_group"]).select(
        "entity_uuid", "peer_group", distance.alias("distance")
    )


def _with_log_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep rows whose features are all positive and add the log-transformed features as the array column `point`."""
    for name in features:
        df = df.filter(column_named(name) > 0)
    return df.withColumn(
        "point", F.array(*(F.log(column_named(name)) for name in features))
    )


def _assign_split() -> Column:
    is_held_out = F.substring("entity_uuid", 1, 1).isin(*TEST_SPLIT_DIGITS)
    return (
        F.when(F.isnull("known"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
        .alias("split")
    )


def _evaluate_predictions(df: DataFrame, metric: Column) -> Predictions:
    return Predictions(
        df.drop("point"),
        df.filter("split = 'test'").agg(F.count("*").alias("n_test_rows"), metric),
    )


def _fit_robust_gaussians(
    df: DataFrame, n_dims: int, outlier_distance: float
) -> tuple[DataFrame, np.ndarray | None]:
    """Return the `count` and robust `mean` per `label`, and the pooled covariance (None if the input is empty).

    Rows are reweighted on each iteration, because extreme outliers mask milder ones.
    """
    weighted = df.withColumn("weight", F.lit(1.0))
    for _ in range(_REWEIGHTING_ITERATIONS + 1):
        class_stats, covariance, n_outliers = _compute_weighted_moments(
            weighted, n_dims
        )
        if covariance is None:
            break
        whitening = np.linalg.inv(
            np.linalg.cholesky(covariance + _RIDGE * np.eye(n_dims))
        )
        sq_distance = reduce(
            add,
            (
                (_linear_score(row, 0) - _linear_score(row, 0, "mean")) ** 2
                for row in whitening
            ),
        )
        penalty = F.least(
            (sq_distance / outlier_distance**2) ** _WEIGHT_STEEPNESS, F.lit(1e30)
        )
        weighted = join_aggregate(
            df, class_stats.select("label", "mean"), ["label"]
        ).withColumn("weight", 1 / (1 + penalty))
    logger.info(
        "%d training rows lie far from their class and count less than half", n_outliers
    )
    return class_stats, covariance


def _compute_weighted_moments(
    df: DataFrame, n_dims: int
) -> tuple[DataFrame, np.ndarray | None, int]:
    """Return per-class counts and weighted means, the pooled covariance, and the number of rows with `weight` < 0.5.

    This is one iteration of `_fit_robust_gaussians`. Results are rounded so that predictions do not depend on task
    completion order.
    """
    dims = range(n_dims)
    means = ", ".join(f"sum(weight * point[{i}]) / sum(weight)" for i in dims)
    products = ", ".join(
        f"sum(weight * point[{i}] * point[{j}])" for i in dims for j in dims
    )
    sums = (
        "count(*) AS count",
        "sum(weight) AS total",
        "count_if(weight < 0.5) AS n_light",
    )
    agg_exprs = map(
        F.expr, (*sums, f"array({means}) AS mean", f"array({products}) AS products")
    )
    class_stats = stage(df.groupBy("label").agg(*agg_exprs))

    scatter = (
        f"products[{i * n_dims + j}] - total * mean[{i}] * mean[{j}]"
        for i in dims
        for j in dims
    )
    pooled = ", ".join(f"sum({term}) / sum(total)" for term in scatter)
    n_outliers, covariance = class_stats.selectExpr(
        "sum(n_light)", f"array({pooled})"
    ).first()
    rounded = class_stats.select(
        "label",
        "count",
        F.transform("mean", lambda mean: F.round(mean, 10)).alias("mean"),
    )
    return (
        (rounded, None, 0)
        if n_outliers is None
        else (rounded, np.round(covariance, 9).reshape(n_dims, n_dims), n_outliers)
    )


def _with_predicted_label(
    df: DataFrame, class_stats: DataFrame, covariance: np.ndarray | None
) -> DataFrame:
    """Add `predicted`, the label with the highest posterior, modelling classes as Gaussians with a pooled covariance.

    Classes are scored in batches to support any number of them. Each batch is embedded as one literal and reduced
    by a single expression.
    """

    def update_best(best: Column, candidate: Column) -> Column:
        score = sum(
            (F.col("point")[i] * candidate.weights[i] for i in range(len(covariance))),
            candidate.offset,
        )
        return F.greatest(
            best, F.struct(score.alias("score"), candidate.label.alias("label"))
        )

    df = df.withColumn("best", F.lit(None).cast("struct<score: double, label: string>"))
    class_iter = class_stats.toLocalIterator()
    while batch := list(islice(class_iter, _CLASSES_PER_PASS)):
        labels, counts, means = zip(*batch)
        weights = np.linalg.solve(
            covariance + _RIDGE * np.eye(len(covariance)), np.transpose(means)
        ).T
        intercepts = np.log(counts) - (weights * means).sum(axis=1) / 2
        coefficients = [
            dict(zip(("label", "weights", "offset"), row))
            for row in zip(labels, weights.tolist(), intercepts)
        ]
        candidates = F.from_json(
            F.lit(json.dumps(coefficients)), _CLASS_COEFFICIENTS_SCHEMA
        )
        df = stage(df.withColumn("best", F.aggregate(candidates, "best", update_best)))
    return df.withColumn("predicted", F.col("best.label")).drop("best")


def _linear_score(
    weights: np.ndarray, intercept: float, array_col: str = "point"
) -> Column:
    """Return the dot product of `weights` and `array_col`, plus `intercept`."""
    terms = (
        f"{float(weight)!r}D * {array_col}[{i}]" for i, weight in enumerate(weights)
    )
    return F.expr(" + ".join(terms)) + float(intercept)
