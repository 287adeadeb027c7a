"""Machine learning jobs on numeric entity features. Each prediction job writes its `score` on held-out entities."""

from pyspark.sql import DataFrame, SparkSession

from factloom.analytics.learning import (
    Predictions,
    cluster_entities,
    predict_figure,
    predict_label,
)
from factloom.plans.warehouse import publish, load_stored_model

FIGURES = ("revenue", "costs", "assets", "staff")


def predict_missing_sector(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Predict each entity's sector from its latest feature values, including entities with no recorded sector."""
    return _format_predictions(
        predict_label(load_stored_model(spark, warehouse), "sector", FIGURES),
        "sector",
        output,
    )


def impute_missing_revenue(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Predict each entity's yearly revenue from that year's other features, including where revenue is missing."""
    predictions = predict_figure(
        load_stored_model(spark, warehouse), "revenue", ("costs", "assets", "staff")
    )
    return _format_predictions(predictions, "revenue", output)


def cluster_entity_peers(
    spark: SparkSession, warehouse: str, n_groups: int = 6
) -> DataFrame:
    """Cluster entities into peer groups by their latest feature values."""
    return cluster_entities(load_stored_model(spark, warehouse), FIGURES, n_groups)


def _format_predictions(
    predictions: Predictions, target: str, output: str | None
) -> DataFrame:
    publish(
        predictions.score.sparkSession,
        output,
        f"{target} score",
        score=predictions.score,
    )
    return predictions.rows.withColumnsRenamed(
        {"known": f"known_{target}", "predicted": f"predicted_{target}"}
    )
