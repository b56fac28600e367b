"""Jobs that transform demand history into model training and scoring datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.dataset import MODEL_INPUTS, TRAIN, time_split
from shelfcast.operators import features, next_day, profiling, time_series
from shelfcast.plans.layers import DAILY, FEATURES, PRODUCT_DAYS, SEGMENTS, Layers


def warm_start_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the feature rows with at least 28 prior sale days of history."""
    layers = Layers.open(spark, source)
    layers.compute_once(DAILY)
    return features.filter_warm_start_rows(layers[FEATURES])


def latest_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest feature row for each product in the product master."""
    layers = Layers.open(spark, source)
    return features.get_latest_features_from_daily(
        layers.compute_once(DAILY), layers.master(), layers[SEGMENTS]
    )


def model_input_split(spark: SparkSession, source: str) -> DataFrame:
    """Return the model inputs and log-transformed target, with the last 30 days held out."""
    return time_split(Layers.open(spark, source)[PRODUCT_DAYS]).drop("cutoff")


def model_input_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure feature drift between the training and holdout periods."""
    return profiling.compute_drift(
        time_split(Layers.open(spark, source)[PRODUCT_DAYS]), MODEL_INPUTS, TRAIN
    )


def next_day_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the model inputs for the day after the last sale of each product in the product master."""
    layers = Layers.open(spark, source)
    product_state = next_day.build_product_state(layers[DAILY], layers.master())
    return next_day.with_next_day_features(product_state).select(
        "prediction_date", *MODEL_INPUTS
    )


def calendar_day_features(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled demand history, with lags measured in calendar days."""
    return time_series.build_calendar_history(Layers.open(spark, source)[DAILY])
