"""Queries for forecasts, recommendations and segments from models trained on sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesloom.models import assignment, forecast, lapse, segments
from salesloom.plans.defaults import FISCAL_YEAR, LAST_TRAINING_MONTH, TRAINING_CUTOFF
from salesloom.schemas import CLUBBING, MAPPING, SALES
from salesloom.sources.warehouse import read_tables


def forecast_hq_sales(
    spark: SparkSession,
    data_dir: str,
    year: int = FISCAL_YEAR,
    month: int = LAST_TRAINING_MONTH,
) -> DataFrame:
    """Forecast each territory's sales for the three months after the given period."""
    return forecast.forecast_hq_sales(*read_tables(spark, data_dir, SALES), year, month)


def infer_stockist_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely rep for each stockist."""
    return assignment.infer_reps(*read_tables(spark, data_dir, SALES, MAPPING))


def predict_stockist_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    training_quarters: int | None = None,
) -> DataFrame:
    """Predict each active stockist's risk of making no purchases in the quarter starting at ``cutoff``."""
    return lapse.predict_lapse_risk(
        *read_tables(spark, data_dir, SALES), cutoff, training_quarters
    )


def segment_stockists(spark: SparkSession, data_dir: str, count: int = 6) -> DataFrame:
    """Cluster stockists by brand mix."""
    return segments.segment_stockists(
        *read_tables(spark, data_dir, SALES, CLUBBING), count
    )
