"""Forecast jobs over the EU feed: tree ensembles, the additive model, holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import exact_sum
from orderflow.functions.dates import to_day
from orderflow.jobs.enrichment import enriched_facts
from orderflow.jobs.inputs import DATE_COLUMN, EU_FEED, HOLIDAYS, HORIZON, MEASURE_COLUMN, PRODUCT_LOOKUP, table
from orderflow.jobs.series import EXTRA_FEATURES
from orderflow.operators import features as feat
from orderflow.operators import series
from orderflow.operators.additive import AdditiveSettings
from orderflow.operators.additive import additive_forecast as fit_additive
from orderflow.operators.lookups import lookup_join
from orderflow.operators.quality import valid_history
from orderflow.plans.forecasting import (
    country_holidays,
    daily_tree_forecast,
    holdout_error,
    holdout_error_by_series,
    holiday_tree_forecast,
)

HOLIDAY_COUNTRY = "VD"


def _eu(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, EU_FEED)


def category_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per product category over all feeds after enrichment."""
    facts = enriched_facts(spark, data_dir).data
    valid = valid_history(facts, DATE_COLUMN, MEASURE_COLUMN)
    return valid.groupBy("category", to_day(DATE_COLUMN).alias("ds")).agg(exact_sum(MEASURE_COLUMN).alias("y"))


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of EU sales from a 100-tree random forest."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)
    return daily_tree_forecast(daily, "RandomForest", HORIZON)


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of EU sales from 100 rounds of gradient-boosted trees."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)
    return daily_tree_forecast(daily, "XGBoost", HORIZON)


def feature_tree_forecast(df: DataFrame, extra: list[str], model_type: str = "RandomForest",
                          periods: int = HORIZON) -> DataFrame:
    """Tree forecast that also uses extra source columns as daily features."""
    feat.check_features(df, extra)
    daily = series.daily_totals(df, DATE_COLUMN, MEASURE_COLUMN, features=extra)
    return daily_tree_forecast(daily, model_type, periods, features=extra)


def forecast_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest forecast using channel and discount_pct as daily features."""
    return feature_tree_forecast(_eu(spark, data_dir), EXTRA_FEATURES)


def many_series_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled random forest over every country's daily EU sales."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=["country"])
    return daily_tree_forecast(daily, "RandomForest", HORIZON, keys=["country"])


def country_holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled forest over countries, with each country's past and coming public holidays."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=["country"])
    return holiday_tree_forecast(daily, table(spark, data_dir, HOLIDAYS), "country", HORIZON)


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive trend + seasonality forecast of EU sales, history and horizon."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)
    return fit_additive(daily, settings=AdditiveSettings(periods=HORIZON))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 80% band of every additive forecast row."""
    return additive_forecast(spark, data_dir).select("forecast_date", "forecast_lower_bound", "forecast_upper_bound")


def holiday_effects(spark: SparkSession, data_dir: str, country: str = HOLIDAY_COUNTRY) -> DataFrame:
    """Additive forecast of EU sales with one effect per holiday of ``country``."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)
    holidays, _ = country_holidays(table(spark, data_dir, HOLIDAYS), country)
    return fit_additive(daily, settings=AdditiveSettings(periods=HORIZON), holidays=holidays)


def many_series_additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive forecast fitted separately for each product category."""
    enriched = lookup_join(_eu(spark, data_dir), table(spark, data_dir, PRODUCT_LOOKUP), "product", "product",
                           "_product_lookup")
    daily = series.daily_totals(enriched, DATE_COLUMN, MEASURE_COLUMN, keys=["category"])
    return fit_additive(daily, keys=["category"], settings=AdditiveSettings(periods=HORIZON), skip_short=True)


def forecast_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of each model on the last 30 observed days, trained on the rest."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)
    return holdout_error(daily, HORIZON)


def forecast_accuracy_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: holdout MAE of the additive and pooled forest forecasts,
    beside the error of the training mean, to choose a model per series."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=["country"])
    return holdout_error_by_series(daily, ["country"], HORIZON)


# Reference SQL (DuckDB dialect) stating what category_daily_sales returns.
CATEGORY_DAILY_SALES_SQL = """
WITH u AS (
  SELECT country, product, order_date, total_amount FROM apac_order_feed
  UNION ALL SELECT country, product, order_date, total_amount FROM eu_order_feed
  UNION ALL SELECT country, product, order_date, total_amount FROM us_order_feed),
e AS (
  SELECT u.*, p.category FROM u
  LEFT JOIN country_codes c ON u.country IS NOT DISTINCT FROM c.country_code
  LEFT JOIN product_catalog p ON u.product IS NOT DISTINCT FROM p.product)
SELECT category, CAST(order_date AS DATE) AS ds, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS y
FROM e WHERE order_date IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)
GROUP BY 1, 2
"""
