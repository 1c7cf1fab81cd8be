"""Daily-series and feature jobs over the EU feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.dates import to_day as day_of
from orderflow.jobs.inputs import DATE_COLUMN, EU_FEED, HOLIDAYS, HORIZON, MEASURE_COLUMN, feeds, table
from orderflow.operators import features as feat
from orderflow.operators import series

# The extra features the feature-matrix jobs use: one text, one numeric.
EXTRA_FEATURES = ["channel", "discount_pct"]
SERIES_KEY = "country"


def _eu(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, EU_FEED)


def to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order date text over all feeds and the day it names."""
    parts = [df.select(DATE_COLUMN) for df in feeds(spark, data_dir).values()]
    dates = reduce(DataFrame.union, parts).filter(F.col(DATE_COLUMN).isNotNull()).distinct()
    return dates.select(DATE_COLUMN, day_of(DATE_COLUMN).alias("ds"))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total EU sales per calendar day."""
    return series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EU sales in ascending date order."""
    return daily_totals(spark, data_dir).orderBy("ds")


def daily_feature_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EU sales with the daily maximum of channel and discount_pct."""
    return series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, features=EXTRA_FEATURES)


def last_observed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid day of each country's EU sales series."""
    return series.last_observed_date(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=[SERIES_KEY])


def future_dates(spark: SparkSession, data_dir: str, periods: int = HORIZON) -> DataFrame:
    """The forecast horizon of each country's EU sales series."""
    origins = series.last_observed_date(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=[SERIES_KEY])
    return series.future_dates(origins, periods, keys=[SERIES_KEY])


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, observed and missing days, per country series."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=[SERIES_KEY])
    return series.series_coverage(daily, [SERIES_KEY])


def holiday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country daily EU sales marked with that country's public holidays."""
    daily = series.daily_totals(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN, keys=[SERIES_KEY])
    return series.mark_holidays(daily, table(spark, data_dir, HOLIDAYS), SERIES_KEY)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EU sales with calendar fields."""
    return feat.calendar_features(daily_totals(spark, data_dir))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature maxima with channel one-hot encoded."""
    return feat.one_hot(daily_feature_max(spark, data_dir), "channel")


def forecast_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training matrix: complete days with calendar and extra features."""
    eu = _eu(spark, data_dir)
    feat.check_features(eu, EXTRA_FEATURES)
    return feat.training_matrix(daily_feature_max(spark, data_dir), EXTRA_FEATURES)


def _horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    origin = series.last_observed_date(_eu(spark, data_dir), DATE_COLUMN, MEASURE_COLUMN)
    return series.future_dates(origin, HORIZON)


def future_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring matrix for the horizon with the training feature columns."""
    training = forecast_feature_matrix(spark, data_dir)
    numeric = [f for f in EXTRA_FEATURES if f not in feat.text_features(_eu(spark, data_dir), EXTRA_FEATURES)]
    return feat.future_matrix(training, _horizon(spark, data_dir), numeric)


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizon days with calendar fields, aligned to the training columns."""
    training = forecast_feature_matrix(spark, data_dir)
    scoring = feat.calendar_features(_horizon(spark, data_dir))
    return feat.align_features(scoring, training)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_VALID = "order_date IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)"
_MONEY = "CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE)"

TO_DAY_SQL = """
SELECT DISTINCT order_date, CAST(order_date AS DATE) AS ds FROM (
  SELECT order_date FROM apac_order_feed UNION ALL SELECT order_date FROM eu_order_feed
  UNION ALL SELECT order_date FROM us_order_feed) WHERE order_date IS NOT NULL
"""

DAILY_TOTALS_SQL = f"SELECT CAST(order_date AS DATE) AS ds, {_MONEY} AS y FROM eu_order_feed WHERE {_VALID} GROUP BY 1"

ORDER_BY_DATE_SQL = DAILY_TOTALS_SQL + " ORDER BY ds"

DAILY_FEATURE_MAX_SQL = f"""
SELECT CAST(order_date AS DATE) AS ds, {_MONEY} AS y,
       max(channel COLLATE "binary") AS channel, max(discount_pct) FILTER (WHERE NOT isnan(discount_pct)) AS discount_pct
FROM eu_order_feed WHERE {_VALID} GROUP BY 1
"""

LAST_OBSERVED_DATE_SQL = f"SELECT country, max(CAST(order_date AS DATE)) AS last_ds FROM eu_order_feed WHERE {_VALID} GROUP BY 1"

FUTURE_DATES_SQL = f"""
SELECT country, CAST(last_ds + INTERVAL (s) DAY AS DATE) AS ds
FROM ({LAST_OBSERVED_DATE_SQL}) CROSS JOIN range(1, 31) t(s)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT ds, y, CAST(isodow(ds) - 1 AS INTEGER) AS dayofweek, CAST(month(ds) AS INTEGER) AS month,
       CAST(year(ds) AS INTEGER) AS year, CAST(weekofyear(ds) AS INTEGER) AS weekofyear,
       CAST(dayofyear(ds) AS INTEGER) AS dayofyear, CAST(quarter(ds) AS INTEGER) AS quarter
FROM ({DAILY_TOTALS_SQL})
"""

SERIES_COVERAGE_SQL = f"""
SELECT country, min(ds) AS first_ds, max(ds) AS last_ds, CAST(count(*) AS BIGINT) AS observed_days,
       CAST(datediff('day', min(ds), max(ds)) + 1 - count(*) AS BIGINT) AS missing_days
FROM (SELECT DISTINCT country, CAST(order_date AS DATE) AS ds FROM eu_order_feed WHERE {_VALID})
GROUP BY country
"""

HOLIDAY_INDICATORS_SQL = f"""
WITH d AS (SELECT country, CAST(order_date AS DATE) AS ds, {_MONEY} AS y FROM eu_order_feed WHERE {_VALID} GROUP BY 1, 2),
h AS (SELECT country_code, holiday_date, string_agg(holiday_name, '; ' ORDER BY holiday_name COLLATE "binary") AS names
      FROM (SELECT DISTINCT country_code, holiday_date, holiday_name FROM holiday_calendar) GROUP BY 1, 2)
SELECT d.country, d.ds, d.y, CAST(CASE WHEN h.names IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
       h.names AS holiday_names
FROM d LEFT JOIN h ON d.country = h.country_code AND d.ds = h.holiday_date
"""
