"""Daily sales series: totals, feature maxima, origins, horizons, coverage.

A series is the rows of one value of ``keys`` (none means the whole table).
Every aggregate here is a partial-then-final hash aggregate on (keys, day), so
the shuffle carries at most one record per task and key-day, however skewed
the order lines are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import exact_sum
from orderflow.functions.dates import to_day
from orderflow.operators.quality import valid_history


class EmptyHistoryError(ValueError):
    """Raised when a series has no valid row to build from."""


def _keys(keys: list[str] | tuple[str, ...] | None) -> list[str]:
    return list(keys or [])


def daily_totals(
    df: DataFrame,
    date_column: str = "order_date",
    measure_column: str = "total_amount",
    keys: list[str] | None = None,
    features: list[str] | None = None,
    require_rows: bool = True,
) -> DataFrame:
    """Sum the measure per series and calendar day over valid rows.

    Output: keys, ds, y, then each feature's daily maximum under its own name
    (text compares by code point, so 'web ' > 'web' > 'Web').  Days without a
    valid row are absent.  With ``require_rows`` an input without any valid
    row raises :class:`EmptyHistoryError` instead of giving an empty result.
    """
    valid = valid_history(df, date_column, measure_column)
    if require_rows and valid.isEmpty():
        raise EmptyHistoryError(f"No rows with both {date_column!r} and {measure_column!r} present.")
    features = list(features or [])
    for name in features:
        if name not in df.columns:
            raise ValueError(f"Feature column {name!r} not found")
    aggs: list[Column] = [exact_sum(measure_column).alias("y")]
    aggs += [F.max(F.when(~F.isnan(F.col(f)), F.col(f)) if _is_floating(df, f) else F.col(f)).alias(f) for f in features]
    return valid.groupBy(*_keys(keys), to_day(date_column).alias("ds")).agg(*aggs)


def _is_floating(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


def last_observed_date(
    df: DataFrame,
    date_column: str = "order_date",
    measure_column: str = "total_amount",
    keys: list[str] | None = None,
) -> DataFrame:
    """Each series' latest day with a valid row: keys, last_ds."""
    valid = valid_history(df, date_column, measure_column)
    return valid.groupBy(*_keys(keys)).agg(F.max(to_day(date_column)).alias("last_ds"))


def future_dates(origins: DataFrame, periods: int = 30, keys: list[str] | None = None,
                 origin_column: str = "last_ds") -> DataFrame:
    """The ``periods`` days after each series' origin: keys, ds."""
    if periods < 0:
        raise ValueError("periods must not be negative")
    keys = _keys(keys)
    if periods == 0:
        return origins.select(*keys, F.col(origin_column).alias("ds")).limit(0)
    step = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("__step")
    return origins.select(*keys, F.col(origin_column), step).select(
        *keys, F.date_add(F.col(origin_column), F.col("__step")).alias("ds")
    )


def series_coverage(daily: DataFrame, keys: list[str]) -> DataFrame:
    """First and last day per series, observed days and days with no row."""
    return (
        daily.groupBy(*keys)
        .agg(F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("observed_days"))
        .withColumn("observed_days", F.col("observed_days").cast("bigint"))
        .withColumn(
            "missing_days",
            (F.datediff("last_ds", "first_ds") + 1 - F.col("observed_days")).cast("bigint"),
        )
    )


def holiday_table(holidays: DataFrame, country_column: str = "country_code",
                  date_column: str = "holiday_date", name_column: str = "holiday_name") -> DataFrame:
    """One row per (country, day) with its distinct holiday names joined by '; '."""
    return holidays.groupBy(
        F.col(country_column).alias("__country"), F.col(date_column).cast("date").alias("__day")
    ).agg(F.array_join(F.array_sort(F.collect_set(name_column)), "; ").alias("holiday_names"))


def mark_holidays(daily: DataFrame, holidays: DataFrame, country_key: str) -> DataFrame:
    """Add is_holiday (0/1) and holiday_names to a per-country daily series.

    The holiday calendar is a few hundred rows per country and year; it is
    reduced per (country, day) and broadcast after a size check.  A null
    country never matches.
    """
    from orderflow.operators.lookups import bounded_broadcast

    table = bounded_broadcast(holiday_table(holidays))
    cond = (daily[country_key] == table["__country"]) & (daily["ds"] == table["__day"])
    joined = daily.join(table, cond, "left")
    return joined.select(
        *[daily[c] for c in daily.columns],
        F.when(F.col("holiday_names").isNotNull(), 1).otherwise(0).cast("int").alias("is_holiday"),
        F.col("holiday_names"),
    )
