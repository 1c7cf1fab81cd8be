"""Forecast plans: holdout evaluation, holidays, publishing and the report data."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.columns import null_safe_join
from orderflow.functions.dates import CALENDAR_FIELDS
from orderflow.operators import features as feat
from orderflow.operators import series
from orderflow.operators.additive import AdditiveSettings, additive_forecast
from orderflow.operators.trees import model_kind, tree_forecast
from orderflow.sinks.tables import ensure_layer, publish_view, qualified, write_overwrite

log = logging.getLogger(__name__)

FORECAST_COLUMNS = ["forecast_date", "forecasted_sales", "forecast_lower_bound", "forecast_upper_bound"]

WARNED_SERIES = 50  # series that one warning names

# Default output names: tables in the analytics layer, views in the bi layer.
ADDITIVE_TABLE = "prophet_forecast_data"
ADDITIVE_VIEW = "v_prophet_forecast"
REGRESSION_TABLE = "regression_forecast_data"
REGRESSION_VIEW = "v_regression_forecast"


def country_holidays(calendar: DataFrame, country: str) -> tuple[dict[str, list], list[str]]:
    """Holiday name -> distinct dates for one country, plus warnings.

    The calendar of one country is a few hundred rows at most, so it is
    brought to the driver and shipped with the model function.
    """
    rows = (
        calendar.filter(F.col("country_code") == country)
        .select("holiday_name", F.col("holiday_date").cast("date").alias("d"))
        .distinct()
        .collect()
    )
    holidays: dict[str, list] = {}
    for r in rows:
        holidays.setdefault(r["holiday_name"], []).append(r["d"])
    warnings = [] if holidays else [f"No holidays found for country {country!r}; fitted without holiday effects."]
    return holidays, warnings


def project_forecast(df: DataFrame, date_column: str = "ds", mean: str = "yhat",
                     lower: str | None = "yhat_lower", upper: str | None = "yhat_upper") -> DataFrame:
    """Model output in the fixed forecast schema; missing bounds are null."""
    def bound(name):
        return (F.col(name) if name else F.lit(None)).cast("double")
    return df.select(
        F.col(date_column).cast("date").alias("forecast_date"),
        F.col(mean).cast("double").alias("forecasted_sales"),
        bound(lower).alias("forecast_lower_bound"),
        bound(upper).alias("forecast_upper_bound"),
    )


def holdout_error(daily: DataFrame, holdout_days: int = 30, seed: int = 42) -> DataFrame:
    """MAE per model on the last ``holdout_days`` observed days.

    Each model is fitted on the earlier days only and predicts the held-out
    days; the cut-off is the first held-out day, found by a top-k.
    """
    cutoff = daily.orderBy(F.col("ds").desc()).limit(holdout_days).agg(F.min("ds").alias("c")).first()["c"]
    train = daily.filter(F.col("ds") < F.lit(cutoff))
    test = daily.filter(F.col("ds") >= F.lit(cutoff))
    last_train = train.agg(F.max("ds")).first()[0]
    last_test = test.agg(F.max("ds")).first()[0]
    span = (last_test - last_train).days
    additive = additive_forecast(train, settings=AdditiveSettings(periods=span, seed=seed)).select(
        F.lit("additive").alias("model"), F.col("forecast_date").alias("ds"), F.col("forecasted_sales").alias("yhat")
    )
    scoring = feat.calendar_features(test.select("ds"))
    training = feat.calendar_features(train)
    trees = []
    for name, kind in (("random_forest", "RandomForest"), ("boosted", "XGBoost")):
        trees.append(
            tree_forecast(training, scoring, list(CALENDAR_FIELDS), kind, seed=seed).select(
                F.lit(name).alias("model"), F.col("forecast_date").alias("ds"), F.col("forecasted_sales").alias("yhat")
            )
        )
    predictions = additive.unionByName(trees[0]).unionByName(trees[1])
    scored = test.join(predictions, "ds")
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.avg("y").alias("mean_actual"),
    )


@dataclass
class PublishReport:
    results: dict[str, DataFrame] = field(default_factory=dict)
    status: dict[str, str] = field(default_factory=dict)
    messages: dict[str, str] = field(default_factory=dict)


@dataclass
class Published:
    """One published forecast: its table (re-read) and any warnings."""

    table: str
    view: str
    data: DataFrame
    warnings: list[str] = field(default_factory=list)


def publish_forecast(spark: SparkSession, result: DataFrame, table: str, view: str,
                     description: str, labels: dict[str, str]) -> DataFrame:
    """Overwrite a forecast table and replace its described, labelled view."""
    for name in (table, view):
        if "." in name:
            ensure_layer(spark, name.rsplit(".", 1)[0])
    written = write_overwrite(result.select(*FORECAST_COLUMNS), table)
    if not written.written:
        raise ValueError(f"Forecast for {table} is empty; nothing published.")
    publish_view(spark, view, table, FORECAST_COLUMNS, "forecast_date", description, labels)
    return spark.table(qualified(table))


def publish_additive_forecast(
    spark: SparkSession,
    daily: DataFrame,
    periods: int = 30,
    holiday_calendar: DataFrame | None = None,
    holiday_country: str | None = None,
    analytics_layer: str = "analytics",
    bi_layer: str = "bi",
    names: tuple[str, str] = (ADDITIVE_TABLE, ADDITIVE_VIEW),
) -> Published:
    """Fit the additive model to a daily series and publish table and view.

    With ``holiday_country`` each holiday of that country adds an effect; a
    country without holidays is fitted without them, with a warning.  The
    view's description names the country whose holidays were used.  ``names``
    are the table's and the view's.
    """
    warnings: list[str] = []
    holidays: dict[str, list] = {}
    if holiday_country is not None:
        if holiday_calendar is None:
            warnings = [f"No holiday calendar given for country {holiday_country!r}; fitted without holiday effects."]
        else:
            holidays, warnings = country_holidays(holiday_calendar, holiday_country)
        for message in warnings:
            log.warning(message)
    result = additive_forecast(daily, settings=AdditiveSettings(periods=periods), holidays=holidays)
    description = "Sales forecast generated by the additive trend and seasonality model"
    if holidays:
        description += f" with public holidays of {holiday_country}"
    table, view = f"{analytics_layer}.{names[0]}", f"{bi_layer}.{names[1]}"
    data = publish_forecast(spark, result, table, view, description, {"data_source": "prophet_forecast"})
    return Published(table, view, data, warnings)


def publish_tree_forecast(
    spark: SparkSession,
    daily: DataFrame,
    model_type: str = "RandomForest",
    periods: int = 30,
    analytics_layer: str = "analytics",
    bi_layer: str = "bi",
    names: tuple[str, str] = (REGRESSION_TABLE, REGRESSION_VIEW),
    features: list[str] | None = None,
    known_features: DataFrame | None = None,
) -> Published:
    """Fit a tree ensemble (RandomForest or XGBoost, any case) and publish it.

    ``features`` are columns of ``daily`` to use beside the calendar, and
    ``known_features`` their planned values (see :func:`daily_tree_forecast`).
    """
    kind = model_kind(model_type)
    result = daily_tree_forecast(daily, kind, periods, features=features, known_features=known_features)
    label = "regression_randomforest" if kind == "RandomForest" else "regression_xgboost"
    table, view = f"{analytics_layer}.{names[0]}", f"{bi_layer}.{names[1]}"
    data = publish_forecast(spark, result, table, view, f"Sales forecast generated by {kind} model",
                            {"model_type": label})
    return Published(table, view, data)


def forecast_publish(
    spark: SparkSession,
    facts: DataFrame,
    date_column: str = "order_date",
    sales_column: str = "total_amount",
    periods: int = 30,
    model_type: str = "RandomForest",
    holiday_calendar: DataFrame | None = None,
    holiday_country: str | None = None,
    analytics_layer: str = "analytics",
    bi_layer: str = "bi",
    additive_names: tuple[str, str] = (ADDITIVE_TABLE, ADDITIVE_VIEW),
    tree_names: tuple[str, str] = (REGRESSION_TABLE, REGRESSION_VIEW),
    features: list[str] | None = None,
    known_features: DataFrame | None = None,
) -> PublishReport:
    """Publish an additive and a tree forecast, each as a table and a view.

    The daily series is built once and kept.  A model that fails (including
    for want of any valid history) writes nothing and is reported; the other
    is still published.  Give each fact table its own (table, view) names to
    keep their forecasts side by side.  ``features`` are fact columns that the
    tree model uses beside the calendar, by their daily maximum.
    """
    model_kind(model_type)
    feat.check_features(facts, list(features or []))
    ensure_layer(spark, analytics_layer)
    ensure_layer(spark, bi_layer)
    report = PublishReport()
    try:
        daily = series.daily_totals(facts, date_column, sales_column, features=features).persist()
    except series.EmptyHistoryError as exc:
        for model in ("additive", "regression"):
            report.status[model] = "error"
            report.messages[model] = str(exc)
        return report
    steps = {
        "additive": lambda: publish_additive_forecast(
            spark, daily.select("ds", "y"), periods, holiday_calendar, holiday_country, analytics_layer, bi_layer, additive_names),
        "regression": lambda: publish_tree_forecast(
            spark, daily, model_type, periods, analytics_layer, bi_layer, tree_names, features, known_features),
    }
    try:
        for model, step in steps.items():
            try:
                published = step()
                report.results[model] = published.data
                report.status[model] = "success"
                report.messages[model] = " ".join(published.warnings) or f"Published {published.table}."
            except Exception as exc:  # a failed model is reported, the other still runs
                report.status[model] = "error"
                report.messages[model] = f"{type(exc).__name__}: {exc}"
                log.warning("Forecast model %s failed: %s", model, exc)
    finally:
        daily.unpersist()
    return report


def daily_tree_forecast(daily: DataFrame, model_type: str, periods: int = 30, keys: list[str] | None = None,
                        features: list[str] | None = None, known_features: DataFrame | None = None) -> DataFrame:
    """Tree forecast of daily series from calendar fields, series keys and extra features.

    ``known_features`` (keys, ds, features) holds values planned for the horizon.
    Elsewhere a numeric feature keeps its last value and a text feature has none.
    """
    keys, features = list(keys or []), list(features or [])
    horizon = series.future_dates(daily.groupBy(*keys).agg(F.max("ds").alias("last_ds")), periods, keys)
    if not features:
        training = feat.calendar_features(daily.select(*keys, "ds", "y"))
        return tree_forecast(training, feat.calendar_features(horizon), list(CALENDAR_FIELDS), model_type, keys)
    training = feat.training_matrix(daily, features, keys)
    if training.isEmpty():
        raise ValueError("No complete training day: every day misses a feature.")
    numeric = [f for f in features if f not in feat.text_features(daily, features)]
    scoring = feat.future_matrix(training, horizon, numeric, keys, known_features)
    return tree_forecast(training, scoring, feat.feature_columns(training, keys), model_type, keys)


def report_extract(spark: SparkSession, table: str) -> DataFrame:
    """A published forecast table in date order, for the report chart."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"Forecast table {table} does not exist.")
    return spark.table(qualified(table)).select(*FORECAST_COLUMNS).orderBy("forecast_date")


def forecast_vs_actuals(actuals: DataFrame, forecast: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Actual daily sales beside the forecast and its band, by date."""
    keys = list(keys or [])
    a = actuals.select(*keys, "ds", F.col("y").alias("actual_sales"))
    f = forecast.select(*keys, F.col("forecast_date").alias("ds"), "forecasted_sales", "forecast_lower_bound",
                        "forecast_upper_bound")
    joined = null_safe_join(a, f, [*keys, "ds"], "full")
    return joined.select(*keys, "ds", "actual_sales", "forecasted_sales", "forecast_lower_bound",
                         "forecast_upper_bound").orderBy(*keys, "ds")


def forecasts_beside_actuals(actuals: DataFrame, additive: DataFrame, regression: DataFrame) -> DataFrame:
    """Per day: actual sales, the additive forecast with its bounds, and the tree forecast."""
    known = forecast_vs_actuals(actuals, additive).select(
        F.col("ds").alias("forecast_date"), "actual_sales", F.col("forecasted_sales").alias("additive_forecast"),
        F.col("forecast_lower_bound").alias("lower_bound"), F.col("forecast_upper_bound").alias("upper_bound"),
    )
    trees = regression.select("forecast_date", F.col("forecasted_sales").alias("regression_forecast"))
    return known.join(trees, "forecast_date", "full").orderBy("forecast_date")


@dataclass(frozen=True)
class FeedForecast:
    """A feed to forecast on its own: its rows, the names to publish under, and extra features for the trees."""

    facts: DataFrame
    additive_names: tuple[str, str]
    tree_names: tuple[str, str]
    features: tuple[str, ...] = ()


def publish_per_feed(
    spark: SparkSession,
    feeds: dict[str, FeedForecast],
    periods: int = 30,
    analytics_layer: str = "analytics",
    bi_layer: str = "bi",
) -> dict[str, PublishReport]:
    """Publish both forecasts of every feed under its own table and view names.

    Returns each feed's report. A feed that cannot be forecast does not stop the others.
    """
    reports = {}
    for name, feed in feeds.items():
        try:
            reports[name] = forecast_publish(
                spark, feed.facts, periods=periods, analytics_layer=analytics_layer, bi_layer=bi_layer,
                additive_names=feed.additive_names, tree_names=feed.tree_names, features=list(feed.features))
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            log.warning("Feed %s was not forecast: %s", name, message)
            reports[name] = PublishReport(status=dict.fromkeys(("additive", "regression"), "error"),
                                          messages=dict.fromkeys(("additive", "regression"), message))
    return reports


def holiday_tree_forecast(daily: DataFrame, calendar: DataFrame, key: str, periods: int = 30) -> DataFrame:
    """Forecast every series with one forest that knows each one's past and coming public holidays.

    ``daily`` holds ``key``, whose values are the calendar's country codes, ds and y. Series
    without a calendar get no holidays, with a warning.
    """
    missing = daily.select(key).distinct().join(calendar, F.col(key) == F.col("country_code"), "left_anti")
    names = [str(row[0]) for row in missing.orderBy(key).limit(WARNED_SERIES + 1).collect()]
    if names:
        more = ", and more" if len(names) > WARNED_SERIES else ""
        log.warning("No holiday calendar for: %s%s.", ", ".join(names[:WARNED_SERIES]), more)
    coming = series.future_dates(daily.groupBy(key).agg(F.max("ds").alias("last_ds")), periods, [key])
    past, known = (series.mark_holidays(days, calendar, key) for days in (daily, coming))
    forecast = daily_tree_forecast(past.select(key, "ds", "y", "is_holiday"), "RandomForest", periods, [key], ["is_holiday"], known.select(key, "ds", "is_holiday"))
    dated = known.select(key, F.col("ds").alias("forecast_date"), "is_holiday")
    return null_safe_join(forecast, dated, [key, "forecast_date"]).select(key, "forecast_date", "is_holiday", "forecasted_sales")


def _null_safe_on(left: DataFrame, right: DataFrame, columns: list[str]):
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def holdout_error_by_series(daily: DataFrame, keys: list[str], holdout_days: int = 30, seed: int = 42) -> DataFrame:
    """Per series and model: MAE on the series' last ``holdout_days`` days.

    Each series' last observed days are held out (a window per series).  The
    additive model is fitted per series on the earlier days; the random
    forest is one pooled model over all series with the key as a feature.
    ``baseline_mae`` is the error of predicting the series' training mean.
    A series with no day before its held-out days gives no rows, and one with
    fewer than two such days gets no additive row.
    """
    if not keys:
        raise ValueError("holdout_error_by_series needs series keys; use holdout_error for one series.")
    latest = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    ranked = daily.withColumn("__rank", F.row_number().over(latest))
    train = ranked.filter(F.col("__rank") > holdout_days).drop("__rank")
    test = ranked.filter(F.col("__rank") <= holdout_days).drop("__rank")
    gaps = null_safe_join(
        train.groupBy(*keys).agg(F.max("ds").alias("__last")), test.groupBy(*keys).agg(F.max("ds").alias("__end")), keys
    )
    span = gaps.agg(F.max(F.datediff("__end", "__last"))).first()[0] or 1
    additive = additive_forecast(train, keys, AdditiveSettings(periods=int(span), seed=seed), skip_short=True).select(
        *keys, F.lit("additive").alias("model"), F.col("forecast_date").alias("ds"),
        F.col("forecasted_sales").alias("yhat"),
    )
    forest = tree_forecast(
        feat.calendar_features(train), feat.calendar_features(test.select(*keys, "ds")), list(CALENDAR_FIELDS),
        "RandomForest", keys, seed=seed,
    ).select(*keys, F.lit("random_forest").alias("model"), F.col("forecast_date").alias("ds"),
             F.col("forecasted_sales").alias("yhat"))
    predictions = additive.unionByName(forest)
    scored = test.join(predictions, _null_safe_on(test, predictions, keys + ["ds"])).select(
        *[test[k] for k in keys], "model", "y", "yhat"
    )
    errors = scored.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.avg("y").alias("mean_actual"),
    )
    means = train.groupBy(*keys).agg(F.avg("y").alias("__mean"))
    base = test.join(means, _null_safe_on(test, means, keys)).select(
        *[test[k] for k in keys], F.abs(F.col("y") - F.col("__mean")).alias("__err")
    ).groupBy(*keys).agg(F.avg("__err").alias("baseline_mae"))
    return errors.join(base, _null_safe_on(errors, base, keys)).select(
        *[errors[k] for k in keys], "model", "days", "mae", "mean_actual", "baseline_mae"
    )
