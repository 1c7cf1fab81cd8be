"""Forecast publishing: labelled views, and failures that write nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderflow.plans import forecasting as publish
from orderflow.sinks.tables import ensure_layer, publish_view, write_overwrite


def test_view_keeps_description_label_and_order(spark, scratch):
    ensure_layer(spark, "pub_analytics", location=f"{scratch}/pub_analytics.db")
    rows = [(dt.date(2024, 1, 3), 3.0, None, None), (dt.date(2024, 1, 1), 1.0, None, None)]
    frame = spark.createDataFrame(rows, "forecast_date date, forecasted_sales double, "
                                        "forecast_lower_bound double, forecast_upper_bound double")
    write_overwrite(frame, "pub_analytics.regression_forecast_data")
    for _ in range(2):
        publish_view(spark, "pub_bi.v_regression_forecast", "pub_analytics.regression_forecast_data",
                     publish.FORECAST_COLUMNS, "forecast_date", "Sales forecast generated by RandomForest model",
                     {"model_type": "regression_randomforest"})
    details = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE EXTENDED pub_bi.v_regression_forecast").collect()}
    assert details["Comment"] == "Sales forecast generated by RandomForest model"
    assert "model_type=regression_randomforest" in details["Table Properties"]
    assert [r["forecast_date"] for r in spark.table("pub_bi.v_regression_forecast").collect()] == [
        dt.date(2024, 1, 1), dt.date(2024, 1, 3)]


def test_no_valid_history_fails_both_models_and_writes_nothing(spark, scratch):
    facts = spark.createDataFrame([(None, 1.0), ("2024-01-01", None)], "order_date string, total_amount double")
    ensure_layer(spark, "pub_empty_a", location=f"{scratch}/a.db")
    ensure_layer(spark, "pub_empty_b", location=f"{scratch}/b.db")
    report = publish.forecast_publish(spark, facts, analytics_layer="pub_empty_a", bi_layer="pub_empty_b")
    assert report.status == {"additive": "error", "regression": "error"}
    assert spark.catalog.listTables("pub_empty_a") == []


def test_two_fact_tables_publish_side_by_side_with_features(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(k) for k in range(120)]
    rows = [(str(d), 100.0 + 50 * (k % 2), float(k % 2), "web" if k % 3 else "store") for k, d in enumerate(days)]
    facts = spark.createDataFrame(rows, "order_date string, total_amount double, discount_pct double, channel string")
    planned = spark.createDataFrame([(days[-1] + dt.timedelta(k), float(k % 2)) for k in range(1, 11)], "ds date, discount_pct double")
    for shop, scale in (("north", 1), ("south", 10)):
        report = publish.forecast_publish(
            spark, facts.withColumn("total_amount", F.col("total_amount") * scale), periods=10, analytics_layer="pub_two_a", bi_layer="pub_two_b",
            additive_names=(f"{shop}_daily", f"v_{shop}_daily"), tree_names=(f"{shop}_trees", f"v_{shop}_trees"),
            features=["discount_pct", "channel"], known_features=planned)
        assert set(report.status.values()) == {"success"}, report.messages
    north, south = ([r.forecasted_sales for r in spark.table(f"pub_two_b.v_{shop}_trees").orderBy("forecast_date").collect()] for shop in ("north", "south"))
    assert len(north) == 10 and min(south) > 5 * max(north)
    assert min(north[::2]) > max(north[1::2])  # days with the planned discount sell more


def test_a_holiday_country_without_a_calendar_is_reported(spark):
    daily = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(k), float(k % 7)) for k in range(60)], "ds date, y double")
    done = publish.publish_additive_forecast(spark, daily, 5, None, "VD", "pub_hol_a", "pub_hol_b")
    assert "VD" in done.warnings[0]
    assert "holidays" not in str(spark.sql("DESCRIBE EXTENDED pub_hol_b.v_prophet_forecast").collect())
