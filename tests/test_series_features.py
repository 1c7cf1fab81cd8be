"""Daily series, calendar fields, horizons and one-hot features."""

from __future__ import annotations

import datetime as dt

import pytest

from orderflow.operators import features as feat
from orderflow.operators import series

LINES = [
    ("2024-12-30", 10.0, "web", 1.0, "A"),
    ("2024-12-30", 5.0, "Web", None, "A"),
    ("2021-01-03", 2.0, "web ", 3.0, None),
    ("2021-01-03", 2.0, "web ", 3.0, None),
    (None, 100.0, "store", 9.0, "B"),
    ("2022-06-01", None, "store", 9.0, "B"),
    ("2022-06-01", -4.0, None, None, "B"),
]
SCHEMA = "order_date string, total_amount double, channel string, discount_pct double, country string"


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_daily_totals_and_feature_max(lines):
    daily = series.daily_totals(lines, features=["channel", "discount_pct"])
    got = {r["ds"]: (r["y"], r["channel"], r["discount_pct"]) for r in daily.collect()}
    assert got == {
        dt.date(2024, 12, 30): (15.0, "web", 1.0),
        dt.date(2021, 1, 3): (4.0, "web ", 3.0),
        dt.date(2022, 6, 1): (-4.0, None, None),
    }


def test_empty_history_is_an_error(spark):
    empty = spark.createDataFrame([(None, 1.0)], "order_date string, total_amount double")
    with pytest.raises(series.EmptyHistoryError):
        series.daily_totals(empty)


def test_calendar_edges(lines):
    cal = feat.calendar_features(series.daily_totals(lines))
    rows = {r["ds"]: r for r in cal.collect()}
    a, b = rows[dt.date(2024, 12, 30)], rows[dt.date(2021, 1, 3)]
    assert (a["dayofweek"], a["year"], a["weekofyear"], a["dayofyear"], a["quarter"]) == (0, 2024, 1, 365, 4)
    assert (b["dayofweek"], b["weekofyear"], b["month"]) == (6, 53, 1)


def test_future_dates_per_series_and_zero_horizon(lines):
    origins = series.last_observed_date(lines, keys=["country"])
    assert series.future_dates(origins, 0, keys=["country"]).count() == 0
    fut = series.future_dates(origins, 3, keys=["country"])
    by_key = {}
    for r in fut.collect():
        by_key.setdefault(r["country"], []).append(r["ds"])
    assert sorted(by_key["A"]) == [dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 2)]
    assert sorted(by_key[None]) == [dt.date(2021, 1, 4), dt.date(2021, 1, 5), dt.date(2021, 1, 6)]


def test_one_hot_keeps_case_and_spaces(lines):
    daily = series.daily_totals(lines, features=["channel", "discount_pct"])
    encoded = {r["ds"]: r["channel_onehot"] for r in feat.one_hot(daily, "channel").collect()}
    assert encoded[dt.date(2024, 12, 30)] == {"web": 1, "web ": 0}
    assert encoded[dt.date(2022, 6, 1)] == {"web": 0, "web ": 0}


def test_training_and_scoring_matrices_align(lines):
    daily = series.daily_totals(lines, features=["channel", "discount_pct"])
    training = feat.training_matrix(daily, ["channel", "discount_pct"])
    assert training.count() == 2
    horizon = series.future_dates(series.last_observed_date(lines), 2)
    scoring = feat.future_matrix(training, horizon, ["discount_pct"])
    assert scoring.columns == ["ds"] + feat.feature_columns(training)
    rows = scoring.collect()
    assert all(r["discount_pct"] == 1.0 for r in rows)
    assert all(set(r["channel_onehot"].values()) == {0} for r in rows)
    with pytest.raises(feat.FeatureError):
        feat.check_features(lines.withColumnRenamed("channel", "month"), ["month"])


def test_holiday_marks(spark, lines):
    daily = series.daily_totals(lines, keys=["country"])
    calendar = spark.createDataFrame(
        [("A", dt.date(2024, 12, 30), "Zeta Day"), ("A", dt.date(2024, 12, 30), "Alpha Day"),
         ("A", dt.date(2024, 12, 30), "Alpha Day")],
        "country_code string, holiday_date date, holiday_name string",
    )
    marked = {(r["country"], r["ds"]): (r["is_holiday"], r["holiday_names"])
              for r in series.mark_holidays(daily, calendar, "country").collect()}
    assert marked[("A", dt.date(2024, 12, 30))] == (1, "Alpha Day; Zeta Day")
    assert marked[(None, dt.date(2021, 1, 3))] == (0, None)
