"""Forecast models on planted signals.

The daily series here are generated for the tests: a trend with one break,
weekly and yearly cycles, a holiday spike and seeded noise.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from orderflow.operators import features as feat
from orderflow.operators import series
from orderflow.plans.forecasting import forecast_vs_actuals

START = np.datetime64("2021-01-01")


def planted(days=3 * 365, holiday=None, seed=7):
    rng = np.random.default_rng(seed)
    ds = START + np.arange(days)
    t = np.arange(days, dtype=float)
    trend = 100 + 0.05 * t + np.where(t > days * 0.6, 0.1 * (t - days * 0.6), 0)
    dow = ((ds - np.datetime64("1970-01-05")).astype(int)) % 7
    weekly = np.array([0, -5, -5, 0, 5, 20, -15])[dow]
    yearly = 10 * np.sin(2 * np.pi * t / 365.25)
    y = trend + weekly + yearly + rng.normal(0, 3, days)
    if holiday is not None:
        y[np.isin(ds, holiday)] += 60
    keep = rng.random(days) > 0.05  # a few days without sales
    return ds[keep], y[keep]


def test_a_series_with_a_null_key_meets_its_forecast(spark):
    day = dt.date(2024, 1, 1)
    actuals = spark.createDataFrame([(None, day, 5.0), ("a", day, 6.0)], "country string, ds date, y double")
    forecast = spark.createDataFrame(
        [(None, day, 4.0, 3.0, 5.0), ("b", day, 1.0, 0.0, 2.0)],
        "country string, forecast_date date, forecasted_sales double, forecast_lower_bound double, forecast_upper_bound double")
    rows = {r.country: (r.actual_sales, r.forecasted_sales) for r in forecast_vs_actuals(actuals, forecast, ["country"]).collect()}
    assert rows == {None: (5.0, 4.0), "a": (6.0, None), "b": (None, 1.0)}


def test_future_features_of_a_null_key_carry_forward(spark):
    days = [(None, dt.date(2024, 1, k), 1.0, float(k)) for k in (1, 2, 3)]
    training = feat.training_matrix(spark.createDataFrame(days, "country string, ds date, y double, discount_pct double"), ["discount_pct"], ["country"])
    horizon = spark.createDataFrame([(None, dt.date(2024, 1, 4)), (None, dt.date(2024, 1, 5))], "country string, ds date")
    known = spark.createDataFrame([(None, dt.date(2024, 1, 5), 9.0)], "country string, ds date, discount_pct double")
    rows = feat.future_matrix(training, horizon, ["discount_pct"], ["country"], known).orderBy("ds").collect()
    assert [r.discount_pct for r in rows] == [3.0, 9.0]
