"""The whole flow, forecasts per feed and forecasts that know holidays. All orders are made up."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from orderflow.plans import forecasting

HEADER = "order_date,country,product,total_amount\n"
FIRST = dt.date(2024, 1, 1)


def _land(root: str, name: str, text: str) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


def _orders(days: range, country: str = "NR") -> str:
    return HEADER + "".join(f"{FIRST + dt.timedelta(day)},{country},lamp,{100 + 10 * (day % 7)}.5\n" for day in days)


def test_coming_holidays_raise_the_forecast(spark, caplog):
    def holiday(day):
        return day % 20 == 5

    daily = spark.createDataFrame(
        [(country, FIRST + dt.timedelta(day), 900.0 if country == "NR" and holiday(day) else 100.0)
         for country in ("NR", "XX", None) for day in range(200)], "country string, ds date, y double")
    calendar = spark.createDataFrame(
        [("NR", FIRST + dt.timedelta(day), "Fair") for day in range(240) if holiday(day)] * 2, "country_code string, holiday_date date, holiday_name string")
    rows = forecasting.holiday_tree_forecast(daily, calendar, "country").collect()
    assert len(rows) == 90
    marked = [row["forecasted_sales"] for row in rows if row["is_holiday"]]
    assert {row["country"] for row in rows if row["is_holiday"]} == {"NR"} and len(marked) == 2
    assert min(marked) > max(row["forecasted_sales"] for row in rows if not row["is_holiday"])
    assert "No holiday calendar for: None, XX." in caplog.text
