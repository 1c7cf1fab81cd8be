"""Quality checks against pandas, and the table sinks' failure behaviour."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from orderflow.operators import quality
from orderflow.sinks import tables as sinks

ROWS = [
    (1, "a", 1.0), (1, "a", 1.0), (1, "a", 1.0), (2, None, 2.0), (2, None, 2.0),
    (3, "c", float("nan")), (4, "", 0.0), (5, "A", 1.0),
]
SCHEMA = "id bigint, s string, v double"


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _pandas():
    frame = pd.DataFrame(ROWS, columns=["id", "s", "v"])
    return frame


def test_cleaning_summary_matches_pandas(df):
    frame = _pandas()
    row = quality.cleaning_summary(df).first()
    clean = frame.dropna()
    assert row["rows_in"] == len(frame)
    assert row["null_rows_dropped"] == int(frame.isna().any(axis=1).sum())
    assert row["duplicate_rows_found"] == int(frame.duplicated().sum())
    assert row["duplicate_rows_dropped"] == int(clean.duplicated().sum())
    assert row["rows_out"] == len(clean.drop_duplicates())
    assert row["rows_in"] == row["rows_out"] + row["null_rows_dropped"] + row["duplicate_rows_dropped"]


def test_null_profile_counts_nan_not_empty_text(df):
    got = {r["column_name"]: r["null_count"] for r in quality.null_profile(df).collect()}
    assert got == {"s": 2, "v": 1}


def test_drops_are_idempotent(df):
    once = quality.drop_duplicate_rows(df)
    twice = quality.drop_duplicate_rows(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 3  # (1,a,1.0), (4,"",0.0), (5,A,1.0)


def test_gate_checks_nulls_before_repeats(spark, df):
    assert quality.quality_gate(df).message == quality.NULLS_MESSAGE
    repeats = spark.createDataFrame([(1, "a", 1.0), (1, "a", 1.0)], SCHEMA)
    assert quality.quality_gate(repeats).message == quality.DUPLICATES_MESSAGE
    clean = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    gate = quality.quality_gate(clean)
    assert gate.status == "success" and gate.data is clean


def test_approx_duplicates_within_one_percent(spark):
    base = spark.range(20000).selectExpr("id % 15000 as k", "cast(id % 15000 as string) as t")
    row = quality.approx_duplicate_count(base).first()
    assert row["rows"] == 20000
    assert math.isclose(row["duplicate_rows_estimate"], 5000, abs_tol=200)  # 1% of rows


def test_overwrite_keeps_old_table_on_empty_input(spark, df):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_sink")
    sinks.write_overwrite(df, "t_sink.target")
    result = sinks.write_overwrite(df.limit(0), "t_sink.target")
    assert not result.written
    assert spark.table("t_sink.target").count() == len(ROWS)
    other = spark.createDataFrame([("x",)], "only string")
    sinks.write_overwrite(other, "t_sink.target")
    assert spark.table("t_sink.target").columns == ["only"]
    assert not [t for t in spark.catalog.listTables("t_sink") if t.name.startswith("temp_")]


def test_append_creates_then_rejects_new_columns(spark, df):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_sink")
    spark.sql("DROP TABLE IF EXISTS t_sink.appended")
    sinks.write_append(df, "t_sink.appended")
    sinks.write_append(df, "t_sink.appended")
    assert spark.table("t_sink.appended").count() == 2 * len(ROWS)
    with pytest.raises(sinks.WriteError):
        sinks.write_append(df.selectExpr("*", "1 as extra"), "t_sink.appended")
    assert spark.table("t_sink.appended").count() == 2 * len(ROWS)


def test_if_empty_and_unknown_mode(spark, df):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_sink")
    spark.sql("DROP TABLE IF EXISTS t_sink.once")
    sinks.write_table(df, "t_sink.once", "WRITE_EMPTY")
    with pytest.raises(sinks.WriteError):
        sinks.write_table(df, "t_sink.once", "if_empty")
    with pytest.raises(ValueError):
        sinks.write_table(df, "t_sink.once", "upsert")


def test_append_rejects_a_type_the_target_cannot_hold(spark, df):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_sink")
    spark.sql("DROP TABLE IF EXISTS t_sink.typed")
    sinks.write_append(df, "t_sink.typed")
    text_ids = spark.createDataFrame([("not a number", "a", 1.0)], "id string, s string, v double")
    with pytest.raises(sinks.WriteError):
        sinks.write_append(text_ids, "t_sink.typed")
    assert spark.table("t_sink.typed").count() == len(ROWS)
