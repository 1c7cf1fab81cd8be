"""Faults that must neither lose rows nor pass unnoticed. All values are made up for the tests."""

from __future__ import annotations

import os

import pytest

from orderflow.functions.columns import exact_sum
from orderflow.functions.dates import to_day
from orderflow.operators.lookups import lookup_join
from orderflow.session import _local_folder
from orderflow.sinks import tables


@pytest.mark.parametrize("amount", [1e21, float("inf")])
def test_an_amount_that_cannot_be_summed_exactly_fails(spark, amount):
    df = spark.createDataFrame([(amount,), (2.0,)], "y double")
    with pytest.raises(Exception, match="Cannot be summed exactly"):
        df.agg(exact_sum("y")).collect()
    assert spark.createDataFrame([(float("nan"),), (None,), (2.0,)], "y double").agg(exact_sum("y")).first()[0] == 2.0


@pytest.mark.parametrize("text", ["2024", "2024-06", "2024-06-05 junk", "2024-02-30"])
def test_text_that_names_no_day_fails(spark, text):
    with pytest.raises(Exception, match="Not a calendar day"):
        spark.createDataFrame([(text,)], "d string").select(to_day("d")).collect()


def test_an_append_that_would_lose_digits_is_refused(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_loss")
    tables.write_overwrite(spark.createDataFrame([(1,)], "n bigint"), "t_loss.whole")
    with pytest.raises(tables.WriteError, match="without loss"):
        tables.write_append(spark.createDataFrame([(2.5,)], "n double"), "t_loss.whole")
    assert spark.table("t_loss.whole").collect() == [(1,)]


@pytest.mark.parametrize("failing", [0, 1])
def test_a_failed_swap_keeps_the_old_table(spark, monkeypatch, failing):
    spark.sql("CREATE DATABASE IF NOT EXISTS t_swap")
    table = f"t_swap.kept{failing}"
    tables.write_overwrite(spark.createDataFrame([(1,)], "n int"), table)
    rename, calls = tables._rename, []

    def breaks_once(*args):
        calls.append(args)
        if len(calls) == failing + 1:
            raise RuntimeError("made to fail")
        rename(*args)

    monkeypatch.setattr(tables, "_rename", breaks_once)
    with pytest.raises(tables.WriteError, match="old table is kept"):
        tables.write_overwrite(spark.createDataFrame([(2,)], "n int"), table)
    assert spark.table(table).collect() == [(1,)]


def test_a_lookup_key_that_the_facts_have_gets_the_suffix(spark):
    facts = spark.createDataFrame([("x", "own")], "country string, country_code string")
    lookup = spark.createDataFrame([("x", "Xland")], "country_code string, country_name string")
    joined = lookup_join(facts, lookup, "country", "country_code", "_lookup")
    assert joined.first().asDict() == {"country": "x", "country_code": "own", "country_code_lookup": "x", "country_name": "Xland"}


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir is not set"):
        _local_folder("spark://somewhere:7077")
