"""Union by exact name with resolved types, and null-safe lookup joins."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Row

from orderflow.operators import lookups


def test_lookup_join_null_safe_fanout_and_suffix(spark):
    facts = spark.createDataFrame(
        [("DE", "r1"), ("GB", "r2"), (None, "r3"), ("de", "r4"), ("DE", "r1")], "country string, region string"
    )
    lookup = spark.createDataFrame(
        [("Germany", "DE", "EU"), ("Deutschland", "DE", "EU"), ("Nowhere", None, None)],
        "country_name string, country_code string, region string",
    )
    out = lookups.lookup_join(facts, lookup, "country", "country_code", "_country_lookup")
    assert out.columns == ["country", "region", "country_name", "country_code", "region_country_lookup"]
    got = pd.DataFrame([r.asDict() for r in out.collect()])
    expected = pd.DataFrame([r.asDict() for r in facts.collect()]).merge(
        pd.DataFrame([r.asDict() for r in lookup.collect()]), left_on="country", right_on="country_code",
        how="left", suffixes=("", "_country_lookup"),
    )
    assert len(got) == len(expected) == 7
    key = ["country", "region", "country_name"]

    def norm(frame):
        return sorted(frame[key].astype(object).where(frame[key].notna(), "<null>").values.tolist())

    assert norm(got) == norm(expected)


def test_shared_key_kept_once(spark):
    facts = spark.createDataFrame([("p1", 1.0), ("p2", 2.0)], "product string, price double")
    catalog = spark.createDataFrame([("p1", "Toys", 9.0)], "product string, category string, price double")
    out = lookups.lookup_join(facts, catalog, "product", "product", "_product_lookup")
    assert out.columns == ["product", "price", "category", "price_product_lookup"]
    assert sorted(out.collect()) == sorted([Row("p1", 1.0, "Toys", 9.0), Row("p2", 2.0, None, None)])


def test_small_stored_lookup_is_broadcast(spark, scratch):
    facts = spark.range(1000).selectExpr("cast(id % 7 as string) as country")
    spark.createDataFrame([("1", "one")], "country_code string, country_name string").write.parquet(f"{scratch}/lookup")
    lookup = spark.read.parquet(f"{scratch}/lookup")
    plan = lookups.lookup_join(facts, lookup, "country", "country_code", "_l")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_guarded_enrichment_skips_unusable_lookups(spark):
    facts = spark.createDataFrame([("DE", "p1")], "country string, product string")
    empty = spark.createDataFrame([], "country_code string, country_name string")
    keyless = spark.createDataFrame([("x",)], "name string")
    specs = [
        lookups.LookupSpec("country", "country", "country_code", "_c", empty),
        lookups.LookupSpec("product", "product", "product", "_p", keyless),
        lookups.LookupSpec("missing", "product", "product", "_m", "no_such_db.no_such_table"),
    ]
    result = lookups.enrich_guarded(facts, specs)
    assert result.data.columns == ["country", "product"]
    assert len(result.warnings) == 3 and result.applied == []


def test_key_reports(spark):
    facts = spark.createDataFrame([("DE",), ("DE",), ("XX",), (None,)], "country string")
    lookup = spark.createDataFrame([("DE",), ("DE",), ("FR",)], "country_code string")
    unmatched = {(r["key_value"], r["fact_rows"]) for r in
                 lookups.unmatched_keys(facts, lookup, "country", "country_code", "country").collect()}
    assert unmatched == {("XX", 1), (None, 1)}
    fan = lookups.fanout_keys(facts, lookup, "country", "country_code", "country").collect()
    assert [(r["key_value"], r["lookup_rows"], r["fact_rows"], r["extra_rows"]) for r in fan] == [("DE", 2, 2, 2)]


def test_near_miss_keys_trim_and_fold_case(spark):
    facts = spark.createDataFrame([(" OQ",), ("oq",), ("OQ",), ("ZZ",), (None,)], "country string")
    lookup = spark.createDataFrame([("OQ",), (None,)], "country_code string")
    near = {(r["key_value"], r["lookup_key"], r["fact_rows"]) for r in
            lookups.near_miss_keys(facts, lookup, "country", "country_code", "country").collect()}
    assert near == {(" OQ", "OQ", 1), ("oq", "OQ", 1)}
