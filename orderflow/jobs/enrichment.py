"""Union and lookup jobs over the three order feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import exact_sum
from orderflow.functions.dates import to_day
from orderflow.jobs.inputs import (
    COUNTRY_LOOKUP,
    DATE_COLUMN,
    EU_FEED,
    MEASURE_COLUMN,
    PRODUCT_LOOKUP,
    country_spec,
    feeds,
    merged_feeds,
    product_spec,
    table,
)
from orderflow.operators import lookups
from orderflow.operators.quality import valid_history
from orderflow.operators.union import schema_report


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed rows stacked by exact column name."""
    return merged_feeds(spark, data_dir)


def union_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged column list of the feeds with resolved and source types."""
    return schema_report(spark, list(feeds(spark, data_dir).values()))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the merged feeds, in no defined order."""
    return merged_feeds(spark, data_dir).limit(10)


def lookup_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU order lines with country names (keys named differently)."""
    spec = country_spec(spark, data_dir)
    return lookups.lookup_join(table(spark, data_dir, EU_FEED), spec.lookup, spec.fact_key, spec.lookup_key, spec.suffix)


def lookup_join_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU order lines with product categories (shared key column)."""
    spec = product_spec(spark, data_dir)
    return lookups.lookup_join(table(spark, data_dir, EU_FEED), spec.lookup, spec.fact_key, spec.lookup_key, spec.suffix)


def enrich_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU order lines through the country then the product lookup, guarded."""
    result = lookups.enrich_guarded(
        table(spark, data_dir, EU_FEED), [country_spec(spark, data_dir), product_spec(spark, data_dir)]
    )
    return result.data


def enriched_facts(spark: SparkSession, data_dir: str) -> lookups.Enriched:
    """All feeds merged, then both lookups applied: the warehouse fact rows."""
    return lookups.enrich_guarded(
        merged_feeds(spark, data_dir), [country_spec(spark, data_dir), product_spec(spark, data_dir)]
    )


def _all_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [df.select("country", "product") for df in feeds(spark, data_dir).values()]
    return reduce(DataFrame.union, parts)


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact key values that match no lookup key, with their fact row counts."""
    facts = _all_fact_keys(spark, data_dir)
    return lookups.unmatched_keys(facts, table(spark, data_dir, COUNTRY_LOOKUP), "country", "country_code", "country").union(
        lookups.unmatched_keys(facts, table(spark, data_dir, PRODUCT_LOOKUP), "product", "product", "product")
    )


def lookup_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys listed more than once and the extra fact rows they add."""
    facts = _all_fact_keys(spark, data_dir)
    return lookups.fanout_keys(facts, table(spark, data_dir, COUNTRY_LOOKUP), "country", "country_code", "country").union(
        lookups.fanout_keys(facts, table(spark, data_dir, PRODUCT_LOOKUP), "product", "product", "product")
    )


def near_miss_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched fact keys that would match a lookup key once trimmed and case-folded."""
    facts = _all_fact_keys(spark, data_dir)
    return lookups.near_miss_keys(facts, table(spark, data_dir, COUNTRY_LOOKUP), "country", "country_code",
                                  "country").union(
        lookups.near_miss_keys(facts, table(spark, data_dir, PRODUCT_LOOKUP), "product", "product", "product")
    )


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, rows matched by each lookup, rows after both joins."""
    parts = [
        df.select(F.lit(name).alias("__source"), "country", "product") for name, df in feeds(spark, data_dir).items()
    ]
    facts = reduce(DataFrame.union, parts)
    return lookups.match_coverage(
        facts, "__source", table(spark, data_dir, COUNTRY_LOOKUP), table(spark, data_dir, PRODUCT_LOOKUP)
    )


def daily_totals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily EU sales per product category after the catalogue lookup."""
    enriched = lookup_join_shared(spark, data_dir)
    valid = valid_history(enriched, DATE_COLUMN, MEASURE_COLUMN)
    return valid.groupBy("category", to_day(DATE_COLUMN).alias("ds")).agg(exact_sum(MEASURE_COLUMN).alias("y"))


def daily_totals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales over all feeds per country code and looked-up name."""
    spec = country_spec(spark, data_dir)
    joined = lookups.lookup_join(merged_feeds(spark, data_dir), spec.lookup, spec.fact_key, spec.lookup_key, spec.suffix)
    valid = valid_history(joined, DATE_COLUMN, MEASURE_COLUMN)
    return valid.groupBy("country", "country_name", to_day(DATE_COLUMN).alias("ds")).agg(
        exact_sum(MEASURE_COLUMN).alias("y")
    )


def category_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales and lines without a country match, per category."""
    facts = enriched_facts(spark, data_dir).data
    return facts.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        exact_sum(MEASURE_COLUMN).alias("total_sales"),
        F.count_if(F.col("country_name").isNull()).cast("bigint").alias("unmatched_country_lines"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_MONEY = "CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE)"

UNION_BY_NAME_SQL = """
SELECT order_id, order_date, customer_name, country, region, product, quantity, price, total_amount, channel,
       CAST(NULL AS DOUBLE) AS item_total, CAST(NULL AS DOUBLE) AS discount_pct, CAST(NULL AS VARCHAR) AS coupon_code
FROM apac_order_feed
UNION ALL
SELECT order_id, order_date, customer_name, country, region, product, CAST(quantity AS VARCHAR), price,
       total_amount, channel, item_total, discount_pct, NULL
FROM eu_order_feed
UNION ALL
SELECT order_id, order_date, customer_name, country, region, product, CAST(quantity AS VARCHAR), price,
       total_amount, NULL, item_total, NULL, coupon_code
FROM us_order_feed
"""

LOOKUP_JOIN_KEYS_SQL = """
SELECT e.*, c.country_name, c.country_code, c.region AS region_country_lookup
FROM eu_order_feed e LEFT JOIN country_codes c ON e.country IS NOT DISTINCT FROM c.country_code
"""

LOOKUP_JOIN_SHARED_SQL = """
SELECT e.*, p.category, p.price AS price_product_lookup
FROM eu_order_feed e LEFT JOIN product_catalog p ON e.product IS NOT DISTINCT FROM p.product
"""

ENRICH_GUARDED_SQL = """
SELECT e.*, c.country_name, c.country_code, c.region AS region_country_lookup,
       p.category, p.price AS price_product_lookup
FROM eu_order_feed e
LEFT JOIN country_codes c ON e.country IS NOT DISTINCT FROM c.country_code
LEFT JOIN product_catalog p ON e.product IS NOT DISTINCT FROM p.product
"""

_FACT_KEYS_SQL = """
SELECT country, product FROM apac_order_feed
UNION ALL SELECT country, product FROM eu_order_feed
UNION ALL SELECT country, product FROM us_order_feed
"""

UNMATCHED_LOOKUP_KEYS_SQL = f"""
WITH facts AS ({_FACT_KEYS_SQL})
SELECT 'country' AS lookup, country AS key_value, CAST(count(*) AS BIGINT) AS fact_rows
FROM facts f WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.country_code IS NOT DISTINCT FROM f.country)
GROUP BY country
UNION ALL
SELECT 'product', product, CAST(count(*) AS BIGINT)
FROM facts f WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product IS NOT DISTINCT FROM f.product)
GROUP BY product
"""

LOOKUP_FANOUT_KEYS_SQL = f"""
WITH facts AS ({_FACT_KEYS_SQL}),
rep_c AS (SELECT country_code AS k, count(*) AS n FROM country_codes GROUP BY 1 HAVING count(*) > 1),
rep_p AS (SELECT product AS k, count(*) AS n FROM product_catalog GROUP BY 1 HAVING count(*) > 1)
SELECT 'country' AS lookup, r.k AS key_value, CAST(r.n AS BIGINT) AS lookup_rows,
       CAST((SELECT count(*) FROM facts f WHERE f.country IS NOT DISTINCT FROM r.k) AS BIGINT) AS fact_rows,
       CAST((SELECT count(*) FROM facts f WHERE f.country IS NOT DISTINCT FROM r.k) * (r.n - 1) AS BIGINT)
           AS extra_rows
FROM rep_c r
UNION ALL
SELECT 'product', r.k, CAST(r.n AS BIGINT),
       CAST((SELECT count(*) FROM facts f WHERE f.product IS NOT DISTINCT FROM r.k) AS BIGINT),
       CAST((SELECT count(*) FROM facts f WHERE f.product IS NOT DISTINCT FROM r.k) * (r.n - 1) AS BIGINT)
FROM rep_p r
"""

ENRICHMENT_COVERAGE_SQL = """
WITH facts AS (
  SELECT 'apac_order_feed' AS table_name, country, product FROM apac_order_feed
  UNION ALL SELECT 'eu_order_feed', country, product FROM eu_order_feed
  UNION ALL SELECT 'us_order_feed', country, product FROM us_order_feed),
cc AS (SELECT country_code AS k, count(*) AS n FROM country_codes GROUP BY 1),
pc AS (SELECT product AS k, count(*) AS n FROM product_catalog GROUP BY 1)
SELECT table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(cc.n) AS BIGINT) AS country_matched,
       CAST(count(pc.n) AS BIGINT) AS product_matched,
       CAST(sum(coalesce(cc.n, 1) * coalesce(pc.n, 1)) AS BIGINT) AS rows_enriched
FROM facts f
LEFT JOIN cc ON f.country IS NOT DISTINCT FROM cc.k
LEFT JOIN pc ON f.product IS NOT DISTINCT FROM pc.k
GROUP BY table_name
"""

DAILY_TOTALS_BY_CATEGORY_SQL = f"""
SELECT p.category, CAST(e.order_date AS DATE) AS ds, {_MONEY} AS y
FROM eu_order_feed e LEFT JOIN product_catalog p ON e.product IS NOT DISTINCT FROM p.product
WHERE e.order_date IS NOT NULL AND e.total_amount IS NOT NULL AND NOT isnan(e.total_amount)
GROUP BY 1, 2
"""

DAILY_TOTALS_BY_COUNTRY_SQL = f"""
WITH u AS (
  SELECT country, order_date, total_amount FROM apac_order_feed
  UNION ALL SELECT country, order_date, total_amount FROM eu_order_feed
  UNION ALL SELECT country, order_date, total_amount FROM us_order_feed)
SELECT u.country, c.country_name, CAST(u.order_date AS DATE) AS ds, {_MONEY} AS y
FROM u LEFT JOIN country_codes c ON u.country IS NOT DISTINCT FROM c.country_code
WHERE u.order_date IS NOT NULL AND u.total_amount IS NOT NULL AND NOT isnan(u.total_amount)
GROUP BY 1, 2, 3
"""

CATEGORY_SALES_SUMMARY_SQL = f"""
WITH u AS (
  SELECT country, product, total_amount FROM apac_order_feed
  UNION ALL SELECT country, product, total_amount FROM eu_order_feed
  UNION ALL SELECT country, product, total_amount FROM us_order_feed),
e AS (
  SELECT u.*, c.country_name, p.category FROM u
  LEFT JOIN country_codes c ON u.country IS NOT DISTINCT FROM c.country_code
  LEFT JOIN product_catalog p ON u.product IS NOT DISTINCT FROM p.product)
SELECT category, CAST(count(*) AS BIGINT) AS lines, {_MONEY} AS total_sales,
       CAST(count(*) FILTER (WHERE country_name IS NULL) AS BIGINT) AS unmatched_country_lines
FROM e GROUP BY category
"""

RAW_TO_WAREHOUSE_SQL = f"""
SELECT u.*, c.country_name, c.country_code, c.region AS region_country_lookup,
       p.category, p.price AS price_product_lookup
FROM ({UNION_BY_NAME_SQL}) u
LEFT JOIN country_codes c ON u.country IS NOT DISTINCT FROM c.country_code
LEFT JOIN product_catalog p ON u.product IS NOT DISTINCT FROM p.product
"""

NEAR_MISS_LOOKUP_KEYS_SQL = f"""
WITH facts AS ({_FACT_KEYS_SQL}),
miss_c AS (
  SELECT country AS key_value, count(*) AS fact_rows FROM facts f
  WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.country_code IS NOT DISTINCT FROM f.country)
  GROUP BY country),
miss_p AS (
  SELECT product AS key_value, count(*) AS fact_rows FROM facts f
  WHERE NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product IS NOT DISTINCT FROM f.product)
  GROUP BY product)
SELECT 'country' AS lookup, m.key_value, k.country_code AS lookup_key, CAST(m.fact_rows AS BIGINT) AS fact_rows
FROM miss_c m JOIN (SELECT DISTINCT country_code FROM country_codes WHERE country_code IS NOT NULL) k
  ON lower(trim(m.key_value)) = lower(trim(k.country_code))
UNION ALL
SELECT 'product', m.key_value, k.product, CAST(m.fact_rows AS BIGINT)
FROM miss_p m JOIN (SELECT DISTINCT product FROM product_catalog WHERE product IS NOT NULL) k
  ON lower(trim(m.key_value)) = lower(trim(k.product))
"""
