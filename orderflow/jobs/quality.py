"""Quality jobs over the order feeds: profiles, repeats, cleaning, the gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.jobs.inputs import DATE_COLUMN, EU_FEED, MEASURE_COLUMN, feeds, table
from orderflow.operators import quality


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The EU feed exactly as stored."""
    return table(spark, data_dir, EU_FEED)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null (or NaN) count of each EU feed column that has any."""
    return quality.null_profile(table(spark, data_dir, EU_FEED))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row repeats in the EU feed before cleaning."""
    return quality.duplicate_count(table(spark, data_dir, EU_FEED))


def approx_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of whole-row repeats in the EU feed."""
    return quality.approx_duplicate_count(table(spark, data_dir, EU_FEED))


def drop_null_rows(spark: SparkSession, data_dir: str, subset: list[str] | None = None) -> DataFrame:
    """EU feed rows with no null in ``subset`` (default every column)."""
    return quality.drop_null_rows(table(spark, data_dir, EU_FEED), subset)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete rows of the EU feed."""
    return quality.drop_duplicate_rows(table(spark, data_dir, EU_FEED))


def valid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """EU feed rows usable as sales history (date and amount present)."""
    return quality.valid_history(table(spark, data_dir, EU_FEED), DATE_COLUMN, MEASURE_COLUMN)


def _per_feed(spark: SparkSession, data_dir: str, build) -> DataFrame:
    parts = [build(df).select(F.lit(name).alias("table_name"), "*") for name, df in feeds(spark, data_dir).items()]
    return reduce(DataFrame.union, parts)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate verdict per feed: nulls first, then whole-row repeats."""
    verdicts = []
    for name, df in feeds(spark, data_dir).items():
        gate = quality.quality_gate(df)
        verdicts.append((name, gate.status, gate.message))
    return spark.createDataFrame(verdicts, "table_name string, status string, message string")


def clean_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows in, null drops, repeats found and dropped, rows out."""
    return _per_feed(spark, data_dir, quality.cleaning_summary)


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_EU_COLUMNS = ("order_id", "customer_name", "order_date", "country", "region", "product", "quantity",
               "price", "item_total", "total_amount", "channel", "discount_pct")
_EU_DOUBLES = ("price", "item_total", "total_amount", "discount_pct")


def _missing_sql(column: str) -> str:
    return f"({column} IS NULL OR isnan({column}))" if column in _EU_DOUBLES else f"({column} IS NULL)"


TABLE_SCAN_SQL = "SELECT * FROM eu_order_feed"

NULL_PROFILE_SQL = (
    "SELECT column_name, null_count FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS null_count "
        "FROM eu_order_feed"
        for c in _EU_COLUMNS
    )
    + "\n) WHERE null_count > 0"
)

DUPLICATE_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM eu_order_feed)) AS BIGINT) AS distinct_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM eu_order_feed)) AS BIGINT) AS duplicate_rows
FROM eu_order_feed
"""

DROP_NULL_ROWS_SQL = "SELECT * FROM eu_order_feed WHERE NOT (" + " OR ".join(_missing_sql(c) for c in _EU_COLUMNS) + ")"

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT * FROM ({DROP_NULL_ROWS_SQL})"

VALID_HISTORY_SQL = (
    "SELECT * FROM eu_order_feed WHERE order_date IS NOT NULL "
    "AND total_amount IS NOT NULL AND NOT isnan(total_amount)"
)


def _feed_rows_sql(feed: str, columns: list[str]) -> str:
    any_null = " OR ".join(f"({c} IS NULL)" for c in columns)
    return f"SELECT *, ({any_null}) AS has_null FROM {feed}"


# Columns of each feed, as stored, for the per-feed summaries.
FEED_COLUMNS = {
    "apac_order_feed": ["order_id", "order_date", "customer_name", "country", "region", "product", "quantity",
                        "price", "total_amount", "channel"],
    "eu_order_feed": list(_EU_COLUMNS),
    "us_order_feed": ["order_id", "order_date", "customer_name", "country", "region", "product", "quantity",
                      "price", "item_total", "total_amount", "coupon_code"],
}


def _groups_sql(feed: str) -> str:
    cols = FEED_COLUMNS[feed]
    flagged = _feed_rows_sql(feed, cols)
    return f"SELECT {', '.join(cols)}, bool_or(has_null) AS has_null, count(*) AS n FROM ({flagged}) GROUP BY ALL"


CLEAN_FEED_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS table_name,
       CAST(sum(n) AS BIGINT) AS rows_in,
       CAST(coalesce(sum(n) FILTER (WHERE has_null), 0) AS BIGINT) AS null_rows_dropped,
       CAST(sum(n) - count(*) AS BIGINT) AS duplicate_rows_found,
       CAST(coalesce(sum(n) FILTER (WHERE NOT has_null), 0) - count(*) FILTER (WHERE NOT has_null) AS BIGINT)
           AS duplicate_rows_dropped,
       CAST(count(*) FILTER (WHERE NOT has_null) AS BIGINT) AS rows_out
FROM ({_groups_sql(feed)})"""
    for feed in FEED_COLUMNS
)

QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS table_name,
       CASE WHEN bool_or(has_null) OR max(n) > 1 THEN 'error' ELSE 'success' END AS status,
       CASE WHEN bool_or(has_null) THEN 'Data contains null values.'
            WHEN max(n) > 1 THEN 'Data contains duplicate rows.' END AS message
FROM ({_groups_sql(feed)})"""
    for feed in FEED_COLUMNS
)
