"""Names and loaders of the input tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.lookups import LookupSpec
from orderflow.operators.union import union_by_name
from orderflow.sources.tables import read_parquet_table

# The three regional order feeds, in table-name order.
FEEDS = ("apac_order_feed", "eu_order_feed", "us_order_feed")
EU_FEED = "eu_order_feed"
COUNTRY_LOOKUP = "country_codes"
PRODUCT_LOOKUP = "product_catalog"
HOLIDAYS = "holiday_calendar"
LANDED_FILES = "landed_files"

DATE_COLUMN = "order_date"
MEASURE_COLUMN = "total_amount"
HORIZON = 30


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, name)


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in FEEDS}


def merged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_by_name(list(feeds(spark, data_dir).values()))


def country_spec(spark: SparkSession, data_dir: str) -> LookupSpec:
    return LookupSpec("country", "country", "country_code", "_country_lookup",
                      table(spark, data_dir, COUNTRY_LOOKUP))


def product_spec(spark: SparkSession, data_dir: str) -> LookupSpec:
    return LookupSpec("product", "product", "product", "_product_lookup",
                      table(spark, data_dir, PRODUCT_LOOKUP))
