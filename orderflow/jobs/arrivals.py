"""How late order lines arrive, to size the window in which daily totals still change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.columns import exact_sum
from orderflow.functions.dates import to_day
from orderflow.jobs.inputs import table

ARRIVALS = "order_arrivals"
LATE_DAYS = 20


def late_arrival_report(spark: SparkSession, data_dir: str, late_days: int = LATE_DAYS) -> DataFrame:
    """Per feed and order month: all lines, those that arrived late, their sales and the longest delay."""
    lines = table(spark, data_dir, ARRIVALS).filter(F.col("order_date").isNotNull())
    lines = lines.select("feed", "total_amount", to_day("order_date").alias("day"), F.to_date("arrived_at").alias("arrived"))
    lines = lines.withColumn("delay", F.date_diff("arrived", "day"))
    late = F.col("delay") >= late_days
    return lines.groupBy("feed", F.trunc("day", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(exact_sum(F.when(late, F.col("total_amount"))), F.lit(0.0)).alias("late_sales"),
        F.max("delay").alias("longest_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT feed, CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS order_month, count(*) AS order_lines,
       count(*) FILTER (delay >= 20) AS late_lines,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(28, 8))) FILTER (delay >= 20) AS DOUBLE), 0) AS late_sales,
       max(delay) AS longest_delay_days
FROM (SELECT *, date_diff('day', CAST(order_date AS DATE), CAST(arrived_at AS DATE)) AS delay FROM order_arrivals)
WHERE order_date IS NOT NULL
GROUP BY ALL
"""
