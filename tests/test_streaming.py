"""Running daily totals survive stops and restarts without loss or repeats."""

from __future__ import annotations

import os

from orderflow.streaming.daily_totals import current_totals, start_daily_totals

SCHEMA = "order_date string, total_amount double"


def test_restarts_count_late_lines_once(spark, scratch):
    source, checkpoint, output = (os.path.join(scratch, p) for p in ("src", "chk", "out"))
    batches = [
        [("2024-01-01", 1.0), ("2024-01-02", 2.0), (None, 5.0)],
        [("2024-01-03", 3.0), ("2024-01-01", 10.0)],  # a late line for the first day
        [("2024-01-02", float("nan")), ("2024-01-02", 0.5)],
    ]
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)
        start_daily_totals(spark, source, schema, checkpoint, output).awaitTermination()
    # Running again with nothing new changes nothing.
    start_daily_totals(spark, source, schema, checkpoint, output).awaitTermination()
    got = {str(r["ds"]): r["y"] for r in current_totals(spark, output).collect()}
    assert got == {"2024-01-01": 11.0, "2024-01-02": 2.5, "2024-01-03": 3.0}
