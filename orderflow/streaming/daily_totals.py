"""Running daily sales totals over a stream of order-line files.

Order lines arrive as Parquet files in a folder.  A stateful streaming
aggregate keeps one running total per day; there is no watermark, because a
line that arrives weeks late must still count toward its own day (the state
is one row per calendar day, so it stays small however long the stream
runs).  Each micro-batch emits the days it changed (update mode), and
``foreachBatch`` stores them as a version folder named after the batch id.
A replayed batch overwrites its own folder, so a restart neither loses nor
double-counts lines; progress lives in the checkpoint folder.

:func:`current_totals` reads the latest version of every day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.columns import exact_money
from orderflow.functions.dates import to_day


def daily_totals_stream(lines: DataFrame, date_column: str = "order_date", measure_column: str = "total_amount") -> DataFrame:
    """Streaming aggregate: ds and the running sum of the measure."""
    valid = lines.filter(
        F.col(date_column).isNotNull() & F.col(measure_column).isNotNull() & ~F.isnan(F.col(measure_column))
    )
    return valid.groupBy(to_day(date_column).alias("ds")).agg(
        F.sum(exact_money(measure_column)).alias("y_exact")
    )


def _store_versions(output_dir: str):
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.select("ds", F.col("y_exact").cast("double").alias("y")).write.mode("overwrite").parquet(
            f"{output_dir}/batch_id={batch_id}"
        )
    return store


def start_daily_totals(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_dir: str,
    date_column: str = "order_date",
    measure_column: str = "total_amount",
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) the running-totals stream over ``source_dir``.

    With ``available_now`` the query processes everything that has arrived
    and stops; run it again later to pick up new files from where it left.
    """
    lines = spark.readStream.schema(schema).parquet(source_dir)
    totals = daily_totals_stream(lines, date_column, measure_column)
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_store_versions(output_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest total of every day stored so far: ds, y."""
    versions = spark.read.parquet(output_dir)
    return versions.groupBy("ds").agg(F.max_by("y", "batch_id").alias("y"))
