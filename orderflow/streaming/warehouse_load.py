"""Keep a warehouse fact table current as order files land.

A streaming source hands over each new CSV object once. Its lines are parsed and cleaned as in
the folder ingest, joined to the lookups as in the full warehouse load, and appended to the fact
table. Nothing already there is read or written again.

Every load writes its facts, then its log, each into a partition numbered one above the last
logged. So whatever a failed load left is replaced by the next, and an object counts as loaded once
it is logged. Those are passed over, so neither a repeated batch nor a new checkpoint loads
anything twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.lookups import LookupSpec, enrich_guarded
from orderflow.plans import ingest
from orderflow.session import stored
from orderflow.sinks.tables import BATCH_COLUMN, qualified, write_batch
from orderflow.sources.landing import classify, qualified_root, relative_path, watch_objects

log = logging.getLogger(__name__)

ORDER_COLUMNS = {
    "order_id": "bigint", "customer_name": "string", "order_date": "string", "country": "string", "region": "string",
    "product": "string", "quantity": "double", "price": "double", "item_total": "double", "total_amount": "double",
    "coupon_code": "string",
}
# The types that a file's column may have to be read as a fact column without loss.
READABLE = {"bigint": ("bigint",), "double": ("double", "bigint"), "boolean": ("boolean",), "string": ("string", "bigint", "double", "boolean")}


def start_warehouse_load(
    spark: SparkSession,
    root: str,
    checkpoint_dir: str,
    table: str,
    log_table: str,
    lookups: list[LookupSpec],
    columns: dict[str, str] = ORDER_COLUMNS,
    exclude: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start, or resume, loading new CSV objects under ``root`` into ``table``.

    ``columns`` names the facts' columns and types; a file may lack some. A file with other
    columns, or with values that a column cannot hold, is logged and not loaded. ``exclude`` is a
    regular expression for paths to leave out, such as those of lookup files. An unusable lookup
    stops the query before anything is appended.

    ``log_table`` gets one row per object: rows read, skipped as too long, dropped as incomplete
    or repeated, and appended, with a message.
    """
    base = qualified_root(spark, root)
    writer = watch_objects(spark, base).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        load_batch(base, table, log_table, lookups, columns, exclude)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def load_batch(
    root: str, table: str, log_table: str, lookups: list[LookupSpec], columns: dict[str, str], exclude: str | None,
) -> Callable[[DataFrame, int], None]:
    """The step that parses, enriches and appends one batch of objects."""

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        objects = batch.select(
            relative_path(F.col("path"), root).alias("object_path"), F.col("length").alias("size"),
            F.col("modificationTime").alias("modified_at"), F.decode("content", "UTF-8").alias("body"),
        )
        if exclude:
            objects = objects.filter(~F.rlike("object_path", F.lit(exclude)))
        listed, number = objects.drop("body"), 0
        if spark.catalog.tableExists(log_table):
            done = spark.table(qualified(log_table))
            number = (done.agg(F.max(BATCH_COLUMN)).first()[0] or 0) + 1
            listed = listed.join(done, "object_path", "left_anti")
        listed = stored(listed, "new-objects")
        if listed.isEmpty():
            return
        bodies = objects.select("object_path", "body").join(listed, "object_path", "left_semi")
        parsed = ingest.parse_objects(root, classify(listed), bodies)
        layout = stored(_layout(parsed.column_types, columns), "file-columns")
        # Joined by a shuffle: with a layout for each of very many files, a broadcast would load the driver.
        usable = layout.filter("problem is null").hint("shuffle_hash")
        facts = _as_facts(parsed.cleaned.join(usable, "object_path"), columns)
        enriched = enrich_guarded(facts, lookups)
        if enriched.warnings:
            raise RuntimeError(f"Nothing loaded into {table}: {' '.join(enriched.warnings)}")
        write_batch(enriched.data, table, number)
        appended = spark.table(qualified(table)).filter(F.col(BATCH_COLUMN) == number)
        write_batch(_load_log(parsed, layout, appended), log_table, number)
        parsed.release()
        _warn(spark.table(qualified(log_table)).filter(F.col(BATCH_COLUMN) == number), number)

    return load


def _layout(column_types: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Per object: where each column stands in its rows, and what keeps it from being loaded."""
    readable = F.create_map(*[part for name, kind in columns.items() for part in (F.lit(name), F.array(*map(F.lit, READABLE[kind])))])
    empty = F.col("value_count") == 0
    fits = F.coalesce(F.array_contains(readable[F.col("column_name")], F.col("data_type")) | empty & readable[F.col("column_name")].isNotNull(), F.lit(False))
    unfit = F.array_sort(F.collect_list(F.when(~fits, F.concat_ws(" ", "column_name", "data_type"))))
    return column_types.groupBy("object_path").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("places"),
        F.when(F.size(unfit) > 0, F.concat(F.lit("Not loaded; the facts have no place for: "), F.array_join(unfit, ", "), F.lit("."))).alias("problem"),
    )


def _as_facts(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    return rows.select("object_path", *[
        F.get("row", F.col("places")[name] - 1).cast(kind).alias(name) for name, kind in columns.items()
    ])


def _load_log(parsed: ingest.ParsedLanding, layout: DataFrame, appended: DataFrame) -> DataFrame:
    skipped = parsed.bad.groupBy("object_path").agg(F.count(F.lit(1)).alias("long_rows_skipped"))
    loaded = appended.groupBy("object_path").agg(F.count(F.lit(1)).alias("rows_appended"))
    joined = parsed.objects.select("object_path").join(parsed.split.select("object_path", "parse_error"), "object_path", "left")
    for part in (parsed.stats.drop("rows_loaded"), skipped, loaded, layout.select("object_path", "problem")):
        joined = joined.join(part, "object_path", "left")
    message = F.concat_ws(
        " ", "problem", F.when(F.col("parse_error"), "Not loaded; a quoted field is never closed."),
        F.when(F.col("long_rows_skipped") > 0, F.format_string("Skipped %d rows with more fields than the header.", "long_rows_skipped")),
    )
    counts = ("rows_read", "long_rows_skipped", "null_rows_dropped", "duplicate_rows_dropped", "rows_appended")
    return joined.select("object_path", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts],
                         F.when(message == "", "OK").otherwise(message).alias("message"))


def _warn(entries: DataFrame, number: int) -> None:
    refused = F.count_if(F.col("message").startswith("Not loaded"))
    found = entries.agg(F.sum("long_rows_skipped").alias("rows"), refused.alias("objects")).first()
    if found["rows"] or found["objects"]:
        log.warning("Load %d: skipped %d rows with too many fields, and %d objects whole; see their messages in the log table.",
                    number, found["rows"] or 0, found["objects"])
