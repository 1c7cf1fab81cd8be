"""Reading stored tables: one table, a folder table, or every table of a layer."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


log = logging.getLogger(__name__)


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """A whole stored table or view, every row and column as stored."""
    return spark.table(name)


class NoUsableTablesError(RuntimeError):
    """Raised when a layer holds no table worth reading."""


@dataclass
class LayerScan:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def dataset_scan(spark: SparkSession, layer: str, skip_prefix: str = "temp_", only: set[str] | None = None) -> LayerScan:
    """Every usable table of ``layer``, or of those named in ``only``, in name order.

    Tables whose name starts with ``skip_prefix``, tables with no rows and
    tables that cannot be read are skipped with a warning; session-only temp
    views are not tables of the layer.  A layer left with nothing raises
    :class:`NoUsableTablesError`.
    """
    scan = _usable(spark, layer, skip_prefix, only)
    if not scan.tables:
        raise NoUsableTablesError(f"Layer {layer!r} has no usable table.")
    return scan


def _usable(spark: SparkSession, layer: str, skip_prefix: str, only: set[str] | None) -> LayerScan:
    scan = LayerScan()
    if not spark.catalog.databaseExists(layer):
        raise NoUsableTablesError(f"Layer {layer!r} does not exist.")
    entries = [t for t in spark.catalog.listTables(layer) if not t.isTemporary]
    wanted = None if only is None else {name.lower() for name in only}
    for entry in sorted(entries, key=lambda t: t.name):
        name = entry.name
        if wanted is not None and name.lower() not in wanted:
            continue
        if name.startswith(skip_prefix):
            scan.warnings.append(f"Skipped {layer}.{name}: temporary table.")
            continue
        try:
            df = spark.table(f"{quote(layer)}.{quote(name)}")
            empty = df.isEmpty()
        except Exception as exc:  # an unreadable table is skipped, not fatal
            scan.warnings.append(f"Skipped {layer}.{name}: unreadable ({type(exc).__name__}).")
            continue
        if empty:
            scan.warnings.append(f"Skipped {layer}.{name}: no rows.")
            continue
        scan.tables[name] = df
    for message in scan.warnings:
        log.warning(message)
    return scan


SOURCE_TABLE = "__source_table"


def layer_rows(spark: SparkSession, layer: str, only: set[str] | None = None) -> LayerScan:
    """The usable tables of ``layer``, as :func:`dataset_scan` picks them, in one frame per schema.

    A layer may hold a table for each of many thousand files, too many to read one by one. Those
    that store the same columns in the same way are therefore read together. Each frame goes by the name of its
    first table, and its column ``SOURCE_TABLE`` names the table that a row comes from.
    """
    together, alone = defaultdict(dict), set()
    listed = spark.sql(f"SHOW TABLE EXTENDED IN {quote(layer)} LIKE '*'").filter("not isTemporary") if spark.catalog.databaseExists(layer) else None
    wanted = None if only is None else {name.lower() for name in only}
    for row in listed.collect() if listed else []:
        name = row["tableName"]
        if wanted is not None and name.lower() not in wanted:
            continue
        about, _, columns = row["information"].partition("\nSchema: ")
        place = re.search(r"^Location: (.+)$", about, re.M)
        plain = re.search("^Type: MANAGED$", about, re.M) and re.search("^Provider: parquet$", about, re.M) and "\nPartition " not in about
        if plain and not name.startswith("temp_") and place and re.fullmatch("[a-z0-9_]+", name) and place[1].endswith(f"/{name}"):
            together[columns][name] = place[1]
        else:
            alone.add(name)
    scan = LayerScan()
    for places in together.values():
        first = min(places)
        try:
            rows = spark.read.schema(spark.table(f"{quote(layer)}.{quote(first)}").schema).parquet(*places.values())
            rows = rows.withColumn(SOURCE_TABLE, F.element_at(F.split("_metadata.file_path", "/"), -2))
            filled = {row[0] for row in rows.select(SOURCE_TABLE).distinct().collect()}
        except Exception:  # one of them is unreadable: find out which
            alone |= set(places)
            continue
        empty = [f"Skipped {layer}.{name}: no rows." for name in sorted(set(places) - filled)]
        for message in empty:
            log.warning(message)
        scan.warnings += empty
        if filled:
            scan.tables[min(filled)] = rows
    if alone or not together:
        others = _usable(spark, layer, "temp_", alone)
        scan.warnings += others.warnings
        scan.tables |= {name: rows.withColumn(SOURCE_TABLE, F.lit(name)) for name, rows in others.tables.items()}
    if not scan.tables:
        raise NoUsableTablesError(f"Layer {layer!r} has no usable table.")
    return scan
