"""Writing results as catalog tables.

Overwrite never writes into the live table.  The new rows go to a
``temp_``-prefixed stage table first (which layer scans ignore); only after
that write has committed, and only if it holds rows, is the old table renamed
aside, the stage renamed into its place, and the old table dropped.  A failure
at any step leaves or restores the old table.  The swap is two catalog calls,
so for a moment between them the name is unbound.  Row counts come from an ``Observation`` on the write itself, so no
second pass over the data is needed.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderflow.sources.tables import quote

log = logging.getLogger(__name__)

WRITE_MODES = ("overwrite", "append", "if_empty")
_MODE_ALIASES = {
    "overwrite": "overwrite",
    "write_truncate": "overwrite",
    "append": "append",
    "write_append": "append",
    "if_empty": "if_empty",
    "write_empty": "if_empty",
}


class WriteError(RuntimeError):
    """Raised when a write is refused or fails."""


@dataclass
class WriteResult:
    table: str
    mode: str
    rows_written: int
    written: bool
    message: str


def qualified(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))


def _split(name: str) -> tuple[str | None, str]:
    if "." in name:
        db, table = name.rsplit(".", 1)
        return db, table
    return None, name


def ensure_layer(spark: SparkSession, layer: str, location: str | None = None, comment: str | None = None) -> None:
    """Create the database ``layer`` if it is missing."""
    if spark.catalog.databaseExists(layer):
        return
    sql = f"CREATE DATABASE IF NOT EXISTS {quote(layer)}"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def _observed_write(df: DataFrame, target: str, mode: str) -> int:
    observation = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).format("parquet").saveAsTable(qualified(target))
    return int(observation.get.get("rows", 0))


def write_overwrite(df: DataFrame, table: str) -> WriteResult:
    """Replace ``table``'s rows and schema, keeping it on failure or empty input."""
    spark = df.sparkSession
    db, name = _split(table)
    stage = f"{db}.temp_{name}_{uuid.uuid4().hex[:10]}" if db else f"temp_{name}_{uuid.uuid4().hex[:10]}"
    try:
        rows = _observed_write(df, stage, "errorifexists")
    except Exception as exc:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(stage)}")
        raise WriteError(f"Writing {table} failed; the old table is kept.") from exc
    if rows == 0:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(stage)}")
        log.warning("Input is empty; %s left unchanged.", table)
        return WriteResult(table, "overwrite", 0, False, f"Input is empty; {table} left unchanged.")
    replace_table(spark, stage, table)
    return WriteResult(table, "overwrite", rows, True, f"Wrote {rows} rows to {table}.")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {qualified(old)} RENAME TO {qualified(new)}")


def replace_table(spark: SparkSession, stage: str, table: str) -> None:
    """Put ``stage`` in the place of ``table``; if that fails, ``table`` is as before."""
    db, name = _split(table)
    old = f"{db}.temp_{name}_old_{uuid.uuid4().hex[:10]}" if db else f"temp_{name}_old_{uuid.uuid4().hex[:10]}"
    existed = spark.catalog.tableExists(table)
    try:
        if existed:
            _rename(spark, table, old)
        _rename(spark, stage, table)
    except Exception as exc:
        if existed and not spark.catalog.tableExists(table):
            _rename(spark, old, table)
        spark.sql(f"DROP TABLE IF EXISTS {qualified(stage)}")
        raise WriteError(f"Replacing {table} failed; the old table is kept.") from exc
    if existed:
        spark.sql(f"DROP TABLE IF EXISTS {qualified(old)}")


_WIDENING = ["tinyint", "smallint", "int", "bigint"]


def _fits(source: str, target: str) -> bool:
    """Whether every value of one type keeps its value in the other."""
    if source in (target, "void") or (source, target) in (("float", "double"), ("date", "timestamp"), ("int", "double")):
        return True
    if source in _WIDENING and target in _WIDENING:
        return _WIDENING.index(source) <= _WIDENING.index(target)
    return source in _WIDENING[:2] and target in ("float", "double")


def write_append(df: DataFrame, table: str) -> WriteResult:
    """Append rows, creating the table with the input's schema if absent.

    Columns are matched by name; a column the target lacks, or a value type
    it cannot hold, fails the append before anything is committed.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        target = spark.table(qualified(table))
        extra = [c for c in df.columns if c not in target.columns]
        if extra:
            raise WriteError(f"Cannot append to {table}: it has no columns {extra}.")
        holds, given = dict(target.dtypes), dict(df.dtypes)
        unfit = [f"{c} ({given[c]} into {holds[c]})" for c in df.columns if not _fits(given[c], holds[c])]
        if unfit:
            raise WriteError(f"Cannot append to {table} without loss: {', '.join(unfit)}.")
        try:
            rows = _observed_write(df.select(*[F.col(c) for c in target.columns if c in df.columns]), table, "append")
        except Exception as exc:
            raise WriteError(f"Appending to {table} failed: {exc}") from exc
        return WriteResult(table, "append", rows, True, f"Appended {rows} rows to {table}.")
    rows = _observed_write(df, table, "append")
    return WriteResult(table, "append", rows, True, f"Created {table} with {rows} rows.")


BATCH_COLUMN = "load_batch"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Append one batch of a stream, exactly once.

    Each batch is a partition of its own. A batch that runs again after a failure replaces
    what it wrote before and leaves all others alone. The first batch creates the table;
    later ones are matched to its columns by name, as in :func:`write_append`.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{quote(name)} {kind}" for name, kind in df.dtypes)
        spark.sql(f"CREATE TABLE {qualified(table)} ({columns}, {BATCH_COLUMN} BIGINT) USING parquet PARTITIONED BY ({BATCH_COLUMN})")
    holds = {name: kind for name, kind in spark.table(qualified(table)).dtypes if name != BATCH_COLUMN}
    unfit = [f"{name} ({kind})" for name, kind in df.dtypes if not _fits(kind, holds.get(name, ""))]
    if unfit:
        raise WriteError(f"Cannot append to {table}: it cannot hold {', '.join(unfit)}.")
    rows = df.select(*[F.col(name) if name in df.columns else F.lit(None).cast(kind).alias(name) for name, kind in holds.items()])
    # Rebalancing merges the small files that a small batch would leave.
    spark.sql(
        f"INSERT OVERWRITE TABLE {qualified(table)} PARTITION ({BATCH_COLUMN} = {int(batch_id)}) SELECT * FROM {{rows}}",
        rows=rows.hint("rebalance"),
    )


def write_if_empty(df: DataFrame, table: str) -> WriteResult:
    """Write only when ``table`` is absent or has no rows; otherwise fail."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and not spark.table(qualified(table)).isEmpty():
        raise WriteError(f"Table {table} already holds rows; nothing written.")
    return write_append(df, table)


def write_table(df: DataFrame, table: str, mode: str = "overwrite") -> WriteResult:
    """Write with mode overwrite (default), append or if_empty."""
    key = _MODE_ALIASES.get(str(mode).strip().lower())
    if key is None:
        raise ValueError(f"Unknown write mode {mode!r}; use one of {WRITE_MODES}.")
    if key == "overwrite":
        return write_overwrite(df, table)
    if key == "append":
        return write_append(df, table)
    return write_if_empty(df, table)


def publish_view(
    spark: SparkSession,
    view: str,
    table: str,
    columns: list[str],
    order_by: str,
    description: str,
    labels: dict[str, str],
) -> None:
    """Create the view's layer if needed and replace a described, labelled view."""
    db, _ = _split(view)
    if db:
        ensure_layer(spark, db)
    props = ", ".join(f"'{k}' = '{v}'" for k, v in labels.items())
    select = ", ".join(quote(c) for c in columns)
    comment = description.replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(view)} COMMENT '{comment}' "
        + (f"TBLPROPERTIES ({props}) " if props else "")
        + f"AS SELECT {select} FROM {qualified(table)} ORDER BY {quote(order_by)}"
    )
