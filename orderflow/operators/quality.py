"""Data-quality operators: null profile, repeat counts, cleaning and the gate.

Whole-row comparisons group on every column at once.  Spark's grouping treats
null as equal to null and NaN as equal to NaN, which is the comparison the
repeat counts need, and its partial (map-side) aggregation collapses repeated
rows before the shuffle, so a row repeated millions of times costs one record
per task rather than one hot reducer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.columns import column, is_missing, row_has_missing

NULLS_MESSAGE = "Data contains null values."
DUPLICATES_MESSAGE = "Data contains duplicate rows."


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column holding a null (or NaN): column_name, null_count."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    stacked = F.stack(
        F.lit(len(df.columns)),
        *[x for i, c in enumerate(df.columns) for x in (F.lit(c), F.col(f"c{i}"))],
    ).alias("column_name", "null_count")
    return (
        counts.select(stacked)
        .select(F.col("column_name"), F.col("null_count").cast("bigint"))
        .filter(F.col("null_count") > 0)
    )


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity ``n`` and a missing-value flag."""
    flagged = df.withColumn("__missing", row_has_missing(df))
    return flagged.groupBy(*[column(c) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n"), F.max("__missing").alias("__missing")
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """rows, distinct_rows and duplicate_rows = rows - distinct_rows."""
    groups = df.groupBy(*[column(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    summary = groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return summary.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def approx_duplicate_count(df: DataFrame, lg_config_k: int = 17) -> DataFrame:
    """Estimated repeats from an HLL sketch of whole-row hashes.

    ``rows`` is exact.  ``distinct_rows_estimate`` comes from a DataSketches
    HLL sketch with 2^``lg_config_k`` buckets (relative standard error
    1.04 / sqrt(2^k), 0.29% at k = 17).  Each task builds one compact sketch
    and only the sketches are merged, so no row is shuffled.  Rows are hashed
    with their null pattern, since the row hash skips null values.
    """
    hashed = F.xxhash64(*[column(c) for c in df.columns], *[column(c).isNull() for c in df.columns])
    summary = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k)).cast("bigint").alias("distinct_rows_estimate"),
    )
    return summary.withColumn(
        "distinct_rows_estimate", F.least(F.col("distinct_rows_estimate"), F.col("rows"))
    ).withColumn("duplicate_rows_estimate", F.col("rows") - F.col("distinct_rows_estimate"))


def drop_null_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null or NaN in ``subset`` (default: every column)."""
    if subset is not None:
        missing = [c for c in subset if c not in df.columns]
        if missing:
            raise ValueError(f"Unknown columns in subset: {missing}")
    return df.filter(~row_has_missing(df, subset))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row after rows with nulls are dropped."""
    return drop_null_rows(df).dropDuplicates()


def cleaning_summary(df: DataFrame) -> DataFrame:
    """Rows in, null drops, repeats found and dropped, rows out, in one shuffle.

    ``duplicate_rows_found`` counts repeats among all rows (null equals null);
    ``duplicate_rows_dropped`` counts them among rows without nulls, which is
    what cleaning removes after the null drop.
    """
    groups = _row_groups(df)
    clean = ~F.col("__missing")
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("__missing"), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_rows_dropped"),
        (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows_found"),
        (F.coalesce(F.sum(F.when(clean, F.col("__n"))), F.lit(0)) - F.count_if(clean)).cast("bigint").alias("duplicate_rows_dropped"),
        F.count_if(clean).cast("bigint").alias("rows_out"),
    )


@dataclass(frozen=True)
class GateResult:
    status: str
    message: str | None
    data: DataFrame | None


def quality_verdict(df: DataFrame) -> DataFrame:
    """One-row verdict (status, message): nulls are checked before repeats."""
    groups = _row_groups(df)
    flags = groups.agg(
        F.coalesce(F.max("__missing"), F.lit(False)).alias("has_nulls"),
        F.coalesce(F.max(F.col("__n") > 1), F.lit(False)).alias("has_duplicates"),
    )
    return flags.select(
        F.when(F.col("has_nulls") | F.col("has_duplicates"), F.lit("error")).otherwise(F.lit("success")).alias("status"),
        F.when(F.col("has_nulls"), F.lit(NULLS_MESSAGE))
        .when(F.col("has_duplicates"), F.lit(DUPLICATES_MESSAGE))
        .otherwise(F.lit(None).cast("string"))
        .alias("message"),
    )


def quality_gate(df: DataFrame) -> GateResult:
    """Reject a table holding nulls or whole-row repeats; pass it on otherwise.

    Nulls are probed first with a scan that stops at the first hit, so a
    table with nulls is rejected without the whole-row shuffle that the
    repeat check needs.
    """
    if not df.filter(row_has_missing(df)).isEmpty():
        return GateResult("error", NULLS_MESSAGE, None)
    repeats = df.groupBy(*[column(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    if not repeats.filter(F.col("__n") > 1).isEmpty():
        return GateResult("error", DUPLICATES_MESSAGE, None)
    return GateResult("success", None, df)


def valid_history(df: DataFrame, date_column: str = "order_date", measure_column: str = "total_amount") -> DataFrame:
    """Rows whose date and measure are both present (NaN counts as missing)."""
    for name in (date_column, measure_column):
        if name not in df.columns:
            raise ValueError(f"Column {name!r} not found")
    return df.filter(~is_missing(df, date_column) & ~is_missing(df, measure_column))
