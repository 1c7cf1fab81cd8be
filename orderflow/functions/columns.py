"""Null tests that also catch floating NaN, an order-independent money sum, and null-safe joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as a decimal so that totals do not depend on the order in
# which partitions are combined; the result is cast back to double.
MONEY_TYPE = T.DecimalType(28, 8)

_FLOATING = (T.DoubleType, T.FloatType)


def column(name: str) -> Column:
    """A column by its exact name, even one holding dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the column is null, or NaN for floating columns."""
    column_ = column(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return column_.isNull() | F.isnan(column_)
    return column_.isNull()


def row_has_missing(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True where any of the columns (default all) is null or NaN."""
    names = subset if subset is not None else df.columns
    if not names:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [is_missing(df, n) for n in names])


def exact_money(column: Column | str) -> Column:
    """A money value as a decimal; one that has none (1e20, infinity) fails the job.

    NaN is a missing value here and becomes null.
    """
    value = F.col(column) if isinstance(column, str) else column
    exact = value.try_cast(MONEY_TYPE)
    too_large = F.raise_error(F.concat(F.lit("Cannot be summed exactly: "), value.cast("string"))).cast(MONEY_TYPE)
    present = value.isNotNull() & ~F.isnan(value.cast("double"))
    return F.when(present & exact.isNull(), too_large).otherwise(exact)


def exact_sum(column: Column | str) -> Column:
    """Sum of a money column, exact over any partitioning, returned as double."""
    return F.sum(exact_money(column)).cast("double")


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null.  Each key appears once, first."""
    other = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"__right_{k}")) for k in keys))
    rest = [c for frame in (left, right) for c in frame.columns if c not in keys]
    return left.join(other, same, how).select(*(F.coalesce(k, f"__right_{k}").alias(k) for k in keys), *rest)
