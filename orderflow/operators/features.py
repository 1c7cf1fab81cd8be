"""Feature matrices for the tree forecasts.

Text features are one-hot encoded into a single ``<name>_onehot`` map column
(key: the category, value: 0/1).  The vocabulary is computed once as a scalar
subquery over the daily rows and attached to every row as a literal, so there
is neither a join nor a driver round trip, and every row carries the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.columns import null_safe_join
from orderflow.functions.dates import CALENDAR_FIELDS, calendar_columns


class FeatureError(ValueError):
    """Raised for unusable extra features."""


def calendar_features(daily: DataFrame, ds: str = "ds") -> DataFrame:
    """Add dayofweek, month, year, weekofyear, dayofyear and quarter."""
    return daily.withColumns(calendar_columns(ds))


def onehot_name(column: str) -> str:
    return f"{column}_onehot"


def vocabulary(df: DataFrame, column: str):
    """Sorted distinct non-null values of ``column`` as a scalar column."""
    return df.agg(F.array_sort(F.collect_set(F.col(column))).alias("v")).scalar()


def one_hot(df: DataFrame, column: str, vocab=None) -> DataFrame:
    """Replace a text column by a map of 0/1 indicators, one key per value.

    A null value gives 0 for every key; values differing in case or spaces
    are separate keys.
    """
    vocab = vocabulary(df, column) if vocab is None else vocab
    # The vocabulary becomes a column first: a subquery may not sit inside
    # the higher-order function itself.
    with_vocab = df.withColumn("__vocab", vocab)
    keys = F.col("__vocab")
    indicators = F.map_from_arrays(
        keys, F.transform(keys, lambda k: F.when(F.col(column) == k, F.lit(1)).otherwise(F.lit(0)))
    )
    return with_vocab.withColumn(onehot_name(column), indicators).drop(column, "__vocab")


def zero_onehot(keys: F.Column) -> F.Column:
    """A one-hot map with the given keys, every value 0 (keys must be a column)."""
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.lit(0)))


def check_features(df: DataFrame, features: list[str]) -> None:
    for name in features:
        if name in CALENDAR_FIELDS:
            raise FeatureError(f"Extra feature {name!r} clashes with a calendar feature.")
        if name not in df.columns:
            raise FeatureError(f"Extra feature {name!r} not found in the source table.")


def text_features(df: DataFrame, features: list[str]) -> list[str]:
    return [f for f in features if isinstance(df.schema[f].dataType, T.StringType)]


def training_matrix(daily: DataFrame, features: list[str], keys: list[str] | None = None) -> DataFrame:
    """keys, ds, y, then feature columns in ascending name order.

    ``daily`` holds keys, ds, y and the daily maximum of each feature.  Text
    features become one-hot maps; days where y or any feature is null are
    dropped, since the model needs complete rows.
    """
    keys = list(keys or [])
    text = [f for f in features if isinstance(daily.schema[f].dataType, T.StringType)]
    out = daily
    for name in text:
        out = one_hot(out, name)
    out = calendar_features(out)
    feature_cols = sorted([onehot_name(f) if f in text else f for f in features] + list(CALENDAR_FIELDS))
    out = out.select(*keys, "ds", "y", *feature_cols)
    return out.na.drop("any", subset=["y", *feature_cols])


def feature_columns(matrix: DataFrame, keys: list[str] | None = None) -> list[str]:
    skip = set(keys or []) | {"ds", "y"}
    return [c for c in matrix.columns if c not in skip]


def align_features(scoring: DataFrame, training: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Give ``scoring`` exactly the training feature columns in sorted order.

    Columns the scoring frame has keep their values; missing ones are zero of
    their training type (for one-hot maps: the training keys, each 0).  Other
    scoring columns are dropped.
    """
    keys = list(keys or [])
    out = []
    for name in sorted(feature_columns(training, keys)):
        dtype = training.schema[name].dataType
        if name in scoring.columns:
            out.append(F.col(name).cast(dtype).alias(name))
        elif isinstance(dtype, T.MapType):
            keys_col = training.agg(F.first(F.map_keys(F.col(name))).alias("k")).scalar()
            scoring = scoring.withColumn(f"__keys_{name}", keys_col)
            out.append(zero_onehot(F.col(f"__keys_{name}")).alias(name))
        else:
            out.append(F.lit(0).cast(dtype).alias(name))
    return scoring.select(*keys, "ds", *out)


def future_matrix(training: DataFrame, horizon: DataFrame, numeric_features: list[str],
                  keys: list[str] | None = None, known: DataFrame | None = None) -> DataFrame:
    """Scoring rows for the horizon with the training feature columns.

    Calendar fields come from ds, one-hot maps are all zero (future categories
    are unknown) and numeric extra features carry forward the value of each
    series' latest training day.  ``known`` (keys, ds and features by their
    source names) gives values planned ahead, such as a discount; where it has
    one, that value is used instead.
    """
    keys = list(keys or [])
    scoring = calendar_features(horizon)
    if numeric_features:
        latest = F.max_by(F.struct(*[F.col(c) for c in numeric_features]), F.col("ds")).alias("__last")
        if keys:
            # One row per series: a join on the series keys.
            last = training.groupBy(*keys).agg(latest)
            scoring = null_safe_join(scoring, last, keys, "left")
            values = [F.col(f"__last.{c}").alias(c) for c in numeric_features]
        else:
            # A single series: the latest values are one scalar subquery.
            last = training.agg(latest).scalar()
            values = [last.getField(c).alias(c) for c in numeric_features]
        scoring = scoring.select("*", *values).drop("__last")
    if known is not None:
        scoring = _with_known(scoring, training, known, keys)
    return align_features(scoring, training, keys)


def _with_known(scoring: DataFrame, training: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    names = [c for c in known.columns if c not in {*keys, "ds"}]
    for name in names:
        if name not in training.columns and onehot_name(name) not in training.columns:
            raise FeatureError(f"Known future values for {name!r}, which is not a feature of the model.")
    planned = known.select(*keys, F.col("ds").cast("date").alias("ds"), *(F.col(c).alias(f"__known_{c}") for c in names))
    out = null_safe_join(scoring, planned, [*keys, "ds"], "left")
    for name in names:
        if name in training.columns:
            out = out.withColumn(name, F.coalesce(f"__known_{name}", name) if name in scoring.columns else F.col(f"__known_{name}"))
        else:
            vocab = training.agg(F.first(F.map_keys(F.col(onehot_name(name)))).alias("k")).scalar()
            out = one_hot(out.withColumn(name, F.col(f"__known_{name}")), name, vocab)
    return out.drop(*(f"__known_{c}" for c in names))
