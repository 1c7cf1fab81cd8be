"""Left lookup joins with null-safe keys, guarded enrichment and key reports.

Lookups are joined with ``<=>`` so that a null fact key meets a null lookup
key, keys compare as exact text, and a key listed twice in a lookup repeats
its fact rows.  Spark broadcasts a lookup whose size in bytes is below its
threshold; a larger one is joined by a shuffle, where adaptive execution
splits any hot fact key (one product can carry a tenth of all order lines)
across several tasks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Narrow derived tables, such as counts per key, are broadcast up to this many rows.
BROADCAST_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class LookupSpec:
    """How one lookup attaches to the facts."""

    name: str
    fact_key: str
    lookup_key: str
    suffix: str
    lookup: DataFrame | str | None = None


@dataclass
class Enriched:
    data: DataFrame
    warnings: list[str] = field(default_factory=list)
    applied: list[str] = field(default_factory=list)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    suffix: str,
) -> DataFrame:
    """Left join ``facts`` to ``lookup`` on ``fact_key <=> lookup_key``.

    Fact columns come first, unchanged.  Lookup columns follow; one whose name
    the facts already use gets ``suffix`` appended.  When both keys share a
    name the lookup's copy is dropped, so the key appears once.
    """
    shared_key = fact_key == lookup_key
    renamed = []
    for name in lookup.columns:
        if name == lookup_key:
            renamed.append(F.col(name).alias("__lookup_key"))
        elif name in facts.columns:
            renamed.append(F.col(name).alias(f"{name}{suffix}"))
        else:
            renamed.append(F.col(name))
    right = lookup.select(*renamed)
    joined = facts.join(right, facts[fact_key].eqNullSafe(right["__lookup_key"]), "left")
    out = [facts[c] for c in facts.columns]
    for name in lookup.columns:
        if name == lookup_key:
            if not shared_key:
                out.append(right["__lookup_key"].alias(f"{name}{suffix}" if name in facts.columns else name))
        elif name in facts.columns:
            out.append(right[f"{name}{suffix}"])
        else:
            out.append(right[name])
    return joined.select(*out)


def _resolve_lookup(spark: SparkSession, lookup: DataFrame | str | None) -> DataFrame | None:
    if lookup is None:
        return None
    if isinstance(lookup, DataFrame):
        return lookup
    if not spark.catalog.tableExists(lookup):
        return None
    return spark.table(lookup)


def enrich_guarded(facts: DataFrame, specs: list[LookupSpec]) -> Enriched:
    """Apply each lookup in turn, skipping (with a warning) unusable ones.

    A join is skipped when its lookup is absent, has no rows or lacks its key
    column, or when the facts lack theirs.  A skipped join adds no columns.
    """
    spark = facts.sparkSession
    result = Enriched(facts)
    for spec in specs:
        lookup = _resolve_lookup(spark, spec.lookup)
        if lookup is None:
            result.warnings.append(f"Skipped {spec.name} join: lookup table not found.")
            continue
        if spec.lookup_key not in lookup.columns:
            result.warnings.append(f"Skipped {spec.name} join: lookup has no column {spec.lookup_key!r}.")
            continue
        if spec.fact_key not in result.data.columns:
            result.warnings.append(f"Skipped {spec.name} join: facts have no column {spec.fact_key!r}.")
            continue
        if lookup.isEmpty():
            result.warnings.append(f"Skipped {spec.name} join: lookup table is empty.")
            continue
        result.data = lookup_join(result.data, lookup, spec.fact_key, spec.lookup_key, spec.suffix)
        result.applied.append(spec.name)
    for message in result.warnings:
        log.warning(message)
    return result


def _key_counts(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias(alias))


def unmatched_keys(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, name: str) -> DataFrame:
    """Fact key values with no lookup match, and how many fact rows carry each.

    Facts are reduced to one row per key before the anti join, so the shuffle
    carries distinct keys, not order lines.
    """
    fact_counts = _key_counts(facts, fact_key, "fact_rows")
    keys = lookup.select(F.col(lookup_key).cast("string").alias("lookup_key")).distinct()
    missing = fact_counts.join(keys, fact_counts["key_value"].eqNullSafe(keys["lookup_key"]), "left_anti")
    return missing.select(F.lit(name).alias("lookup"), "key_value", F.col("fact_rows").cast("bigint"))


def fanout_keys(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, name: str) -> DataFrame:
    """Lookup keys listed more than once and the extra fact rows they create."""
    repeated = _key_counts(lookup, lookup_key, "lookup_rows").filter(F.col("lookup_rows") > 1)
    fact_counts = _key_counts(facts, fact_key, "fact_rows").withColumnRenamed("key_value", "fact_key")
    joined = repeated.join(fact_counts, repeated["key_value"].eqNullSafe(fact_counts["fact_key"]), "left")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.lit(name).alias("lookup"),
        "key_value",
        F.col("lookup_rows").cast("bigint").alias("lookup_rows"),
        fact_rows.alias("fact_rows"),
        (fact_rows * (F.col("lookup_rows") - 1)).cast("bigint").alias("extra_rows"),
    )


def match_coverage(
    facts: DataFrame,
    source_column: str,
    country_lookup: DataFrame,
    product_lookup: DataFrame,
    country_key: tuple[str, str] = ("country", "country_code"),
    product_key: tuple[str, str] = ("product", "product"),
) -> DataFrame:
    """Per source: rows, rows matching each lookup, and rows after both joins.

    Facts are first reduced to counts per (source, country, product), so the
    joins against the lookups' key multiplicities run on distinct key pairs.
    """
    fk_c, lk_c = country_key
    fk_p, lk_p = product_key
    pairs = facts.groupBy(
        F.col(source_column).alias("table_name"),
        F.col(fk_c).cast("string").alias("__c"),
        F.col(fk_p).cast("string").alias("__p"),
    ).agg(F.count(F.lit(1)).alias("__n"))
    c_counts = _key_counts(country_lookup, lk_c, "__cm").withColumnRenamed("key_value", "__ck")
    p_counts = _key_counts(product_lookup, lk_p, "__pm").withColumnRenamed("key_value", "__pk")
    c_counts = bounded_broadcast(c_counts)
    p_counts = bounded_broadcast(p_counts)
    joined = pairs.join(c_counts, pairs["__c"].eqNullSafe(c_counts["__ck"]), "left").join(
        p_counts, pairs["__p"].eqNullSafe(p_counts["__pk"]), "left"
    )
    cm = F.coalesce(F.col("__cm"), F.lit(0))
    pm = F.coalesce(F.col("__pm"), F.lit(0))
    return joined.groupBy("table_name").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum(F.when(cm > 0, F.col("__n")).otherwise(0)).cast("bigint").alias("country_matched"),
        F.sum(F.when(pm > 0, F.col("__n")).otherwise(0)).cast("bigint").alias("product_matched"),
        F.sum(F.col("__n") * F.greatest(cm, F.lit(1)) * F.greatest(pm, F.lit(1))).cast("bigint").alias("rows_enriched"),
    )


def normalised_key(column: F.Column) -> F.Column:
    """A key with outer white space removed and case folded."""
    return F.lower(F.trim(column))


def near_miss_keys(facts: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str, name: str) -> DataFrame:
    """Fact keys with no exact lookup match that would match once trimmed and
    case-folded: lookup, key_value, lookup_key (the key it would meet) and
    fact_rows.  Such keys silently lose their lookup columns in the exact
    join; this report shows what a cleaning rule would recover.
    """
    fact_counts = _key_counts(facts, fact_key, "fact_rows")
    keys = lookup.select(F.col(lookup_key).cast("string").alias("lookup_key")).distinct()
    missing = fact_counts.join(keys, fact_counts["key_value"].eqNullSafe(keys["lookup_key"]), "left_anti")
    normal = bounded_broadcast(keys.filter(F.col("lookup_key").isNotNull()).select(
        "lookup_key", normalised_key(F.col("lookup_key")).alias("__norm")
    ))
    near = missing.join(normal, normalised_key(missing["key_value"]) == normal["__norm"])
    return near.select(F.lit(name).alias("lookup"), "key_value", "lookup_key", F.col("fact_rows").cast("bigint"))
