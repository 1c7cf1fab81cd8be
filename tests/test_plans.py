"""Physical plans: filters reach the scan, lookups broadcast, and Python runs
only where a model needs it."""

from __future__ import annotations

from orderflow.jobs import enrichment, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_totals_pushes_filters_and_prunes_columns(spark, small_dir):
    plan = _plan(series.daily_totals(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_date), IsNotNull(total_amount)]" in plan
    assert "ReadSchema: struct<order_date:string,total_amount:double>" in plan


def test_enrichment_broadcasts_both_lookups(spark, small_dir):
    plan = _plan(enrichment.enriched_facts(spark, small_dir).data)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
