"""Every job that has reference SQL returns exactly the rows of that SQL."""

from __future__ import annotations

import os

import pytest

from orderflow.jobs import enrichment, quality, series
from tests.oracle import assert_same_rows

CASES = [
    (module, name[: -len("_SQL")].lower(), getattr(module, name))
    for module in (quality, enrichment, series)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(module, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_sql(spark, small_dir, module, job, sql):
    df = getattr(module, job)(spark, small_dir)
    assert_same_rows(df, small_dir, sql, ordered=job == "order_by_date")


def test_odd_tables_match_sql(spark, data_root):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    for module, job, sql in CASES:
        assert_same_rows(getattr(module, job)(spark, folder), folder, sql, ordered=job == "order_by_date")
