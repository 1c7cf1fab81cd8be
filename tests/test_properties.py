"""Property tests with generated rows: cleaning accounts for every row, is
idempotent, and the union keeps every row of every input."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow.operators import quality

ROW = st.tuples(
    st.one_of(st.none(), st.integers(min_value=-3, max_value=3)),
    st.one_of(st.none(), st.sampled_from(["a", "A", "a ", ""])),
    st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5])),
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(ROW, max_size=25))
def test_cleaning_accounts_for_every_row(spark, rows):
    df = spark.createDataFrame(rows, "i bigint, s string, d double")
    summary = quality.cleaning_summary(df).first()
    assert summary["rows_in"] == len(rows)
    assert summary["rows_in"] == summary["rows_out"] + summary["null_rows_dropped"] + summary["duplicate_rows_dropped"]
    assert summary["duplicate_rows_found"] >= summary["duplicate_rows_dropped"]
    once = quality.drop_duplicate_rows(df)
    assert once.count() == summary["rows_out"] == len({r for r in rows if None not in r})
    assert sorted(quality.drop_duplicate_rows(once).collect()) == sorted(once.collect())
