"""The late-arrival report against the same question in SQL."""

from orderflow.jobs import arrivals
from tests.oracle import assert_same_rows


def test_late_arrival_report(spark, small_dir):
    report = arrivals.late_arrival_report(spark, small_dir)
    assert_same_rows(report, small_dir, arrivals.LATE_ARRIVAL_REPORT_SQL)
    assert report.filter("(late_lines > 0) <> (longest_delay_days >= 20)").count() == 0
