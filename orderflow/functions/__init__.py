"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from orderflow.functions.columns import exact_sum, is_missing, row_has_missing
from orderflow.functions.dates import CALENDAR_FIELDS, calendar_columns, to_day

__all__ = [
    "CALENDAR_FIELDS",
    "calendar_columns",
    "exact_sum",
    "is_missing",
    "row_has_missing",
    "to_day",
]
