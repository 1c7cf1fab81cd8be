"""Table sinks: safe overwrite, append, write-if-empty and labelled views."""

from orderflow.sinks.tables import (
    WRITE_MODES,
    WriteResult,
    ensure_layer,
    publish_view,
    write_append,
    write_if_empty,
    write_overwrite,
    write_table,
)

__all__ = [
    "WRITE_MODES",
    "WriteResult",
    "ensure_layer",
    "publish_view",
    "write_append",
    "write_if_empty",
    "write_overwrite",
    "write_table",
]
