"""Table writers and readers."""

from blotter.sinks.tables import (
    TableInfo,
    WriteResult,
    normalize_mode,
    read_table,
    table_exists,
    table_info,
    write_table,
)

__all__ = [
    "TableInfo",
    "WriteResult",
    "normalize_mode",
    "read_table",
    "table_exists",
    "table_info",
    "write_table",
]
