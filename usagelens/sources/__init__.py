"""Readers of the raw inputs (log lines, directory exports, saved filters) and of the warehouse."""

from usagelens.sources.directory import read_directory_rows, read_employees
from usagelens.sources.filters import read_report_filters
from usagelens.sources.logs import (
    decode_event_messages,
    explode_log_events,
    parse_log_batches,
    read_log_batches,
    read_log_lines,
)

__all__ = [
    "read_log_lines",
    "parse_log_batches",
    "read_log_batches",
    "explode_log_events",
    "decode_event_messages",
    "read_directory_rows",
    "read_employees",
    "read_report_filters",
]
