"""Readers and writers of the trace logs."""

from tracelens.sources.csv_text import (
    convert_csv_trace,
    parse_csv_lines,
    read_csv_log,
    render_csv_lines,
    write_csv_log,
)
from tracelens.sources.trace_tables import (
    POSITION,
    load_log,
    read_log,
    read_trace,
    table_path,
    with_seq,
)

__all__ = [
    "POSITION",
    "convert_csv_trace",
    "load_log",
    "parse_csv_lines",
    "read_csv_log",
    "read_log",
    "read_trace",
    "render_csv_lines",
    "table_path",
    "with_seq",
    "write_csv_log",
]
