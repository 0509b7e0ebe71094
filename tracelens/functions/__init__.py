"""Column expressions used by the trace analyses; all are built-in Spark expressions."""

from tracelens.functions.columns import (
    floor_div,
    format_duration,
    format_fixed,
    leading_char,
    percentage,
    safe_ratio,
    task_id,
    to_seconds,
)

__all__ = [
    "floor_div",
    "format_duration",
    "format_fixed",
    "leading_char",
    "percentage",
    "safe_ratio",
    "task_id",
    "to_seconds",
]
