"""Scalar column expressions.

All of them are compositions of built-in functions, so they run in the JVM under
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelens.schemas import MICROS_PER_SECOND

# Ticks per second for each supported time unit of a trace.
TICKS_PER_SECOND = {"us": MICROS_PER_SECOND, "ns": 1_000_000_000, "ms": 1_000, "s": 1}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def task_id(job_id="job_id", task_index="task_index") -> Column:
    """Text id '<job_id>_<task_index>' of a task, for display only."""
    return F.concat(_col(job_id).cast("string"), F.lit("_"), _col(task_index).cast("string"))


def leading_char(col) -> Column:
    """First character of a value written in plain decimal text (NULL stays NULL)."""
    return F.substring(_col(col).cast("string"), 1, 1)


def safe_ratio(num, den) -> Column:
    """num / den as a double, 0.0 when den is 0 (NULL when either is NULL)."""
    num, den = _col(num), _col(den)
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def percentage(part, total) -> Column:
    """100 * part / total as a double, NULL when total is 0."""
    part, total = _col(part).cast("double"), _col(total).cast("double")
    return F.when(total != 0, F.lit(100.0) * part / total)


def floor_div(col, divisor: int) -> Column:
    """Exact floor(col / divisor) of a bigint, as bigint (no floating point)."""
    c = _col(col).cast("decimal(20,0)")
    return F.floor(c / F.lit(divisor).cast("decimal(20,0)")).cast("bigint")


def to_seconds(ticks, time_unit: str = "us") -> Column:
    """A tick count as seconds (double)."""
    return _col(ticks).cast("double") / F.lit(float(TICKS_PER_SECOND[time_unit]))


def format_duration(ticks, time_unit: str = "us") -> Column:
    """Render a tick count as '<h>h:<m>m:<s>s', truncated to whole seconds.

    Fields are unpadded and hours are not folded into days, so 90 061 seconds is
    '25h:1m:1s'. Exact for totals up to decimal(38, 0).
    """
    ticks = _col(ticks).cast("decimal(38,0)")
    per_second = F.lit(TICKS_PER_SECOND[time_unit]).cast("decimal(38,0)")
    # whole seconds are taken out first: a decimal quotient keeps too few places to truncate
    seconds = F.floor((ticks - F.pmod(ticks, per_second)) / per_second)
    hours = F.floor(seconds / 3600)
    minutes = F.floor((seconds % 3600) / 60)
    secs = seconds % 60
    return F.concat(hours.cast("string"), F.lit("h:"), minutes.cast("string"), F.lit("m:"),
                    secs.cast("decimal(38,0)").cast("string"), F.lit("s"))


def format_fixed(col, digits: int) -> Column:
    """A number as text with exactly `digits` decimals ('%.<digits>f')."""
    return F.format_string(f"%.{digits}f", _col(col).cast("double"))
