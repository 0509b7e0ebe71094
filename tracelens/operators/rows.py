"""Row filters used by the analyses; each is one predicate pushed to the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(cols: Sequence[str]) -> Column:
    """True when every column in `cols` is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose `cols` are all present; other columns may be NULL."""
    return df.where(all_present(cols))


def filter_event_types(df: DataFrame, *codes: int, col: str = "event_type") -> DataFrame:
    """Rows whose event type is one of `codes`."""
    return df.where(F.col(col).isin(*[int(c) for c in codes]))


def filter_present(df: DataFrame, col: str) -> DataFrame:
    """Rows where `col` is present (a 0 value is kept)."""
    return df.where(F.col(col).isNotNull())


def literal_rows(spark, columns: Sequence[tuple[str, str]], rows: Sequence[tuple]) -> DataFrame:
    """A small constant table built in the JVM (no Python-fed RDD in the plan).

    `columns` are (name, type) pairs, e.g. [("event_type", "int")].
    """
    structs = [F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, columns)])
               for row in rows]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in columns])
    return spark.range(1).select(F.inline(F.array(*structs)))


def sort_small_result(df: DataFrame, *cols) -> DataFrame:
    """Sort a result whose row count is bounded by a few groups (e.g. classes).

    The rows are gathered into one partition and sorted there, which skips the
    sampling job a global sort runs to choose range boundaries. Only for
    results that are already aggregated to a small, bounded number of rows.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)
