"""Operators over ordered event sequences: previous event, intervals, first/last row.

A machine's or task's events are ordered by timestamp, ties broken by arrival
position. All operators here give the same answer at any parallelism and any
file split, unlike a fold over `reduceByKey`, which pairs the last event of one
partition with the last event of the next.

Skew. A window partitioned by the entity key puts a whole key into one task, so a
key holding a third of all rows would run in one task. `consecutive_pairs`
finds such keys from a small row sample and looks along their sequences with
`operators.scans`, which shares rows out by where they are: a burst is cut as
finely as a steady flow. Keys of ordinary size keep one plain window partition
each, so they pay nothing for this beyond the sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.operators.scans import CUT, cut_sequences, scan
from tracelens.session import materialize
from tracelens.sources.trace_tables import POSITION

# A key with more rows than this is shared out over several tasks.
HEAVY_KEY_ROWS = 1 << 20
# Share of rows sampled to find such keys.
HOT_KEY_SAMPLE = 0.01


def hot_keys(df: DataFrame, keys: Sequence[str], heavy_rows: int | None = None,
             fraction: float | None = None) -> DataFrame:
    """Keys likely to hold more than `heavy_rows` rows, as `_key`, a struct of the key columns.

    Only the key columns are scanned, and only sampled rows are counted. A key
    is listed when its sampled count reaches half its expected share, so a key
    above `heavy_rows` is missed only with tiny probability; a miss costs speed,
    never correctness.
    """
    heavy_rows = HEAVY_KEY_ROWS if heavy_rows is None else heavy_rows
    fraction = HOT_KEY_SAMPLE if fraction is None else fraction
    sampled = df.select(F.struct(*keys).alias("_key")).sample(fraction=fraction, seed=17)
    return (sampled.groupBy("_key").count()
            .where(F.col("count") >= max(1.0, heavy_rows * fraction / 2)).select("_key"))


def consecutive_pairs(df: DataFrame, keys: Sequence[str], carry: Sequence[str], *,
                      time_col: str = "timestamp", pos_col: str = POSITION,
                      prefix: str = "prev_", heavy_rows: int | None = None) -> DataFrame:
    """Attach to every row the `carry` columns of the previous row of its key.

    Order is `time_col`, then `pos_col`. Adds `<prefix><c>` for each carried
    column and `has_prev` (false on a key's first row, whose prev columns are
    NULL). One output row per input row; repeated rows pair with their copies.
    Rows with a NULL in their key form a sequence like any other.

    Keys above `heavy_rows` rows (`HEAVY_KEY_ROWS` by default) are written once,
    sorted and cut into even shares.
    """
    keys, order = list(keys), [time_col, pos_col]
    previous = F.struct(*carry)
    rows = df.withColumn("_key", F.struct(*keys))
    hot = hot_keys(df, keys, heavy_rows)
    busy = None
    if not hot.isEmpty():
        # written, so that both joins below see the same keys
        hot = materialize(hot, "busy-keys")
        cut = cut_sequences(rows.join(hot, "_key", "left_semi").drop("_key"), keys, order)
        busy = scan(cut, keys, order, earlier={"_previous": previous}).drop(CUT)
        rows = rows.join(hot, "_key", "left_anti")
    paired = rows.withColumn(
        "_previous", F.lag(previous).over(Window.partitionBy("_key").orderBy(*order))).drop("_key")
    if busy is not None:
        paired = paired.unionByName(busy)
    return paired.select(*df.columns, *(F.col("_previous")[c].alias(prefix + c) for c in carry),
                         F.col("_previous").isNotNull().alias("has_prev"))


def state_intervals(df: DataFrame, keys: Sequence[str], *, state_col: str = "event_type",
                    time_col: str = "timestamp", extra: Sequence[str] = ()) -> DataFrame:
    """Intervals between consecutive events of each key.

    One row per consecutive pair: `keys`, `state` (the earlier row's
    `state_col`), `start_time`, `end_time` and the exact `duration`
    (decimal(20,0), so 2^63-1 minus 0 cannot overflow). `extra` columns are
    taken from the earlier row. The open interval after the last row is dropped.
    """
    carry = [time_col, state_col, *extra]
    pairs = consecutive_pairs(df, keys, carry, time_col=time_col)
    duration = (F.col(time_col).cast("decimal(20,0)")
                - F.col(f"prev_{time_col}").cast("decimal(20,0)"))
    return pairs.where("has_prev").select(
        *keys,
        F.col(f"prev_{state_col}").alias("state"),
        F.col(f"prev_{time_col}").alias("start_time"),
        F.col(time_col).alias("end_time"),
        duration.cast("decimal(20,0)").alias("duration"),
        *[F.col(f"prev_{c}").alias(c) for c in extra],
    )


def first_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                  order: Sequence[str] = ("timestamp", POSITION), *, last: bool = False) -> DataFrame:
    """The first (or last) row of each key by `order`, as `keys` + `cols`.

    An aggregate (`min_by`/`max_by` on the ordering struct), so every task
    reduces its own rows to one per key before the shuffle: a hot key costs one
    row per task, not a third of the data in one task.
    """
    keys, cols = list(keys), list(cols)
    value = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    pick = F.max_by(value, ordering) if last else F.min_by(value, ordering)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols]))


def classify_transitions(pairs: DataFrame, from_states: Sequence[int], hit: Sequence[int],
                         miss: Sequence[int], *, state_col: str = "event_type",
                         prefix: str = "prev_") -> DataFrame:
    """Label consecutive pairs that leave one of `from_states`.

    Adds boolean `hit` (the later event is in `hit`) and `miss` (it is in
    `miss`); pairs leaving other states, or ending elsewhere, are neither.
    """
    opened = F.col("has_prev") & F.col(f"{prefix}{state_col}").isin(*[int(s) for s in from_states])
    later = F.col(state_col)
    return pairs.select(
        "*",
        F.coalesce(opened & later.isin(*[int(s) for s in hit]), F.lit(False)).alias("hit"),
        F.coalesce(opened & later.isin(*[int(s) for s in miss]), F.lit(False)).alias("miss"),
    )


def time_in_state(pairs: DataFrame, down_states: Sequence[int], *, by: Sequence = (),
                  time_col: str = "timestamp", state_col: str = "event_type",
                  prefix: str = "prev_") -> DataFrame:
    """Sum the gaps of consecutive pairs into running and down time per group.

    A gap is down time when the earlier event's state is in `down_states`,
    running time otherwise (a NULL state counts as running). Sums are exact
    decimal(38, 0) and 0 for groups or inputs without pairs.
    """
    gap = (F.col(time_col).cast("decimal(20,0)")
           - F.col(f"{prefix}{time_col}").cast("decimal(20,0)"))
    down = F.coalesce(F.col(f"{prefix}{state_col}").isin(*[int(s) for s in down_states]),
                      F.lit(False))
    has = F.col("has_prev")
    sums = [F.coalesce(F.sum(F.when(has & ~down, gap).otherwise(F.lit(0))), F.lit(0))
            .cast("decimal(38,0)").alias("time_running"),
            F.coalesce(F.sum(F.when(has & down, gap).otherwise(F.lit(0))), F.lit(0))
            .cast("decimal(38,0)").alias("time_down")]
    grouped = pairs.groupBy(*by) if by else pairs
    return grouped.agg(*sums)
