"""Running values along ordered sequences, for keys of any size.

A scan asks, for every row of a key's sequence, for the nearest earlier or later value of a
column or for a sum over all earlier rows. `cut_sequences` sorts all rows by key and order
over the cluster and cuts them where the tasks' shares end, so every cut holds about as many
rows, wherever in time a busy key has its rows. Windows then work inside a cut. Only a key
that lies across a border needs to know what came before or after; there are at most two
such keys a cut, so what the cuts hand on is a small table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.session import materialize

CUT = "_cut"


def cut_sequences(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Write `df` once, with the cut of each row as column `_cut`.

    Cuts ascend along `keys`, then `order`; NULLs come first. Rows equal in both stay in one
    cut, so `order` should tell a key's rows apart.
    """
    ranged = df.repartitionByRange(*[F.col(name) for name in (*keys, *order)])
    return materialize(ranged.withColumn(CUT, F.spark_partition_id()), "sequence-cuts")


def scan(cut: DataFrame, keys: Sequence[str], order: Sequence[str], *,
         earlier: Mapping[str, Column] | None = None, later: Mapping[str, Column] | None = None,
         sums: Mapping[str, Column] | None = None) -> DataFrame:
    """Add columns that look along each key's sequence, without the row itself.

    `earlier` and `later` give the nearest non-null value of an expression before or after
    the row, NULL where there is none; `sums` its sum over all rows before, 0 for the first.
    `cut` comes from `cut_sequences` with the same `keys` and `order`, perhaps with rows left
    out or columns added.
    """
    earlier, later, sums = dict(earlier or {}), dict(later or {}), dict(sums or {})
    values = {f"_of_{name}": value for name, value in {**earlier, **later, **sums}.items()}
    rows = cut.select("*", *(value.alias(name) for name, value in values.items()))
    key = F.struct(*keys)
    inside = Window.partitionBy(*keys, CUT).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    after = inside.rowsBetween(1, Window.unboundedFollowing)
    here = rows.select(
        "*",
        *(F.last(f"_of_{n}", ignorenulls=True).over(before).alias(f"_in_{n}") for n in earlier),
        *(F.first(f"_of_{n}", ignorenulls=True).over(after).alias(f"_in_{n}") for n in later),
        *(F.sum(f"_of_{n}").over(before).alias(f"_in_{n}") for n in sums))

    # keys that lie across a border are the first or last of their cut
    place = F.struct(*order)
    ends = rows.groupBy(CUT).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    borders = ends.select(F.explode(F.array("low", "high")).alias("_key")).groupBy("_key").agg(
        F.count("*").alias("cuts")).where("cuts > 1").select("_key")

    def edge(name: str, pick) -> Column:
        value = F.col(f"_of_{name}")
        return pick(F.struct(value.alias("value")), F.when(value.isNotNull(), place)).alias(name)

    parts = rows.select("*", key.alias("_key")).join(F.broadcast(borders), "_key").groupBy(
        "_key", CUT).agg(*(edge(n, F.max_by) for n in earlier), *(edge(n, F.min_by) for n in later),
                         *(F.sum(f"_of_{n}").alias(n) for n in sums), F.count("*").alias("_rows"))
    across = Window.partitionBy("_key").orderBy(CUT)
    passed, coming = (across.rowsBetween(Window.unboundedPreceding, -1),
                      across.rowsBetween(1, Window.unboundedFollowing))
    handed = parts.select(
        *(F.col("_key")[name].alias(f"_key_{name}") for name in keys), F.col(CUT).alias("_key_cut"),
        *(F.last(n, ignorenulls=True).over(passed)["value"].alias(f"_out_{n}") for n in earlier),
        *(F.first(n, ignorenulls=True).over(coming)["value"].alias(f"_out_{n}") for n in later),
        *(F.sum(n).over(passed).alias(f"_out_{n}") for n in sums))
    same = [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in keys]
    joined = here.join(F.broadcast(handed), [*same, F.col(CUT) == F.col("_key_cut")], "left")

    def total(name: str) -> Column:
        zero = F.lit(0)
        return F.coalesce(f"_in_{name}", zero) + F.coalesce(f"_out_{name}", zero)

    return joined.select(
        *cut.columns, *(F.coalesce(f"_in_{n}", f"_out_{n}").alias(n) for n in (*earlier, *later)),
        *(total(n).alias(n) for n in sums))
