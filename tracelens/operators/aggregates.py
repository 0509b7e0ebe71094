"""Aggregation operators: group rates, cohort means and distributed quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rate_table(df: DataFrame, group: str, hit: str, miss: str, *,
               hit_name: str = "n_evicted", miss_name: str = "n_not_evicted",
               rate_name: str = "probability") -> DataFrame:
    """Per `group`: the number of `hit` and `miss` rows and hit / (hit + miss).

    `hit` and `miss` are boolean columns; the rate is 0.0 when both counts are
    0, so groups without any labelled row still appear.
    """
    counts = df.groupBy(group).agg(
        F.count_if(F.col(hit)).alias(hit_name),
        F.count_if(F.col(miss)).alias(miss_name),
    )
    total = F.col(hit_name) + F.col(miss_name)
    return counts.select(
        group, hit_name, miss_name,
        F.when(total == 0, F.lit(0.0)).otherwise(F.col(hit_name) / total).alias(rate_name),
    )


def cohort_means(df: DataFrame, cohort_col: str, value_col: str,
                 cohorts: Sequence[int]) -> DataFrame:
    """Unweighted mean of `value_col` per listed cohort, every cohort present.

    Returns `cohort_col`, `n_tasks` and `avg_ratio` (0.0 for an empty cohort).
    One global aggregate computes a count and a mean per cohort with
    conditional aggregates (partial per task, then one small merge), and the
    single result row is unpivoted into one row per cohort; a global aggregate
    returns its row even on empty input, so no cohort can go missing.
    """
    aggs = []
    for i, c in enumerate(cohorts):
        in_cohort = F.col(cohort_col) == int(c)
        aggs += [F.count_if(in_cohort).alias(f"_n{i}"),
                 F.avg(F.when(in_cohort, F.col(value_col))).alias(f"_a{i}")]
    rows = F.array(*[
        F.struct(F.lit(int(c)).cast("int").alias(cohort_col),
                 F.col(f"_n{i}").cast("bigint").alias("n_tasks"),
                 F.coalesce(F.col(f"_a{i}"), F.lit(0.0)).alias("avg_ratio"))
        for i, c in enumerate(cohorts)])
    return df.agg(*aggs).select(F.inline(rows))


def _target_ranks(counts: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    # rank = ceil(q * n) in exact decimal arithmetic, at least 1.
    qs = F.array(*[F.lit(Decimal(str(q))).cast("decimal(10,6)") for q in quantiles])
    return (counts.select("*", F.explode(qs).alias("_q"))
            .select("*", F.greatest(F.ceil(F.col("_q") * F.col("_n")), F.lit(1))
                    .cast("bigint").alias("_k"))
            .withColumn("quantile", F.col("_q").cast("double")).drop("_q"))


# Target number of values per range sorted in one task by nearest_rank_quantiles.
ROWS_PER_RANGE = 1 << 20


def nearest_rank_quantiles(df: DataFrame, groups: Sequence[str], value_col: str,
                           quantiles: Sequence[float], *, buckets: int | None = None,
                           materialize: bool = True) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at rank ceil(q * n).

    Returns `groups`, `quantile`, `value`, one row per group with values and
    quantile. Ranks count equal values as separate entries; NULL values are
    ignored. Nothing is collected into one task: value ranges are cut into
    `buckets` ranges (by default one per ROWS_PER_RANGE values) from
    approximate quantiles (a short list on the driver),
    rows are counted per (group, range), running counts locate the range that
    holds each target rank, and only those ranges are sorted. A value held by
    many rows becomes its own single-value range and needs no sort.

    The values are read several times (range cuts, counts, sorted ranges), so
    with `materialize` they are first written once to the shared folder and
    the input plan runs once.
    """
    from pyspark.ml.feature import Bucketizer

    from tracelens.session import materialize as write_once

    groups = list(groups)
    if not groups:
        # One constant group keeps every lookup below an equi-join.
        whole = nearest_rank_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value_col,
                                       quantiles, buckets=buckets, materialize=materialize)
        return whole.drop("_all")
    values = df.where(F.col(value_col).isNotNull()).select(*groups, F.col(value_col).alias("_v"))
    if materialize:
        values = write_once(values, "quantile_values")
    if buckets is None:
        buckets = max(1, math.ceil(values.count() / ROWS_PER_RANGE))
    if buckets == 1:
        return _ranked_quantiles(values, groups, quantiles)
    probs = [i / buckets for i in range(1, buckets)]
    bounds = values.approxQuantile("_v", probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    cuts = set()
    for b in bounds:
        if b is not None and math.isfinite(b):
            cuts.add(b)
            cuts.add(math.nextafter(b, math.inf))
    if cuts:
        splits = [-math.inf, *sorted(cuts), math.inf]
        bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b",
                              handleInvalid="keep").transform(values)
    else:
        bucketed = values.withColumn("_b", F.lit(0.0))

    stats = bucketed.groupBy(*groups, "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    per_group = Window.partitionBy(*groups).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stats = stats.withColumn("_cum", F.sum("_c").over(per_group))
    counts = stats.groupBy(*groups).agg(F.sum("_c").alias("_n"))
    targets = _target_ranks(counts, quantiles)

    t, s = targets.alias("t"), stats.alias("s")
    key = [F.col(f"t.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups]
    before = F.col("s._cum") - F.col("s._c")
    located = (t.join(s, key + [(before < F.col("t._k")) & (F.col("t._k") <= F.col("s._cum"))])
               .select(*[F.col(f"t.{g}").alias(g) for g in groups], "t.quantile", "s._b",
                       "s._lo", "s._hi", (F.col("t._k") - before).alias("_local")))

    direct = located.where(F.col("_lo") == F.col("_hi")).select(
        *groups, "quantile", F.col("_lo").alias("value"))
    to_sort = located.where(F.col("_lo") != F.col("_hi")).alias("w")
    rows = bucketed.alias("r").join(
        to_sort.select(*groups, "_b").distinct().alias("d"),
        [F.col(f"r.{g}").eqNullSafe(F.col(f"d.{g}")) for g in groups]
        + [F.col("r._b") == F.col("d._b")], "left_semi")
    in_range = Window.partitionBy(*groups, "_b").orderBy("_v")
    ranked = rows.select(*groups, "_b", "_v", F.row_number().over(in_range).alias("_r")).alias("k")
    key3 = [F.col(f"k.{g}").eqNullSafe(F.col(f"w.{g}")) for g in groups] + [
        F.col("k._b") == F.col("w._b"), F.col("k._r") == F.col("w._local")]
    sorted_pick = ranked.join(to_sort, key3).select(
        *[F.col(f"w.{g}").alias(g) for g in groups], "w.quantile", F.col("k._v").alias("value"))
    return direct.unionByName(sorted_pick)


def _ranked_quantiles(values: DataFrame, groups: list[str], quantiles: Sequence[float]) -> DataFrame:
    """Nearest-rank quantiles by ranking each group in one window partition.

    Only used when all values together fit one range of ROWS_PER_RANGE rows,
    so no window partition can exceed that size.
    """
    order = Window.partitionBy(*groups).orderBy("_v")
    whole = Window.partitionBy(*groups)
    ranked = values.select(*groups, "_v", F.row_number().over(order).alias("_r"),
                           F.count(F.lit(1)).over(whole).alias("_n"))
    wanted = F.array(*[
        F.struct(F.lit(float(q)).alias("quantile"),
                 F.greatest(F.ceil(F.lit(Decimal(str(q))).cast("decimal(10,6)") * F.col("_n")),
                            F.lit(1)).cast("bigint").alias("k"))
        for q in quantiles])
    picks = ranked.select(*groups, "_v", "_r", F.inline(wanted)).where(F.col("_r") == F.col("k"))
    return picks.select(*groups, "quantile", F.col("_v").alias("value"))


def approx_quantiles(df: DataFrame, groups: Sequence[str], value_col: str,
                     quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from mergeable sketches.

    Each returned value is one of the group's values with rank error at most
    n / `accuracy`; sketches are built per task and merged, so memory per group
    stays bounded whatever its size.
    """
    qs = list(quantiles)
    agg = df.groupBy(*groups).agg(
        F.percentile_approx(value_col, qs, accuracy).alias("_vals"))
    return agg.select(
        *groups,
        F.posexplode("_vals").alias("_i", "value"),
    ).select(*groups, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1)
             .alias("quantile"), "value")
