"""Predict what tasks will need before they run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.operators.sequences import first_per_key
from tracelens.plans.common import on_trace
from tracelens.schemas import TASK_KEY
from tracelens.session import materialize

KEY = list(TASK_KEY)
FOLDS = 10
# An owner's own mean counts as much as the general one once the owner has this many jobs.
PRIOR_JOBS = 20


def peak_memory_prediction(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Peak memory of every task with usage, beside a prediction from its first event.

    Tasks use a share of the memory that they request. The expected share is the mean over
    jobs of the same owner, drawn towards the mean over all jobs where the owner has few. Jobs
    are dealt into folds, and a task's prediction leaves out all jobs of its own fold, so
    nothing measured in its own job is used. Every job counts once, however many tasks it
    has. Tasks without a request get the mean peak instead of a share.
    """
    first = first_per_key(task_events, KEY, ["user_name", "resource_req_ram"])
    peaks = task_usage.groupBy(*KEY).agg(F.max("canonical_memory_usage").alias("actual"))
    tasks = materialize(first.join(peaks.where(F.col("actual").isNotNull()), KEY).select(
        *KEY, "actual", F.col("resource_req_ram").alias("requested"),
        F.coalesce("user_name", F.lit("")).alias("owner"),
        F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).alias("fold")), "task-peaks")

    by_job = tasks.groupBy("fold", "owner", "job_id").agg(
        F.avg(F.when(F.col("requested") > 0, F.col("actual") / F.col("requested"))).alias("share"),
        F.avg("actual").alias("peak"))
    sums = [column for name in ("share", "peak")
            for column in (F.sum(name).alias(f"{name}_sum"), F.count(name).alias(f"{name}_jobs"))]
    owners, everyone = by_job.groupBy("fold", "owner").agg(*sums), by_job.groupBy("fold").agg(*sums)

    def elsewhere(column: str, group: Window) -> Column:
        return F.sum(column).over(group) - F.col(column)

    whole = Window.partitionBy()  # over one row per fold
    general = everyone.select("fold", *(
        F.when(elsewhere(f"{name}_jobs", whole) > 0,
               elsewhere(f"{name}_sum", whole) / elsewhere(f"{name}_jobs", whole)).alias(f"any_{name}")
        for name in ("share", "peak")))
    owner = Window.partitionBy("owner")  # one row per fold each
    expected = owners.select("fold", "owner", *(
        elsewhere(f"{name}_{part}", owner).alias(f"{name}_{part}")
        for name in ("share", "peak") for part in ("sum", "jobs"))).join(
            F.broadcast(general), "fold").select("fold", "owner", *(
                ((F.col(f"{name}_sum") + PRIOR_JOBS * F.col(f"any_{name}"))
                 / (F.col(f"{name}_jobs") + PRIOR_JOBS)).alias(name) for name in ("share", "peak")))
    predicted = F.when(F.col("requested") > 0, F.col("requested") * F.coalesce("share", F.lit(1.0)))
    return tasks.join(expected, ["fold", "owner"]).select(
        *KEY, "actual", F.greatest(F.coalesce(predicted, "peak", F.lit(0.0)), F.lit(0.0)).alias("predicted"))


peak_memory_prediction_job = on_trace(peak_memory_prediction, "task_events", "task_usage")
