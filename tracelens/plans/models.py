"""Models fitted on the trace with Spark ML: eviction risk and usage profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.rows import literal_rows
from tracelens.plans.common import on_trace
from tracelens.plans.tasks import labelled_runs
from tracelens.schemas import TASK_KEY
from tracelens.session import materialize

RISK_FEATURES = ["class_0", "class_1", "class_2", "class_3", "priority",
                 "req_cpu", "req_ram", "req_disk", "constraint"]


def eviction_examples(task_events: DataFrame) -> DataFrame:
    """Counted task runs as examples: label 1 if evicted, 0 if finished, killed or lost.

    Features come from the run's first event: one-hot scheduling class 0-3,
    priority / 11, the three requests and the constraint flag; NULL becomes 0.
    """
    carry = ["scheduling_class", "priority", "resource_req_cpu", "resource_req_ram",
             "resource_req_disk", "constraint"]
    pairs = labelled_runs(task_events, carry)
    evicted, ended = F.col("evicted"), F.col("not_evicted")
    cls = F.col("prev_scheduling_class")
    feats = [F.when(cls == c, 1.0).otherwise(0.0).alias(f"class_{c}") for c in range(4)]
    feats += [
        F.coalesce(F.col("prev_priority").cast("double") / 11.0, F.lit(0.0)).alias("priority"),
        F.coalesce(F.col("prev_resource_req_cpu"), F.lit(0.0)).alias("req_cpu"),
        F.coalesce(F.col("prev_resource_req_ram"), F.lit(0.0)).alias("req_ram"),
        F.coalesce(F.col("prev_resource_req_disk"), F.lit(0.0)).alias("req_disk"),
        F.coalesce(F.col("prev_constraint").cast("double"), F.lit(0.0)).alias("constraint"),
    ]
    return pairs.where(evicted | ended).select(
        F.when(evicted, 1.0).otherwise(0.0).alias("label"), *feats)


def _newton_logistic(examples: DataFrame, features: list[str], reg: float,
                     max_iter: int = 50, tol: float = 1e-10) -> list[float]:
    """Exact minimiser of mean log-loss + reg * ||w||^2 (intercept unpenalised).

    Each Newton step is one distributed aggregate over the examples: the loss,
    the gradient and the Hessian are sums over rows, reduced per task and then
    merged, so a step costs one pass whatever the data size. Only the
    (d+1) x (d+1) system, d features, is solved on the driver. A step that
    raises the loss is halved.
    """
    import numpy as np

    x = [F.lit(1.0)] + [F.col(f) for f in features]
    d = len(x)
    penalty = np.eye(d) * 2 * reg
    penalty[0, 0] = 0.0

    def moments(w):
        z = sum((F.lit(float(wi)) * xi for wi, xi in zip(w, x)), F.lit(0.0))
        # Score each row once; the sums below only multiply plain columns.
        scored = (examples.select("label", *features, z.alias("_z"))
                  .select("label", *features, "_z", (1.0 / (1.0 + F.exp(-F.col("_z")))).alias("_p"))
                  .select(*features,
                          (F.col("_p") - F.col("label")).alias("_r"),
                          (F.col("_p") * (1 - F.col("_p"))).alias("_w"),
                          (F.log1p(F.exp(-F.abs("_z"))) + F.greatest("_z", F.lit(0.0))
                           - F.col("label") * F.col("_z")).alias("_loss")))
        cols = [F.lit(1.0)] + [F.col(f) for f in features]
        aggs = [F.count(F.lit(1)).alias("n"), F.sum("_loss").alias("loss")]
        aggs += [F.sum(F.col("_r") * cols[j]).alias(f"g{j}") for j in range(d)]
        aggs += [F.sum(F.col("_w") * cols[j] * cols[k]).alias(f"h{j}_{k}")
                 for j in range(d) for k in range(j, d)]
        row = scored.agg(*aggs).collect()[0]
        n = max(row["n"], 1)
        grad = np.array([row[f"g{j}"] or 0.0 for j in range(d)]) / n + penalty @ w
        hess = np.zeros((d, d))
        for j in range(d):
            for k in range(j, d):
                hess[j, k] = hess[k, j] = (row[f"h{j}_{k}"] or 0.0) / n
        loss_value = (row["loss"] or 0.0) / n + reg * float(w[1:] @ w[1:])
        return loss_value, grad, hess + penalty

    w = np.zeros(d)
    loss, grad, hess = moments(w)
    for _ in range(max_iter):
        step = np.linalg.solve(hess, grad)
        if np.max(np.abs(step)) < tol:
            break
        candidate = w - step
        new_loss, new_grad, new_hess = moments(candidate)
        # Halve a step that clearly raises the loss (beyond rounding noise).
        for _ in range(30):
            if new_loss <= loss + 1e-12 * max(1.0, abs(loss)):
                break
            step = step / 2
            candidate = w - step
            new_loss, new_grad, new_hess = moments(candidate)
        w, loss, grad, hess = candidate, new_loss, new_grad, new_hess
    else:
        raise RuntimeError(f"the weights did not converge in {max_iter} steps")
    return [float(v) for v in w]


def eviction_risk_model(task_events: DataFrame, reg: float = 0.0005,
                        method: str = "newton") -> DataFrame:
    """L2-regularised logistic regression of eviction on the run's first event.

    Minimises the mean log-loss plus `reg` times the sum of squared weights,
    the intercept unpenalised. The examples are written once to the shared
    folder. `method="newton"` (default) takes exact Newton steps, one pass over
    the examples each, and converges in a handful of passes; `method="lbfgs"`
    uses Spark ML's LogisticRegression (regParam = 2 * reg with
    standardization off, which penalises the unscaled weights), which needs
    far more passes.
    """
    examples = materialize(eviction_examples(task_events), "eviction_examples")
    if method == "newton":
        weights = _newton_logistic(examples, RISK_FEATURES, reg)
    else:
        from pyspark.ml.classification import LogisticRegression
        from pyspark.ml.feature import VectorAssembler

        data = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features").transform(examples)
        model = LogisticRegression(
            regParam=2 * reg, elasticNetParam=0.0, standardization=False, fitIntercept=True,
            maxIter=500, tol=1e-10, family="binomial").fit(data)
        weights = [float(model.intercept), *[float(v) for v in model.coefficients.toArray()]]
    rows = list(zip(["intercept", *RISK_FEATURES], weights))
    return literal_rows(task_events.sparkSession, [("feature", "string"), ("weight", "double")],
                        rows)


def task_usage_profiles(task_usage: DataFrame) -> DataFrame:
    """Per task: mean CPU rate, mean memory and peak local disk over its usage rows."""
    return task_usage.groupBy(*TASK_KEY).agg(
        F.coalesce(F.avg("mean_cpu_usage_rate"), F.lit(0.0)).alias("mean_cpu"),
        F.coalesce(F.avg("canonical_memory_usage"), F.lit(0.0)).alias("mean_memory"),
        F.coalesce(F.max("mean_local_disk_space_used"), F.lit(0.0)).alias("peak_disk"))


def usage_profile_clusters(task_usage: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster tasks by their CPU, memory and disk usage profile with k-means.

    Profiles are log1p-scaled (usage is heavy-tailed) and standardised before
    Spark ML's k-means|| runs; returns each task's cluster and its profile.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = task_usage_profiles(task_usage)
    logged = profiles.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_l_{c}")
                                    for c in ("mean_cpu", "mean_memory", "peak_disk")])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_l_mean_cpu", "_l_mean_memory", "_l_peak_disk"],
                        outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select(
        *TASK_KEY, F.col("cluster").cast("int").alias("cluster"),
        "mean_cpu", "mean_memory", "peak_disk")


eviction_risk_model_job = on_trace(eviction_risk_model, "task_events")
usage_profile_clusters_job = on_trace(usage_profile_clusters, "task_usage", ordered=False)
