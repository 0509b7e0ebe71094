"""Structured Streaming jobs: the trace analyses kept up to date as logs arrive.

Logs arrive as Parquet files in a folder; each micro-batch takes the next file(s)
in arrival order. Every job checkpoints its progress (and any operator state)
under `<out_dir>/_checkpoint`, so running it again with the same `out_dir`
resumes where it stopped. Every micro-batch writes to partitions named by its id,
so a batch replayed after a failure replaces what it wrote before and is never
counted twice; results are aggregates over these partitions. No row is dropped for arriving late: there is no watermark, and a
late row takes its place by timestamp among its key's stored events. All work
runs as Spark DataFrame jobs; no Python runs per key or per row.

Each `stream_*` function runs its query until every file present has been
processed (an available-now trigger) and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.functions.columns import floor_div, format_duration, percentage
from tracelens.operators.sequences import consecutive_pairs, time_in_state
from tracelens.plans.state import task_state_table, task_state_view
from tracelens.plans.tasks import eviction_probability_by
from tracelens.schemas import MICROS_PER_HOUR, ORDERED_TABLES, SCHEMAS, TASK_KEY, MachineEvent
from tracelens.sources.batches import read_batches, write_batch
from tracelens.sources.trace_tables import POSITION, position_column, with_seq


def read_log_stream(spark: SparkSession, source: str, table: str, *, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one log's Parquet files from `source` with the log's fixed schema.

    `source` is a folder or a glob of files and folders. A micro-batch takes all
    files that wait unless `max_files_per_trigger` is given: few large batches
    touch stored keys less often than many small ones.
    """
    schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    df = reader.parquet(source)
    if table in ORDERED_TABLES:
        df = df.select(*schema.fieldNames(), position_column())
    return df


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# Streaming class counts ------------------------------------------------------


def stream_class_counts(spark: SparkSession, job_source: str, task_source: str, out_dir: str, *,
                        job_glob: str | None = None, task_glob: str | None = None) -> DataFrame:
    """Running count of job and task event rows per scheduling class."""
    jobs = read_log_stream(spark, job_source, "job_events", file_glob=job_glob)
    tasks = read_log_stream(spark, task_source, "task_events", file_glob=task_glob)
    classes = jobs.select("scheduling_class").unionByName(tasks.select("scheduling_class"))
    counts = f"{out_dir}/class_counts"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("scheduling_class").agg(F.count("*").alias("n_events")),
                    counts, batch_id)

    _run(classes, sink, f"{out_dir}/_checkpoint")
    return read_batches(spark, counts, "scheduling_class int, n_events bigint").groupBy(
        "scheduling_class").agg(F.sum("n_events").alias("n_events"))


# Per-key event state shared by the eviction and downtime streams -------------

# Buckets of the per-key event store; a micro-batch reads only the buckets of
# the keys it brings.
EVENT_STORE_BUCKETS = 64


def _stream_by_key(spark: SparkSession, events: DataFrame, keys: list[str], out_dir: str,
                   measure, groups: list[str], sums: list[str]) -> str:
    """Keep `sum over keys of measure(key's events)` exact as events stream in.

    `measure(df)` is a batch analysis returning `groups` + `sums` columns whose
    value is a sum over keys. Each micro-batch appends its events to an event
    store partitioned by (key-hash bucket, batch id), then reruns `measure` on
    the affected keys' events before and after the batch, and stores the
    difference. A late event therefore takes its place by timestamp, and
    everything runs as ordinary Spark jobs. A replayed batch sees the same
    earlier batches and replaces its own events and difference, so it is
    neither lost nor counted twice. Returns the path of the differences
    (see `sources.batches`), whose sums are the totals.
    """
    store = f"{out_dir}/events"
    changes = f"{out_dir}/changes"
    key = F.struct(*[F.col(k) for k in keys])
    bucket = F.pmod(F.xxhash64(*keys), F.lit(EVENT_STORE_BUCKETS)).cast("int")

    def negate(df: DataFrame) -> DataFrame:
        return df.select(*groups, *[(-F.col(c)).alias(c) for c in sums])

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Cut by ranges of (bucket, key): as many tasks write as the data calls for,
        # and each file covers a narrow key range.
        (batch.withColumn("bucket", bucket).withColumn("batch_id", F.lit(batch_id))
         .repartitionByRange("bucket", *keys).sortWithinPartitions("bucket", *keys)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket", "batch_id").parquet(store))
        stored = spark.read.parquet(store)
        current = stored.where(F.col("batch_id") == batch_id)
        touched = [r.bucket for r in current.select("bucket").distinct().collect()]
        if not touched:
            return
        affected = current.select(key.alias("_key")).distinct()
        earlier = stored.where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
        old = (earlier.withColumn("_key", key).join(affected, "_key", "left_semi")
               .drop("_key", "bucket", "batch_id"))
        new = old.unionByName(current.drop("bucket", "batch_id"))
        change = measure(new).unionByName(negate(measure(old)))
        write_batch(change.groupBy(*groups).agg(*(F.sum(c).alias(c) for c in sums)), changes, batch_id)

    _run(events, sink, f"{out_dir}/_checkpoint")
    return changes


def stream_eviction_probability(spark: SparkSession, source: str, out_dir: str, *,
                                file_glob: str | None = None) -> DataFrame:
    """Eviction probability per class, kept exact as task events stream in.

    A new or late event is placed by (timestamp, arrival position) among its
    task's earlier events, the task's runs are re-labelled, and only the change
    of the per-class counts is added to the running totals.
    """
    events = read_log_stream(spark, source, "task_events", file_glob=file_glob).select(
        "job_id", "task_index", "timestamp", POSITION, "event_type", "scheduling_class")

    def measure(df: DataFrame) -> DataFrame:
        return eviction_probability_by(df, "scheduling_class").select(
            "scheduling_class", "n_evicted", "n_not_evicted")

    counts = ["n_evicted", "n_not_evicted"]
    changes = _stream_by_key(spark, events, list(TASK_KEY), out_dir, measure,
                             ["scheduling_class"], counts)
    totals = read_batches(
        spark, changes, "scheduling_class int, n_evicted bigint, n_not_evicted bigint").groupBy(
            "scheduling_class").agg(*(F.sum(c).alias(c) for c in counts))
    total = F.col("n_evicted") + F.col("n_not_evicted")
    return totals.select(
        "scheduling_class", *counts,
        F.when(total == 0, F.lit(0.0)).otherwise(F.col("n_evicted") / total).alias("probability"))


def stream_machine_downtime(spark: SparkSession, source: str, out_dir: str, *,
                            file_glob: str | None = None, time_unit: str = "us") -> DataFrame:
    """Cluster running time, down time and share lost, kept exact as machine events arrive.

    Totals are exact decimal(38, 0): each micro-batch adds the change of the
    affected machines' running and down time.
    """
    events = read_log_stream(spark, source, "machine_events", file_glob=file_glob).select(
        "machine_id", "timestamp", POSITION, "event_type")

    def measure(df: DataFrame) -> DataFrame:
        pairs = consecutive_pairs(df, ["machine_id"], ["timestamp", "event_type"])
        return time_in_state(pairs, [MachineEvent.REMOVE])

    times = ["time_running", "time_down"]
    changes = _stream_by_key(spark, events, ["machine_id"], out_dir, measure, [], times)
    totals = read_batches(
        spark, changes, "time_running decimal(38,0), time_down decimal(38,0)").agg(
            *(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)").alias(c) for c in times))
    return totals.select(
        "time_running", "time_down",
        percentage(F.col("time_down"), F.col("time_running") + F.col("time_down")).alias("pct_lost"),
        format_duration("time_running", time_unit).alias("time_running_hms"),
        format_duration("time_down", time_unit).alias("time_down_hms"))


# Hourly usage ----------------------------------------------------------------


def stream_hourly_usage(spark: SparkSession, source: str, out_dir: str, *,
                        file_glob: str | None = None) -> DataFrame:
    """Hourly usage totals in tumbling one-hour windows of start_time, late rows included.

    Each micro-batch writes its per-(hour, task) partial sums to partitions
    named by trace day and batch id, then recomputes only the days it touched
    from their partials and overwrites those days' result partitions. A replayed
    batch rewrites the same partitions, so nothing is counted twice, and the
    work per batch grows with the days it touches, not with the whole table.
    """
    usage = read_log_stream(spark, source, "task_usage", file_glob=file_glob)
    partials_path, results_path = f"{out_dir}/partials", f"{out_dir}/hourly"
    window_s = (F.col("end_time").cast("double") - F.col("start_time").cast("double")) / 1e6
    cpu = F.col("mean_cpu_usage_rate") * window_s
    hour = floor_div("start_time", MICROS_PER_HOUR)
    day = F.floor(F.col("hour") / 24).cast("bigint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(hour.alias("hour"), "job_id", "task_index").agg(
            F.count(F.lit(1)).alias("n"), F.sum(cpu).alias("cpu"), F.count(cpu).alias("n_cpu"),
            F.sum("canonical_memory_usage").alias("mem"),
            F.count("canonical_memory_usage").alias("n_mem"))
            .withColumn("day", day).withColumn("batch_id", F.lit(batch_id)))
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(partials_path))
        days = [r.day for r in partial.select("day").distinct().collect()]
        if not days:
            return
        touched = spark.read.parquet(partials_path).where(F.col("day").isin(days))
        per_task = touched.groupBy("day", "hour", "job_id", "task_index").agg(
            *[F.sum(c).alias(c) for c in ("n", "cpu", "n_cpu", "mem", "n_mem")])
        result = per_task.groupBy("day", "hour").agg(
            F.sum("n").alias("n_windows"), F.count(F.lit(1)).alias("n_tasks"),
            F.when(F.sum("n_cpu") > 0, F.sum("cpu")).alias("cpu_seconds"),
            (F.sum("mem") / F.sum("n_mem")).alias("mean_memory"))
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(results_path))

    _run(usage, sink, f"{out_dir}/_checkpoint")
    return read_batches(spark, results_path, "hour bigint, n_windows bigint, n_tasks bigint, "
                        "cpu_seconds double, mean_memory double")


# Task events ingest and task state -------------------------------------------


def stream_task_events_ingest(spark: SparkSession, source: str, out_dir: str, *,
                              file_glob: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving task events to a typed table exactly once, with an arrival seq.

    Every row is stored with its file and its place there; seq is derived from them
    when the table is read, so it follows file names whatever order the files were
    taken in. Each batch is written to its own partition; a replayed batch
    overwrites its own partition.
    """
    events = read_log_stream(spark, source, "task_events", file_glob=file_glob,
                             max_files_per_trigger=max_files_per_trigger)
    table_path = f"{out_dir}/task_events"
    cols = SCHEMAS["task_events"].fieldNames()

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_path, batch_id)

    _run(events, sink, f"{out_dir}/_checkpoint")
    return with_seq(spark.read.parquet(table_path).select(*cols, POSITION))


def stream_task_state_upsert(spark: SparkSession, source: str, out_dir: str, *,
                             file_glob: str | None = None) -> DataFrame:
    """Merge each micro-batch of task events into a table keyed by task.

    A late row with an earlier timestamp never replaces a newer state, and a
    replayed batch replaces its own partition, which keeps n_events exact.
    """
    events = read_log_stream(spark, source, "task_events", file_glob=file_glob)
    table = task_state_table(spark, f"{out_dir}/task_state")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    _run(events, sink, f"{out_dir}/_checkpoint")
    return task_state_view(table)


# Disk alerts -----------------------------------------------------------------


def stream_disk_alerts(spark: SparkSession, task_source: str, usage_source: str,
                       out_dir: str) -> DataFrame:
    """Alerts for tasks that use more local disk than they requested, as both logs arrive.

    Each micro-batch stores its requests and its usage, counted per task and value, and then
    judges the tasks it touched anew: a request that arrives late still counts, and a larger one
    withdraws an alert. A task's alert is the one that its latest batch wrote.
    """
    requests = read_log_stream(spark, task_source, "task_events").select(
        *TASK_KEY, F.col("resource_req_disk").alias("requested"))
    usage = read_log_stream(spark, usage_source, "task_usage").select(
        *TASK_KEY, "start_time", F.col("mean_local_disk_space_used").alias("used"))
    key = list(TASK_KEY)
    seen, alerts = f"{out_dir}/seen", f"{out_dir}/alerts"
    key_schema = "job_id bigint, task_index int, batch int"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy(*key, "used").agg(
            F.max("requested").alias("requested"), F.min("start_time").alias("first"),
            F.count("used").alias("n")), seen, batch_id)
        stored = read_batches(spark, seen, f"{key_schema}, used double, requested double, "
                              "first bigint, n bigint").where(F.col("batch") <= batch_id)
        touched = stored.where(F.col("batch") == batch_id).select(*key).distinct()
        rows = stored.join(touched, key, "left_semi")
        requested = rows.groupBy(*key).agg(F.max("requested").alias("requested"))
        over = F.col("used") > F.col("requested")
        write_batch(rows.drop("requested").join(requested, key).groupBy(*key, "requested").agg(
            F.min(F.when(over, F.col("first"))).alias("first_overuse"),
            F.sum(F.when(over, F.col("n")).otherwise(0)).alias("n_overuses"),
            F.max(F.when(over, F.col("used"))).alias("peak_used")), alerts, batch_id)

    _run(requests.unionByName(usage, allowMissingColumns=True), sink, f"{out_dir}/_checkpoint")
    alert = ["requested", "first_overuse", "n_overuses", "peak_used"]
    latest = read_batches(spark, alerts, f"{key_schema}, requested double, first_overuse bigint, "
                          "n_overuses bigint, peak_used double").groupBy(*key).agg(
                              F.max_by(F.struct(*alert), "batch").alias("alert"))
    return latest.select(*key, "alert.*").where("n_overuses > 0")


# Jobs of (spark, trace_dir): stream a trace folder's log files ----------------


def _log(trace_dir: str, table: str) -> str:
    """A glob for one log of a trace folder, be it a single file or a folder of part files."""
    return f"{trace_dir.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def _out(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one streaming run under the shared folder."""
    from tracelens.session import new_output_dir

    return new_output_dir(spark, name)


def streaming_class_counts_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's job and task logs into running class counts."""
    return stream_class_counts(spark, _log(trace_dir, "job_events"),
                               _log(trace_dir, "task_events"), _out(spark, "stream_class_counts"))


def streaming_eviction_probability_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's task log into eviction probability per class."""
    return stream_eviction_probability(spark, _log(trace_dir, "task_events"),
        _out(spark, "stream_eviction"))


def streaming_machine_downtime_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's machine log into cluster downtime totals."""
    return stream_machine_downtime(spark, _log(trace_dir, "machine_events"),
        _out(spark, "stream_downtime"))


def streaming_hourly_usage_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's usage log into hourly usage totals."""
    return stream_hourly_usage(spark, _log(trace_dir, "task_usage"),
        _out(spark, "stream_hourly_usage"))


def streaming_task_events_ingest_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's task log into a typed table, exactly once."""
    return stream_task_events_ingest(spark, _log(trace_dir, "task_events"),
        _out(spark, "stream_ingest"))


def streaming_task_state_upsert_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's task log into the latest state of every task."""
    return stream_task_state_upsert(spark, _log(trace_dir, "task_events"),
        _out(spark, "stream_task_state"))


def streaming_disk_alerts_job(spark: SparkSession, trace_dir: str) -> DataFrame:
    """Stream a trace folder's task and usage logs into alerts for tasks over their disk request."""
    return stream_disk_alerts(spark, _log(trace_dir, "task_events"), _log(trace_dir, "task_usage"),
                              _out(spark, "stream_disk_alerts"))


# Expected result in DuckDB SQL over views named after the logs.
STREAMING_DISK_ALERTS_SQL = """
WITH r AS (SELECT job_id, task_index, max(resource_req_disk) AS requested FROM task_events GROUP BY ALL)
SELECT job_id, task_index, requested, min(start_time) AS first_overuse, count(*) AS n_overuses,
       max(mean_local_disk_space_used) AS peak_used
FROM r JOIN task_usage USING (job_id, task_index) WHERE mean_local_disk_space_used > requested GROUP BY ALL"""
