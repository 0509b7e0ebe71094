"""Typed scans of the trace logs, with each row's arrival position.

The event logs are ordered: when two events of one machine or task share a
timestamp, only their position in the table says which came first. Position is
"files by name, then row within the file". Parquet scans expose both as hidden
metadata (`_metadata.file_path`, `_metadata.row_index`), which Spark computes
per row group, so the value does not depend on how files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.schemas import ORDERED_TABLES, SCHEMAS

# Name of the struct<file: string, row: bigint> column holding a row's arrival
# position. Ordering by it is ordering by file name, then row within the file.
POSITION = "pos"

# A file may hold up to 2^40 rows; the file's rank goes in the bits above.
_ROW_BITS = 40


def table_path(trace_dir: str, table: str) -> str:
    """Path of `table` inside a folder holding one `<table>.parquet` per log."""
    return f"{trace_dir.rstrip('/')}/{table}.parquet"


def position_column() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ).alias(POSITION)


def read_log(spark: SparkSession, path: str, table: str, *, position: bool | None = None) -> DataFrame:
    """Read one log from Parquet with its fixed schema (no inference).

    `path` is a file, folder or glob. The ordered logs get the `pos` column by
    default; `task_usage` does not, since its rows are never ordered by arrival.
    """
    schema = SCHEMAS[table]
    df = spark.read.schema(schema).parquet(path)
    if position is None:
        position = table in ORDERED_TABLES
    extra = [position_column()] if position else []
    return df.select(*schema.fieldNames(), *extra)


def read_trace(spark: SparkSession, trace_dir: str, tables=None, *,
               position: bool | None = None) -> dict[str, DataFrame]:
    """Read the logs of one trace folder, keyed by table name.

    `position` as in `read_log`: None gives the ordered logs their position.
    """
    names = tables or tuple(SCHEMAS)
    return {name: read_log(spark, table_path(trace_dir, name), name, position=position)
            for name in names}


def with_seq(df: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Replace `pos` by a bigint that strictly increases with arrival position.

    seq = rank of the file by name * 2^40 + row within the file. The file ranks
    come from a small aggregate over the scan's file names; adaptive execution
    broadcasts it when its measured size allows.
    """
    # One row per input file, so ranking them in one window partition is cheap.
    files = (df.select(F.col(f"{POSITION}.file").alias("file")).distinct()
             .withColumn("file_rank", F.row_number().over(Window.orderBy("file")) - 1))
    joined = df.join(files, F.col(f"{POSITION}.file") == files["file"], "left")
    seq = F.shiftleft(F.col("file_rank").cast("bigint"), _ROW_BITS) + F.col(f"{POSITION}.row")
    keep = [c for c in df.columns if c != POSITION]
    return joined.select(*[df[c] for c in keep], seq.alias(seq_col))


def load_log(spark: SparkSession, src_path: str, table: str, out_path: str) -> DataFrame:
    """Ingest one log into a typed Parquet table at `out_path`.

    Ordered logs get a bigint `seq` that restores arrival order. Rows, repeats
    and NULLs are kept exactly as stored. Returns the written table.
    """
    df = read_log(spark, src_path, table)
    if POSITION in df.columns:
        df = with_seq(df)
    df.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)
