"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelens.session import materialize

_ROW_BITS = 40  # a file may hold up to 2^40 rows; the number of the file goes above them


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` (one file or a folder of part files) of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of its key's text, modulo `folds`.

    Depends on the key alone, so a row stays in its fold however the table is
    stored. A null key falls into fold 0.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def free_name(table: DataFrame, name: str) -> str:
    """`name`, with underscores behind it until no column of the table is called so."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(table: DataFrame, name: str) -> DataFrame:
    """Add a whole number per row, as column `name`, that is the same at every reading.

    It is made of the row's file, by name, and its place there, so it does not depend on how
    files are split into tasks. Rows that do not come straight from Parquet files are written
    first.
    """
    try:
        table.select("_metadata.row_index")
    except AnalysisException:
        table = materialize(table, "numbered-rows")
    path, place = free_name(table, "file_path"), free_name(table, "file_number")
    located = table.select("*", F.col("_metadata.file_path").alias(path),
                           F.col("_metadata.row_index").alias(name))
    # one row per file
    files = table.select(F.col("_metadata.file_path").alias(path)).distinct().withColumn(
        place, F.row_number().over(Window.orderBy(path)).cast("long") - 1)
    return located.join(F.broadcast(files), path).withColumn(
        name, F.shiftleft(place, _ROW_BITS) + F.col(name)).drop(path, place)
