"""Tables that grow by batches: one Parquet partition for each batch.

A batch's rows replace its own partition, so a batch that runs again after a failure
changes nothing. What a table says as a whole is an aggregate over all its partitions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store a batch's rows under `path`, in place of what the same batch stored before."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches under `path`; none before the first batch.

    `schema` may name the column `batch`, an int, to tell the batches apart.
    """
    nothing = spark.createDataFrame([], schema)
    try:
        stored = spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return nothing
    return stored.select(*nothing.columns)
