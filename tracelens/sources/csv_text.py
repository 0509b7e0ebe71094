"""Headerless, unquoted comma-separated text: the trace's original file format.

Each line holds a row's fields in stored order separated by commas; an empty
field is NULL. Quotes are ordinary characters, so a line is split on every
comma. Parsing is done with built-in expressions (split, element_at, try_cast),
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.schemas import SCHEMAS
from tracelens.sources.trace_tables import POSITION


def _render_field(col: str, dtype: T.DataType) -> Column:
    # Doubles are written with Java's shortest round-trip decimal text, so they
    # read back to the same value; NULL becomes an empty field.
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def render_csv_lines(df: DataFrame, table: str) -> DataFrame:
    """One `value` string per row: its fields in stored order, comma separated."""
    schema = SCHEMAS[table]
    fields = [_render_field(f.name, f.dataType) for f in schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def write_csv_log(df: DataFrame, table: str, out_path: str) -> None:
    """Write rows of `table` as headerless comma-separated text files."""
    render_csv_lines(df, table).write.mode("errorifexists").text(out_path)


def _parse_field(parts: Column, index: int, dtype: T.DataType) -> Column:
    raw = F.element_at(parts, index + 1)
    if isinstance(dtype, T.StringType):
        return F.when(raw != "", raw)
    return raw.try_cast(dtype)


def parse_csv_lines(lines: DataFrame, table: str, min_fields: int = 6) -> DataFrame:
    """Parse a `value` column of text lines into the typed columns of `table`.

    Lines with fewer than `min_fields` fields are dropped; missing trailing
    fields, empty fields and fields that do not parse as their type are NULL.
    """
    schema = SCHEMAS[table]
    parts = F.split(F.col("value"), ",", -1)
    extra = [c for c in lines.columns if c != "value"]
    return (lines.select(parts.alias("_parts"), *extra)
            .where(F.size("_parts") >= min_fields)
            .select(*[_parse_field(F.col("_parts"), i, f.dataType).alias(f.name)
                      for i, f in enumerate(schema.fields)], *extra))


def read_csv_log(spark: SparkSession, path: str, table: str, *, position: bool = True,
                 min_fields: int = 6) -> DataFrame:
    """Read a headerless comma-separated log with the fixed schema of `table`.

    With `position`, rows get the `pos` column: the file path, then the byte
    offset of the file split and an id that increases along the split's lines.
    """
    lines = spark.read.text(path)
    if position:
        lines = lines.select(
            "value",
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.struct(F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("line")).alias("row"),
            ).alias(POSITION),
        )
    return parse_csv_lines(lines, table, min_fields)


def convert_csv_trace(spark: SparkSession, csv_dir: str, out_dir: str,
                      tables: tuple[str, ...] | None = None) -> dict[str, str]:
    """Convert headerless CSV logs (`<csv_dir>/<table>/...`) to `<out_dir>/<table>.parquet`.

    Event logs are sorted by arrival position (file, then line) before writing:
    a global sort numbers the output part files in that order, so the Parquet
    table's own position (file name, then row) is the CSV arrival order and
    every ordered analysis reads the converted trace exactly as the text.
    Usage rows carry no order and are written as they come. Returns the paths.
    """
    from tracelens.schemas import ORDERED_TABLES, SCHEMAS as ALL

    written = {}
    for table in tables or tuple(ALL):
        src = f"{csv_dir.rstrip('/')}/{table}"
        out = f"{out_dir.rstrip('/')}/{table}.parquet"
        ordered = table in ORDERED_TABLES
        df = read_csv_log(spark, src, table, position=ordered)
        if ordered:
            df = df.orderBy(POSITION).drop(POSITION)
        df.write.mode("errorifexists").parquet(out)
        written[table] = out
    return written
