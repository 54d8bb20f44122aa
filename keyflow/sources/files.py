"""File sources: text lines, JSON lines, delimited text, ORC and Parquet.

Readers take a path (a file, a folder or a glob) and return a DataFrame. Parquet and
ORC scans get column pruning and predicate pushdown from the optimizer, so callers
should select and filter right after reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What a task reads at least, where there are more tasks than the cores need.
FILES_PER_TASK = 1_000
BYTES_PER_TASK = 16 * 1024 * 1024


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``value`` per line of the text files under ``path`` (terminators removed)."""
    lines = in_fewer_tasks(spark.read.option("lineSep", "\n").text(path))
    return without_return(lines, "value").select("value")


def in_fewer_tasks(files: DataFrame) -> DataFrame:
    """The rows of ``files``, as just read, with many small files to a task instead of about 32.

    Starting a task takes longer than reading a few small files. Large files keep the
    tasks that Spark gives them.
    """
    count = len(files._jdf.inputFiles())
    size = files._jdf.queryExecution().analyzed().stats().sizeInBytes()
    cores = files.sparkSession.sparkContext.defaultParallelism
    return files.coalesce(max(4 * cores, count // FILES_PER_TASK, size // BYTES_PER_TASK))


def without_return(lines: DataFrame, column: str) -> DataFrame:
    """``lines`` without the one carriage return that may end a line; others belong to the text."""
    return lines.withColumn(column, F.regexp_replace(column, r"\r\z", ""))


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None, sampling_ratio: float = 1.0
) -> DataFrame:
    """JSON lines; without ``schema`` the schema is inferred (columns in alphabetical order).

    Inference reads the data once before the job; on large inputs pass a schema or a
    ``sampling_ratio`` below 1 so that only part of the rows is read for it.
    """
    if schema:
        return spark.read.schema(schema).json(path)
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def read_csv_by_position(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Headerless comma-separated files as string columns named by position.

    Fields are not trimmed; double quotes group a field that holds commas; an empty
    field is null; missing fields are null and fields past ``len(names)`` are dropped.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return spark.read.schema(schema).csv(path).select(*names)


def read_csv_with_header(
    spark: SparkSession, path: str, sep: str = "|", comment: str = "#"
) -> DataFrame:
    """Delimited files with a header line and comment lines; all columns are strings.

    Lines starting with ``comment`` are skipped; the first remaining line of each
    file names the columns. A first pass over the lines finds these headers; files with
    different ones are read apart and united by column name, missing columns null.
    """
    lines = spark.read.text(path).select(
        F.trim("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
    )
    headers = (
        lines.where((F.col("line") != "") & ~F.col("line").startswith(comment))
        .groupBy("file")
        .agg(F.min_by("line", "place").alias("header"))
        .groupBy("header")
        .agg(F.sort_array(F.collect_list("file")).alias("files"))
        .orderBy("files")
        .collect()
    )
    reader = spark.read.option("header", True).option("sep", sep).option("comment", comment)
    if len(headers) < 2:
        return reader.csv(path)
    tables = [reader.csv([unquote(file) for file in row.files]) for row in headers]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), tables)


def read_orc(spark: SparkSession, path: str) -> DataFrame:
    """ORC files with their stored schema."""
    return spark.read.orc(path)


def read_parquet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Parquet files, optionally pruned to ``columns`` and filtered (both pushed to the scan)."""
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    return df.select(*columns) if columns else df
