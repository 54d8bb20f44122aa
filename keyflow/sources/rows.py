"""Small tables from literal rows and integer ranges, and DataFrame/record conversion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A lookup table from literal rows with an explicit DDL schema."""
    return spark.createDataFrame(list(rows), schema)


def table_from_range(spark: SparkSession, first: int, last: int, partitions: int) -> DataFrame:
    """The integers ``first..last`` inclusive in ``partitions`` slices, as column ``id``."""
    return spark.range(first, last + 1, 1, partitions)
