"""Partition layout operators: inspect, shrink, reshuffle and keep datasets.

These change how rows are spread over tasks, never which rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Per engine partition: its index, row count and smallest and largest ``value``.

    Each task aggregates its own partition before the (one row per partition) shuffle,
    so rows never move.
    """
    return (
        df.withColumn("partition_id", F.spark_partition_id())
        .groupBy("partition_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def coalesce_partitions(df: DataFrame, target: int) -> DataFrame:
    """At most ``target`` partitions by merging neighbours; never shuffles, never adds."""
    return df.coalesce(target)


def repartition_rows(df: DataFrame, n: int, keys: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``n`` partitions by a full shuffle; with ``keys`` each key value shares one.

    Without keys rows are dealt round-robin, which also splits a hot key evenly.
    """
    if keys:
        return df.repartition(n, *keys)
    return df.repartition(n)


@contextmanager
def persisted(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[DataFrame]:
    """Keep ``df`` stored for the actions inside the ``with`` block, then release it."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
