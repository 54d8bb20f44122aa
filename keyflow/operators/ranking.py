"""Sorting, ranking and top-N operators.

- ``top_k``: the k first rows under an ordering; Spark plans ``TakeOrderedAndProject``
  (a bounded heap per task), never a full sort.
- ``top_n_per_group``: the n first rows of every group. The filter on ``row_number``
  against a literal lets Spark insert ``WindowGroupLimit`` before and after the
  shuffle, so every task forwards at most n rows per group and a hot group costs no
  more than a cold one.
- ``rank_within_groups``: the position of *every* row in its group. A hash-partitioned
  window would put a hot group in one task; instead rows are range-partitioned on
  (group, order), numbered inside each partition, and each partition's offset per
  group comes from a small per-(partition, group) count table, so a group that spans
  many partitions is ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from keyflow.session import shared_dir


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order`` (a distributed bounded top-k)."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, keys: str | Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order``; equal rows each take a place."""
    w = Window.partitionBy(*_names(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_distinct_per_group(
    df: DataFrame, keys: str | Sequence[str], score: str, n: int, pick: str, name: str = "rank"
) -> DataFrame:
    """The ``n`` highest distinct ``score`` values per group, ties collapsed.

    Each (group, score) keeps the smallest ``pick`` value; the collapse is a partial
    aggregate, so a heavily tied score never gathers its rows in one task.
    """
    keys = _names(keys)
    best = df.where(F.col(score).isNotNull()).groupBy(*keys, score).agg(F.min(pick).alias(pick))
    return top_n_per_group(best, keys, [F.col(score).desc(), F.col(pick).asc()], n, name)


def top_n_list(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
    value: str,
    n: int,
    name: str = "top",
) -> DataFrame:
    """Per group, the ``value`` of its ``n`` first rows under ``order`` as an ordered list."""
    keys = _names(keys)
    ranked = top_n_per_group(df, keys, order, n, "_rank")
    collected = F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col(value).alias("v"))))
    return ranked.groupBy(*keys).agg(F.transform(collected, lambda s: s["v"]).alias(name))


def rank_within_groups(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    num_partitions: int | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    rank_type: str = "int",
) -> DataFrame:
    """1-based position of every row within its group (null keys form one group).

    Groups that may pass 2 billion rows need ``rank_type="long"``.

    Ranks run 1..n without gaps; rows equal in the group and order columns take
    consecutive ranks in either order. ``order`` must be a list of sort Columns.
    """
    keys = _names(keys)
    spark = df.sparkSession
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = (
        df.repartitionByRange(n_parts, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition index << 33) + position in the partition.
    ranged = ranged.withColumn(
        "_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    ).drop("_mono")
    # Both reads below must see the same partitions, so the numbered rows are kept first.
    shared_dir(spark)
    ranged = ranged.checkpoint()

    segments = ranged.groupBy("_pid", *keys).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    segments = segments.select(
        F.col("_pid").alias("_spid"),
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        "_first",
        "_before",
    )
    segments = bounded_broadcast(segments, max_broadcast_rows)  # at most (groups + partitions) rows
    cond = ranged["_pid"] == segments["_spid"]
    for k in keys:
        cond = cond & ranged[k].eqNullSafe(segments[f"_s_{k}"])
    joined = ranged.join(segments, cond, "inner")
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast(rank_type)
    return joined.withColumn(name, rank).drop(
        "_pid", "_pos", "_spid", "_first", "_before", *[f"_s_{k}" for k in keys]
    )
