"""Sessions and running sums over groups of any size.

Both cut a group into pieces by time, work on the pieces in many tasks and then carry a few
numbers from piece to piece, so a key that holds a third of all rows is no one task's burden.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import written_once


def stretches(rows: DataFrame, keys: Sequence[str], time: str, gap_s: int, totals: Mapping[str, Column]) -> DataFrame:
    """Rows added up per ``keys`` and stretch of ``gap_s`` seconds: ``first`` and ``last`` time, and the ``totals``.

    The rows of one stretch always share a session, so no session needs them one by one."""
    number = F.floor(F.unix_micros(time) / (gap_s * 1_000_000))
    sums = [total.alias(name) for name, total in totals.items()]
    return rows.groupBy(*keys, number.alias("_stretch")).agg(F.min(time).alias("first"), F.max(time).alias("last"), *sums).drop("_stretch")


def joined_stretches(pieces: DataFrame, keys: Sequence[str], gap_s: int, totals: Sequence[str]) -> DataFrame:
    """Stretches (``first``, ``last`` and ``totals``) joined where at most ``gap_s`` seconds lie between them."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = pieces.withColumn("_opens", F.coalesce((pause > gap_s * 1_000_000).cast("int"), F.lit(1)))
    numbered = opened.withColumn("_session", F.sum("_opens").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(name).alias(name) for name in totals]
    ).drop("_session")


def gap_sessions(
    rows: DataFrame, keys: Sequence[str], time: str, gap_s: int, totals: Mapping[str, Column]
) -> DataFrame:
    """Sessions per ``keys`` that end when more than ``gap_s`` seconds pass without a row.

    Returns ``keys``, ``session_start``, ``session_end`` and the ``totals``, which must be sums
    or counts of rows. Most rows are added up before the shuffle; a group puts only its
    stretches of ``gap_s`` seconds in order, however many rows they have.
    """
    joined = joined_stretches(stretches(rows, keys, time, gap_s, totals), keys, gap_s, list(totals))
    return joined.withColumnsRenamed({"first": "session_start", "last": "session_end"})


def running_sum(
    rows: DataFrame, keys: Sequence[str], piece: Column, order: Sequence[Column], value: Column, name: str
) -> DataFrame:
    """``rows`` with the sum of ``value`` from the first row of their group through each row.

    ``piece`` cuts a group into consecutive stretches of ``order``. Sums run inside each piece
    first; then every piece adds the total of those before it. Equals ``sum(value)`` over a
    window of the whole group, whose rows would all meet in one task.
    """
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = rows.withColumn("_piece", piece).withColumn("_value", value)
    cut = written_once(cut.withColumn("_inside", F.sum("_value").over(inside)), "running-sums")
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(*keys, "_piece").agg(F.sum("_value").alias("_total"))
    carried = totals.select(*keys, "_piece", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    sides = carried.withColumnsRenamed({key: f"_of_{key}" for key in keys} | {"_piece": "_of_piece"})
    same = F.col("_piece") == F.col("_of_piece")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    summed = cut.join(sides, same).withColumn(name, F.coalesce("_inside", F.lit(0)) + F.col("_before"))
    return summed.select(*rows.columns, name)
