"""Equi-joins, lookups and blocklist exclusion.

Broadcasting is only used behind a measured size: ``bounded_broadcast`` measures
the small side first and broadcasts it only when it is under both the row limit and the
byte limit; beyond them the join stays a shuffle join, which adaptive
execution can still split when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side shipped whole to every task: a row bound and a byte bound.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows of ``df`` and their bytes: 16 per value, and the full length of text and nested values."""
    long = [F.octet_length(F.col(f"`{f.name}`").cast("string")) for f in df.schema if not isinstance(f.dataType, _FIXED_WIDTH)]
    text = sum((F.coalesce(F.sum(one), F.lit(0)) for one in long), F.lit(0))
    rows, size = df.agg(F.count("*"), text).first()
    return rows, int(size) + 16 * rows * (1 + len(df.columns))


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` is measured to be within both bounds, else ``df`` unchanged.

    Beyond the bounds Spark joins by shuffle, with the same result."""
    rows, size = measured_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def pair_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    key_name: str | None = None,
    null_safe: bool = False,
    defaults: Mapping[str, object] | None = None,
    skew_safe: bool = False,
) -> DataFrame:
    """Join on ``left_key = right_key`` keeping one merged key column.

    The merged key (``key_name``, default ``left_key``) is the left key, or for rows
    without a left match the right key, so it is never null for a non-null key. With
    ``null_safe`` null keys match each other, as keyed RDD joins do. ``defaults`` fills
    the named columns of rows whose other side is missing (a placeholder for an absent
    match); a matched row keeps its nulls.

    With ``skew_safe`` an outer join is computed as the inner join plus anti joins
    against the *distinct* keys of the other side. Adaptive execution can split a hot
    key of an inner join on both sides, and the distinct key sets hold each hot key
    once, so no task receives all rows of a key; an outer join done directly can only
    be split on its preserved side (and not at all when it is full).
    """
    key_name = key_name or left_key
    lk, rk = "_lk", "_rk"
    a = left.withColumnRenamed(left_key, lk).withColumn("_in_left", F.lit(True))
    b = right.withColumnRenamed(right_key, rk).withColumn("_in_right", F.lit(True))

    def matches(x: Column, y: Column) -> Column:
        return x.eqNullSafe(y) if null_safe else x == y

    if skew_safe and how in ("left", "right", "full", "left_outer", "right_outer", "full_outer", "outer"):
        kind = {"left_outer": "left", "right_outer": "right", "full_outer": "full", "outer": "full"}.get(how, how)
        parts = [a.join(b, matches(a[lk], b[rk]), "inner")]
        if kind in ("left", "full"):
            b_keys = b.select(F.col(rk).alias("_bk")).distinct()
            parts.append(a.join(b_keys, matches(a[lk], b_keys["_bk"]), "left_anti"))
        if kind in ("right", "full"):
            a_keys = a.select(F.col(lk).alias("_ak")).distinct()
            parts.append(b.join(a_keys, matches(b[rk], a_keys["_ak"]), "left_anti"))
        order = parts[0].columns
        joined = parts[0]
        for part in parts[1:]:
            joined = joined.unionByName(part, allowMissingColumns=True)
        joined = joined.select(*order)
    else:
        joined = a.join(b, matches(a[lk], b[rk]), how)
    fills: dict[str, Column] = {}
    for c, value in (defaults or {}).items():
        side = "_in_right" if c in right.columns else "_in_left"
        fills[c] = F.when(F.col(side).isNull(), F.lit(value)).otherwise(F.col(c))
    joined = joined.withColumns(fills) if fills else joined
    others = [c for c in joined.columns if c not in (lk, rk, "_in_left", "_in_right")]
    return joined.select(F.coalesce(F.col(lk), F.col(rk)).alias(key_name), *others)


def one_row_per_key(dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Reduce a lookup table to one row per key, deterministically.

    When a key has several differing rows, the smallest row (by the listed columns)
    wins, so the choice does not depend on partitioning and the same row serves every
    fact with that key.
    """
    pick = F.min(F.struct(*[F.col(c) for c in columns])).alias("_pick")
    return dim.groupBy(key).agg(pick).select(key, *[F.col(f"_pick.{c}").alias(c) for c in columns])


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str],
    miss_defaults: Mapping[str, object] | None = None,
    matched_key: str | None = None,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Enrich each fact with ``columns`` of its dimension row; never multiplies facts.

    The dimension is reduced to one row per key first. Defaults in ``miss_defaults``
    apply only to facts without a match (a matched null stays null). If
    ``matched_key`` is given it names an output column holding the fact key on a
    match and its miss default otherwise.
    """
    miss_defaults = dict(miss_defaults or {})
    reduced = one_row_per_key(dim, dim_key, columns).withColumn("_hit", F.lit(True))
    reduced = reduced.withColumnRenamed(dim_key, "_dk")
    side = bounded_broadcast(reduced, max_broadcast_rows)
    joined = facts.join(side, facts[fact_key] == side["_dk"], "left")
    hit = F.col("_hit").isNotNull()
    out = {}
    for c in columns:
        if c in miss_defaults:
            out[c] = F.when(hit, F.col(c)).otherwise(F.lit(miss_defaults[c]))
    if matched_key:
        default = miss_defaults.get(matched_key, None)
        out[matched_key] = F.when(hit, F.col(fact_key)).otherwise(F.lit(default))
    return joined.withColumns(out).drop("_dk", "_hit") if out else joined.drop("_dk", "_hit")


def active_entries(blocklist: DataFrame, key: str = "ip", flag: str = "flag") -> DataFrame:
    """Distinct keys with at least one active entry (flag = 1); lifted or null flags never block."""
    return blocklist.where(F.col(flag) == 1).select(key).distinct()


def exclude_blocked(
    records: DataFrame,
    blocklist: DataFrame,
    record_key: str | Column,
    list_key: str = "ip",
    flag: str = "flag",
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Records whose key is not actively blocked (a left anti join).

    Keys compare exactly; records are never multiplied by repeated list rows. Works on
    streaming ``records`` with a static ``blocklist``.
    """
    active = active_entries(blocklist, list_key, flag).withColumnRenamed(list_key, "_blocked")
    side = bounded_broadcast(active, max_broadcast_rows)
    key = F.col(record_key) if isinstance(record_key, str) else record_key
    return records.join(side, key == side["_blocked"], "left_anti")
