"""A compact filter of 64-bit hashes that lets tasks skip rows which a later join would drop.

The filter never misses a hash that was put in. Its size is bounded; beyond that size more
rows pass to the join, which still decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHUNK = 32768  # bits per row of the bitmap aggregate


class HashFilter(NamedTuple):
    """Two bits per hash in a table of ``2 ** log_bits`` bits."""

    table: np.ndarray
    log_bits: int


def may_hold(known: tuple[np.ndarray, int], hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit hashes may have been put into the filter."""
    table, log_bits = known
    mask = np.uint64((1 << log_bits) - 1)

    def bit(values: np.ndarray) -> np.ndarray:
        return (table[(values >> np.uint64(3)).astype(np.int64)] >> (values & np.uint64(7)).astype(np.uint8)) & 1

    found = bit(hashes & mask).astype(bool)
    rest = np.flatnonzero(found)
    found[rest] = bit((hashes[rest] >> np.uint64(32)) & mask)
    return found


def share_filter(spark: SparkSession, known: HashFilter) -> Broadcast:
    """Send the filter to the executors once (as a plain tuple, which any worker can read)."""
    return spark.sparkContext.broadcast(tuple(known))


def build_filter(hashes: DataFrame, column: str = "hash", max_log_bits: int = 27) -> HashFilter:
    """Build the filter from a long column with Spark. At most ``2 ** max_log_bits`` bits
    (16 MB by default, 32 at most since each half of a hash gives one bit) reach the driver."""
    count = hashes.count()
    log_bits = min(max_log_bits, max(20, (16 * count).bit_length()))
    mask = (1 << log_bits) - 1
    value = F.col(column)
    halves = (value.bitwiseAND(F.lit(mask)) + 1, F.shiftrightunsigned(value, 32).bitwiseAND(F.lit(mask)) + 1)
    rows = (
        hashes.where(value.isNotNull())
        .select(F.explode(F.array(*halves)).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << log_bits) // 8, np.uint8)
    for part, bits in rows:
        at = (part - 1) * _CHUNK // 8
        table[at : at + _CHUNK // 8] = np.frombuffer(bits, np.uint8)
    return HashFilter(table, log_bits)
