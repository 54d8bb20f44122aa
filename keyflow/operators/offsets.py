"""Sets of log offsets as bits, and the stretches that are missing from them.

A log's offsets are dense, so a set of them is kept as one row per 64 offsets: their bits in
a ``bigint``, with the smallest and largest offset among them. Tasks build these rows before
the shuffle, copies of an offset vanish in them, and sets combine by ``bit_or``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BITS = 64
BLOCK_BITS = 20  # one window of the gap search spans a million offsets at most


def word_of(offset: Column) -> Column:
    """Number of the 64 offsets that ``offset`` belongs to."""
    return F.shiftright(offset, 6)


def bit_is_set(bits: Column, offset: Column) -> Column:
    """True if ``offset`` is in the set whose word is ``bits``; false where there is none."""
    return F.coalesce(F.getbit(bits, offset.bitwiseAND(WORD_BITS - 1)) == 1, F.lit(False))


def offset_words(rows: DataFrame, keys: Sequence[str], offset: str = "offset") -> DataFrame:
    """The distinct offsets per ``keys``: ``word``, ``bits``, ``first`` and ``last``."""
    at = F.col(offset)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(WORD_BITS - 1).cast("int"))
    return rows.groupBy(*keys, word_of(at).alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.min(at).alias("first"), F.max(at).alias("last")
    )


def merged_words(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per word of several sets taken together."""
    return words.groupBy(*keys, "word").agg(
        F.bit_or("bits").alias("bits"), F.min("first").alias("first"), F.max("last").alias("last")
    )


def offset_gaps(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The longest runs of missing offsets between the smallest and the largest per ``keys``.

    Returns ``keys``, ``from_offset`` (first missing), ``until_offset`` (next present) and
    ``missing``. Gaps are found inside words, between the words of a block and between
    blocks, so a long log is searched by many tasks and no missing offset is ever listed.
    """
    block = F.shiftright("word", BLOCK_BITS - 6)

    def between(rows: DataFrame, parts: Sequence[str], order: str) -> DataFrame:
        following = F.lead("first").over(Window.partitionBy(*parts).orderBy(order))
        return rows.select(*keys, (F.col("last") + 1).alias("from_offset"), following.alias("until_offset"))

    blocks = words.groupBy(*keys, block.alias("block")).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    holed = words.where(F.bit_count("bits") <= F.col("last") - F.col("first"))
    present = F.filter(F.sequence("first", "last"), lambda offset: bit_is_set(F.col("bits"), offset))
    steps = F.transform(
        F.sequence(F.lit(1), F.size("present") - 1),
        lambda at: F.struct((F.get("present", at - 1) + 1).alias("from_offset"), F.get("present", at).alias("until_offset")),
    )
    inside = holed.select(*keys, present.alias("present")).select(*keys, F.inline(steps))
    gaps = (
        between(words.withColumn("block", block), [*keys, "block"], "word")
        .unionByName(between(blocks, keys, "block"))
        .unionByName(inside)
    )
    missing = F.col("until_offset") - F.col("from_offset")
    return gaps.withColumn("missing", missing).where("missing > 0")
