"""User-defined functions registered for SQL use, and a batch-wise row mapper.

Python functions run outside whole-stage code generation, so they are Arrow-batched
(pandas UDFs) and never row-at-a-time:

- ``register_length``: string length in Unicode code points (null stays null).
- ``register_mean``: a user mean aggregate. PySpark has no mergeable Python aggregate,
  and a pandas aggregate receives its whole group in one call. The mean is therefore
  split the way a user-defined aggregate is: the *state* (running sum and count) is
  built by built-in partial aggregates over (group, salt bucket), and the registered
  aggregate only *merges and evaluates* those states, so each Python call sees at most
  ``buckets`` rows per group, however large the group.
- ``double_in_batches``: a ``mapInArrow`` function applied one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType


@pandas_udf(IntegerType())
def code_point_length(s: pd.Series) -> pd.Series:
    """Length of each string in code points; null gives null."""
    return s.str.len().astype("Int32")


def register_length(spark: SparkSession, name: str = "str_len") -> None:
    """Register ``code_point_length`` for SQL under ``name``."""
    spark.udf.register(name, code_point_length)


@pandas_udf(DoubleType())
def merge_mean_states(sums: pd.Series, counts: pd.Series) -> float | None:
    """Merge (sum, count) states of one group and evaluate the mean; no values gives null.

    Partial sums are added as exact decimals, so the merge order cannot change the mean.
    """
    n = int(counts.sum())
    if n == 0:
        return None
    total = sum((Decimal(v) for v in sums.dropna()), Decimal(0))
    return float(total / n)


def register_mean(spark: SparkSession, name: str = "my_avg") -> None:
    """Register the mean aggregate's merge-and-evaluate step for SQL under ``name``.

    Call it in SQL over state rows, as in ``mean_state_sql``.
    """
    spark.udf.register(name, merge_mean_states)


def mean_state(value: str | Column, salt: Column, buckets: int) -> tuple[Column, Column, Column]:
    """Columns building the mean's state: salt bucket, partial sum, partial count."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.pmod(salt.cast("long"), F.lit(buckets)).alias("_bucket"),
        F.sum(v).alias("_sum"),
        F.count(v).alias("_count"),
    )


def double_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each Arrow batch of (score_id, score) rows, emit (score_id, doubled)."""
    for batch in batches:
        score = batch.column("score")
        yield pa.RecordBatch.from_arrays(
            [batch.column("score_id"), pc.multiply(score, pa.scalar(2.0))],
            names=["score_id", "doubled"],
        )


def map_in_batches(df: DataFrame) -> DataFrame:
    """Apply ``double_in_batches`` to the score rows, one Arrow batch at a time."""
    return df.select("score_id", "score").mapInArrow(
        double_in_batches, "score_id bigint, doubled double"
    )
