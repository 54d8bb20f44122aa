"""Consuming a partitioned log for one consumer group while keeping an offset ledger.

The ledger follows the shape of a saved-positions table (``group_id, topic, partition,
next_offset, saved_at``) plus the batch's ``records`` and ``batch_id``. Where a group
starts:

1. its latest save per partition in the given history (by ``saved_at``, ties to the
   larger offset), else
2. the partition's earliest offset.

The stream checkpoint decides what has been read, so files may bring offsets in any order.
Every batch keeps records at or above the partition's start and writes two things into
folders of its own: the distinct offsets it saw, and the next offset per partition. A batch
replayed after a failure overwrites what it wrote, a restarted query continues after the
last committed batch, and offsets that several batches brought count once in the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.joins import bounded_broadcast
from keyflow.streaming.operators import batch_ids, per_batch, write_batch

PARTITION_KEY = ["topic", "partition"]


def latest_saves(history: DataFrame, group: str) -> DataFrame:
    """The group's current saved next offset per (topic, partition) from a save history."""
    mine = history.where(F.col("group_id") == F.lit(group))
    last = mine.groupBy(*PARTITION_KEY).agg(F.max(F.struct("saved_at", "next_offset")).alias("_l"))
    return last.select(*PARTITION_KEY, F.col("_l.next_offset").alias("saved_next"))


def start_positions(partitions: DataFrame, history: DataFrame, group: str) -> DataFrame:
    """Start offset of every log partition: the group's saved next offset, else the earliest.

    ``partitions`` holds ``topic, partition, log_start`` for every partition of the log.
    """
    saved = latest_saves(history, group)
    joined = partitions.join(saved, PARTITION_KEY, "left")
    return joined.select(
        *PARTITION_KEY, F.coalesce(F.col("saved_next"), F.col("log_start")).alias("start")
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """Ledger rows written so far, or None before the first batch wrote any."""
    if not batch_ids(spark, ledger_dir):
        return None
    return spark.read.parquet(ledger_dir)


def offsets_dir(ledger_dir: str) -> str:
    """Folder of the offsets seen by each batch, beside the ledger."""
    return f"{ledger_dir.rstrip('/')}-offsets"


def consume_with_ledger(
    records: DataFrame,
    starts: DataFrame,
    group: str,
    ledger_dir: str,
    checkpoint: str,
) -> StreamingQuery:
    """Consume a record stream from ``starts`` (topic, partition, start) and keep the ledger."""
    start_side = bounded_broadcast(starts)

    def each(batch: DataFrame, batch_id: int) -> None:
        kept = batch.join(start_side, PARTITION_KEY, "inner").where(F.col("offset") >= F.col("start"))
        seen = kept.select(*PARTITION_KEY, "offset").distinct()
        write_batch(seen, offsets_dir(ledger_dir), batch_id)
        saved = kept.groupBy(*PARTITION_KEY).agg(
            (F.max("offset") + 1).alias("next_offset"),
            F.count_distinct("offset").alias("records"),
        )
        rows = saved.select(
            F.lit(group).alias("group_id"),
            *PARTITION_KEY,
            "next_offset",
            F.current_timestamp().alias("saved_at"),
            "records",
        )
        write_batch(rows, ledger_dir, batch_id)

    return per_batch(records.select("topic", "partition", "offset"), each, checkpoint)


def consumed_positions(
    spark: SparkSession, starts: DataFrame, group: str, ledger_dir: str
) -> DataFrame:
    """Per partition: the group's next offset and the number of distinct records consumed.

    Partitions with nothing consumed keep their start and 0 records.
    """
    done = read_ledger(spark, ledger_dir)
    base = starts.select(F.lit(group).alias("group_id"), *PARTITION_KEY, "start")
    if done is None:
        return base.select(
            "group_id", *PARTITION_KEY, F.col("start").alias("next_offset"), F.lit(0).cast("long").alias("records")
        )
    seen = spark.read.parquet(offsets_dir(ledger_dir)).select(*PARTITION_KEY, "offset").distinct()
    totals = seen.groupBy(*PARTITION_KEY).agg(
        (F.max("offset") + 1).alias("_next"), F.count("*").alias("_records")
    )
    joined = base.join(totals, PARTITION_KEY, "left")
    return joined.select(
        "group_id",
        *PARTITION_KEY,
        F.coalesce(F.col("_next"), F.col("start")).alias("next_offset"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("long").alias("records"),
    )
