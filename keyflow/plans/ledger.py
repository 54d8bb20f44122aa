"""Jobs over the consumer-group offset ledger and the log it tracks.

``offset_ledger (group_id, topic, partition, next_offset, saved_at)`` is a history of
saved read positions: the current position of a group on a partition is its latest
save (by ``saved_at``, ties to the larger offset), even when that save rewinds.

Constants ending in ``_SQL`` state a job's result in DuckDB SQL over the tables
registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.ranking import rank_within_groups
from keyflow.session import read_table

GROUP_PARTITION = ["group_id", "topic", "partition"]

LATEST_LEDGER_POSITIONS_SQL = """
SELECT group_id, topic, "partition", next_offset, saved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY saved_at DESC, next_offset DESC) AS rn
  FROM offset_ledger
) WHERE rn = 1
"""

LEDGER_CONSUMER_LAG_SQL = f"""
SELECT l.group_id, l.topic, l."partition", l.next_offset AS saved_next, e.log_end,
       greatest(0, e.log_end - greatest(l.next_offset, e.log_start))::BIGINT AS lag
FROM ({LATEST_LEDGER_POSITIONS_SQL}) l
JOIN (SELECT topic, "partition", max("offset") + 1 AS log_end, min("offset") AS log_start
      FROM log_records GROUP BY ALL) e
  ON e.topic = l.topic AND e."partition" = l."partition"
"""


LEDGER_REWINDS_SQL = """
SELECT group_id, topic, "partition", saved_at, previous_next, next_offset,
       previous_next - next_offset AS rewind_by
FROM (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY saved_at, next_offset) AS previous_next
  FROM (SELECT DISTINCT * FROM offset_ledger)
) WHERE next_offset < previous_next
"""


def latest_positions(ledger: DataFrame) -> DataFrame:
    """The current saved position per (group, topic, partition).

    The latest save is the maximum of the struct (saved_at, next_offset): a partial
    aggregate, so a group with a long history never gathers it in one task.
    """
    latest = ledger.groupBy(*GROUP_PARTITION).agg(
        F.max(F.struct("saved_at", "next_offset")).alias("_last")
    )
    return latest.select(
        *GROUP_PARTITION,
        F.col("_last.next_offset").alias("next_offset"),
        F.col("_last.saved_at").alias("saved_at"),
    )


def log_extent(records: DataFrame) -> DataFrame:
    """Per (topic, partition): ``log_start`` (smallest offset) and ``log_end`` (largest + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def latest_ledger_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current saved position of every consumer group on every partition it saved."""
    return latest_positions(read_table(spark, base_dir, "offset_ledger"))


def ledger_consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records between each group's saved position and the end of the log, per partition."""
    saved = latest_positions(read_table(spark, base_dir, "offset_ledger"))
    extent = log_extent(read_table(spark, base_dir, "log_records").select("topic", "partition", "offset"))
    joined = saved.join(extent, ["topic", "partition"], "inner")
    lag = F.greatest(F.lit(0), F.col("log_end") - F.greatest(F.col("next_offset"), F.col("log_start")))
    return joined.select(
        *GROUP_PARTITION,
        F.col("next_offset").alias("saved_next"),
        "log_end",
        lag.cast("long").alias("lag"),
    )


def ledger_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saves that move a group's position backwards on a partition, and by how much.

    Repeated rows count once. Saves are numbered per (group, topic, partition) in
    ``saved_at`` order (ties by offset) with the distributed ``rank_within_groups`` and
    each is joined to the save before it, so a partition with a long history is spread
    over many tasks instead of one window task.
    """
    saves = read_table(spark, base_dir, "offset_ledger").dropDuplicates()
    ordered = rank_within_groups(
        saves, GROUP_PARTITION, [F.col("saved_at").asc(), F.col("next_offset").asc()], "seq"
    )
    previous = ordered.select(
        *GROUP_PARTITION, (F.col("seq") + 1).alias("seq"), F.col("next_offset").alias("previous_next")
    )
    paired = ordered.join(previous, [*GROUP_PARTITION, "seq"], "inner")
    return paired.where(F.col("next_offset") < F.col("previous_next")).select(
        *GROUP_PARTITION,
        "saved_at",
        "previous_next",
        "next_offset",
        (F.col("previous_next") - F.col("next_offset")).alias("rewind_by"),
    )
