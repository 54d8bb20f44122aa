"""Jobs over the access log as it arrives in files, late and repeated records included.

``log_arrivals (file_no, topic, partition, offset, msg_key, value, ts)`` holds the records of
every file that was delivered, in rising ``file_no``. The streaming jobs take these records
as a stream; they run until it is drained and return what they stored, as read back.

Constants ending in ``_SQL`` state a job's result in DuckDB SQL over the tables registered as
views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.offsets import offset_gaps, offset_words
from keyflow.session import fresh_dir, read_table
from keyflow.streaming.archive import archive_stream, read_archive
from keyflow.streaming.operators import current_window_counts, read_batches, windowed_counts, write_batch
from keyflow.streaming.replay import Bounds, replay

LOG_PARTITION = ["topic", "partition"]
ARCHIVE = "topic string, partition int, offset bigint, first_file bigint, msg_key string, value string, ts timestamp"
RANGE_COUNTS = "topic string, partition int, from_offset bigint, until_offset bigint, records bigint"
# Offsets per partition in one batch of a replay.
REPLAY_LIMIT = 1000
# Batches of a replay that are planned together.
REPLAYS_AT_ONCE = 128

LOG_DELIVERY_GAPS_SQL = """
WITH next AS (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS until_offset
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM log_arrivals)
)
SELECT topic, "partition", "offset" + 1 AS from_offset, until_offset, until_offset - "offset" - 1 AS missing
FROM next WHERE until_offset > "offset" + 1
"""

LOG_ARCHIVE_SQL = """
SELECT topic, "partition", "offset", file_no AS first_file, msg_key, value, ts
FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY file_no) AS delivery FROM log_arrivals)
WHERE delivery = 1
"""

LOG_REPLAY_BATCHES_SQL = f"""
WITH parts AS (
  SELECT topic, "partition", (min("offset") + max("offset")) // 2 AS start, max("offset") + 1 AS stop
  FROM log_records GROUP BY ALL
), ranged AS (
  SELECT DISTINCT topic, "partition", "offset", stop,
         start + ("offset" - start) // {REPLAY_LIMIT} * {REPLAY_LIMIT} AS from_offset
  FROM log_records JOIN parts USING (topic, "partition") WHERE "offset" >= start
)
SELECT topic, "partition", from_offset, least(from_offset + {REPLAY_LIMIT}, stop) AS until_offset, count(*)::BIGINT AS records
FROM ranged GROUP BY topic, "partition", from_offset, stop
"""


def log_delivery_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of offsets that no file brought, between the smallest and largest that arrived."""
    arrived = read_table(spark, base_dir, "log_arrivals").select(*LOG_PARTITION, "offset")
    return offset_gaps(offset_words(arrived, LOG_PARTITION), LOG_PARTITION)


def archived_log(arrivals: DataFrame) -> DataFrame:
    """Archive a stream of arrivals so that each log position is stored once, as first delivered."""
    spark = arrivals.sparkSession
    out = fresh_dir(spark, "log-archive")
    archive_stream(arrivals.select("file_no", *LOG_PARTITION, "offset", "msg_key", "value", "ts"), out, f"{out}/checkpoint")
    stored = read_archive(spark, out, ARCHIVE.replace("first_file", "file_no"))
    return stored.withColumnRenamed("file_no", "first_file").select(*LOG_PARTITION, "offset", "first_file", "msg_key", "value", "ts")


def client_window_counts(arrivals: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Records per client key over 6-second windows that slide by 4 seconds, with bounded state.

    A window is closed, and its state released, once it ends ``lateness`` before the latest
    record of earlier batches; only records that come later than that are lost. Windows still
    open at the end of the stream are in the result."""
    out = fresh_dir(arrivals.sparkSession, "client-windows")
    keyed = arrivals.where(F.col("msg_key").isNotNull()).select(F.col("msg_key").alias("ip"), "ts")
    windowed_counts(keyed, "ts", "ip", 6, 4, f"{out}/counts", f"{out}/checkpoint", watermark=lateness)
    return current_window_counts(arrivals.sparkSession, f"{out}/counts", "ip")


def count_ranges(log: DataFrame, bounds: Bounds, limit: int, out: str) -> DataFrame:
    """Replay ``log`` range by range and count the distinct offsets of each range at ``out``."""

    def count(records: DataFrame, batch_id: int) -> None:
        # A batch is small and others run beside it, so one task counts it without a shuffle.
        words = offset_words(records.coalesce(1), [*LOG_PARTITION, "from_offset", "until_offset"])
        counts = words.groupBy(*LOG_PARTITION, "from_offset", "until_offset").agg(F.sum(F.bit_count("bits")).alias("records"))
        write_batch(counts, f"{out}/ranges", batch_id)

    replay(log, bounds, limit, count, f"{out}/checkpoint", REPLAYS_AT_ONCE)
    return read_batches(log.sparkSession, f"{out}/ranges", RANGE_COUNTS)


def log_replay_batches(spark: SparkSession, base_dir: str, limit: int = REPLAY_LIMIT) -> DataFrame:
    """Replay the second half of every log partition and report the ranges read."""
    log = read_table(spark, base_dir, "log_records").select(*LOG_PARTITION, "offset")
    ends = log.groupBy(*LOG_PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    bounds = {(row.topic, row.partition): ((row.low + row.high) // 2, row.high + 1) for row in ends}
    return count_ranges(log, bounds, limit, fresh_dir(spark, "log-replay")).select(
        *LOG_PARTITION, "from_offset", "until_offset", "records"
    )
