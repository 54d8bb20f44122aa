"""Streaming jobs over the access-log topic and the prose lines.

The log is consumed through ``read_log_files`` (a Parquet export with Kafka's record
shape); with the Kafka connector installed, ``read_kafka`` gives the same columns and
every job below works unchanged. Each job runs until the available input is drained,
with its checkpoint and outputs in a fresh folder under the shared folder, and
returns its output as read back.

Constants ending in ``_SQL`` state a job's final result in DuckDB SQL over the tables
registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.access import client_and_rest
from keyflow.functions.text import tokens
from keyflow.operators.joins import active_entries, bounded_broadcast
from keyflow.plans.access_log import ACCESS_LINE_KEY_REST_SQL
from keyflow.plans.words import WORD_COUNT_SQL
from keyflow.session import fresh_dir, read_table, table_path
from keyflow.streaming.ledger import consume_with_ledger, consumed_positions, start_positions
from keyflow.streaming.operators import (
    batch_folder,
    current_counts,
    current_expiring_totals,
    expiring_totals,
    per_batch,
    read_batches,
    running_counts,
    stream_words,
    summed_window_counts,
    to_files,
    write_batch,
)
from keyflow.streaming.sources import RECORD_COLUMNS, read_log_files, read_table_stream

# Consumer group whose saved positions the ledger job resumes from by default.
DEFAULT_GROUP = "ops:nightly-report"
# How far past each partition's earliest offset the offset-start job begins.
DEFAULT_SKIP = 1000
# Files of a log export taken per micro-batch, so a large backlog drains in bounded batches.
FILES_PER_BATCH = 256
# Seconds after which an unused word is forgotten.
IDLE_WORD_S = 12 * 3600
# Columns that ``split_lines_batch`` writes.
SPLIT_LINES = "topic string, partition int, offset bigint, ip string, info string, value string, outcome string"

STREAM_LOG_DECODE_SQL = """
SELECT topic, "partition", "offset", msg_key AS key, value, ts AS timestamp FROM log_records
"""

STREAM_FROM_OFFSETS_SQL = f"""
SELECT r.topic, r."partition", r."offset", r.msg_key AS key, r.value, r.ts AS timestamp
FROM log_records r
JOIN (SELECT topic, "partition", min("offset") + {DEFAULT_SKIP} AS start FROM log_records GROUP BY ALL) s
  ON s.topic = r.topic AND s."partition" = r."partition"
WHERE r."offset" >= s.start
"""

STREAM_LOG_TRANSFORM_SQL = f"SELECT * FROM ({ACCESS_LINE_KEY_REST_SQL}) WHERE ip IS NOT NULL"

STREAM_BLOCKLIST_FILTER_SQL = f"""
SELECT * FROM ({ACCESS_LINE_KEY_REST_SQL})
WHERE ip IS NOT NULL AND ip NOT IN (SELECT ip FROM blocklist WHERE flag = 1)
"""

STREAM_WINDOW_IP_COUNTS_SQL = """
WITH r AS (SELECT msg_key AS ip, epoch_us(ts) AS us FROM log_records WHERE msg_key IS NOT NULL),
e AS (SELECT ip, us, (us // 4000000 + 1) * 4000000 AS e1 FROM r),
w AS (SELECT ip, e1 AS e FROM e UNION ALL SELECT ip, e1 + 4000000 AS e FROM e WHERE us >= e1 - 2000000)
SELECT to_timestamp((e - 6000000) / 1000000) AS window_start, to_timestamp(e / 1000000) AS window_end,
       ip, count(*)::BIGINT AS count
FROM w GROUP BY ALL
"""

ACTIVE_WORDS_SQL = rf"""
WITH t AS (
  SELECT word, modified_at FROM (
    SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f\v]+')) AS word, modified_at FROM text_lines
  ) WHERE word <> ''
), opened AS (
  SELECT *, coalesce(modified_at - lag(modified_at) OVER w > INTERVAL {IDLE_WORD_S} SECOND, true)::INT AS opens
  FROM t WINDOW w AS (PARTITION BY word ORDER BY modified_at)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY word ORDER BY modified_at RANGE UNBOUNDED PRECEDING) AS run FROM opened
)
SELECT word, count(*)::BIGINT AS count, min(modified_at) AS since, max(modified_at) AS last_seen
FROM numbered GROUP BY word, run
HAVING max(modified_at) >= (SELECT max(modified_at) FROM text_lines) - INTERVAL {IDLE_WORD_S} SECOND
"""

STREAM_RUNNING_WORD_COUNT_SQL = WORD_COUNT_SQL

CONSUME_LOG_WITH_LEDGER_SQL = f"""
WITH parts AS (SELECT topic, "partition", min("offset") AS log_start FROM log_records GROUP BY ALL),
saved AS (
  SELECT topic, "partition", next_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY saved_at DESC, next_offset DESC) AS rn
    FROM offset_ledger WHERE group_id = '{DEFAULT_GROUP}'
  ) WHERE rn = 1
),
starts AS (
  SELECT p.topic, p."partition", coalesce(s.next_offset, p.log_start) AS start
  FROM parts p LEFT JOIN saved s ON s.topic = p.topic AND s."partition" = p."partition"
),
consumed AS (
  SELECT DISTINCT r.topic, r."partition", r."offset" FROM log_records r
  JOIN starts s ON s.topic = r.topic AND s."partition" = r."partition" WHERE r."offset" >= s.start
)
SELECT '{DEFAULT_GROUP}' AS group_id, s.topic, s."partition",
       coalesce(max(c."offset") + 1, s.start)::BIGINT AS next_offset, count(c."offset")::BIGINT AS records
FROM starts s LEFT JOIN consumed c ON c.topic = s.topic AND c."partition" = s."partition"
GROUP BY s.topic, s."partition", s.start
"""


def log_stream(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """The access-log records as a stream of decoded records, at most ``max_files_per_trigger`` files a batch."""
    return read_log_files(spark, table_path(base_dir, "log_records"), max_files_per_trigger)


def stream_log_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered record from the earliest offsets, key and value as strings."""
    out = fresh_dir(spark, "log-decode")
    to_files(log_stream(spark, base_dir), f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records").select(*RECORD_COLUMNS)


def partition_starts(spark: SparkSession, base_dir: str, skip: int) -> DataFrame:
    """Per log partition, its earliest offset plus ``skip``: the start used by ``stream_from_offsets``."""
    log = read_table(spark, base_dir, "log_records")
    return log.groupBy("topic", "partition").agg((F.min("offset") + skip).alias("start"))


def records_from(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or above their partition's start offset (inclusive); ``starts`` is broadcast."""
    side = bounded_broadcast(starts)
    kept = stream.join(side, ["topic", "partition"], "inner").where(F.col("offset") >= F.col("start"))
    return kept.select(*RECORD_COLUMNS)


def stream_from_offsets(spark: SparkSession, base_dir: str, skip: int = DEFAULT_SKIP) -> DataFrame:
    """Records from a given start offset per partition, inclusive."""
    out = fresh_dir(spark, "log-from-offsets")
    starts = partition_starts(spark, base_dir, skip)
    # Written once, so that batches read this small table and not the whole log again.
    starts.write.parquet(f"{out}/starts")
    kept = records_from(log_stream(spark, base_dir), spark.read.schema(starts.schema).parquet(f"{out}/starts"))
    to_files(kept, f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records").select(*RECORD_COLUMNS)


def split_lines_batch(batch: DataFrame, out: str, batch_id: int, blocked: DataFrame | None = None) -> None:
    """Cut a batch's access lines into ip and info; quarantine records without a separator.

    One write per batch: kept records go to ``outcome=records``, quarantined ones (with
    their raw value) to ``outcome=quarantine`` inside the batch's folder, so the batch
    is read once and never cached. With ``blocked`` (one column ``_blocked``), records
    from those addresses are dropped.
    """
    ip, info = client_and_rest(F.col("value"))
    parsed = batch.select("topic", "partition", "offset", "value", ip.alias("ip"), info.alias("info"))
    if blocked is not None:
        parsed = parsed.join(blocked, parsed["ip"] == blocked["_blocked"], "left_anti")
    has_ip = F.col("ip").isNotNull()
    rows = parsed.select(
        "topic",
        "partition",
        "offset",
        "ip",
        "info",
        F.when(~has_ip, F.col("value")).alias("value"),
        F.when(has_ip, F.lit("records")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(batch_folder(out, batch_id))


def split_output(spark: SparkSession, out: str, outcome: str) -> DataFrame:
    """The rows ``split_lines_batch`` wrote under ``outcome`` over all batches."""
    written = read_batches(spark, out, SPLIT_LINES).where(F.col("outcome") == F.lit(outcome))
    if outcome == "records":
        return written.select("topic", "partition", "offset", "ip", "info")
    return written.select("topic", "partition", "offset", "value")


def stream_log_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every streamed access line cut at its first ``##``; lines without one are quarantined."""
    out = fresh_dir(spark, "log-transform")
    per_batch(
        log_stream(spark, base_dir),
        lambda batch, batch_id: split_lines_batch(batch, f"{out}/lines", batch_id),
        f"{out}/checkpoint",
    )
    return split_output(spark, f"{out}/lines", "records")


def stream_blocklist_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed access lines without those from actively blocked addresses (blocklist static)."""
    out = fresh_dir(spark, "log-blocklist")
    active = active_entries(read_table(spark, base_dir, "blocklist")).withColumnRenamed("ip", "_blocked")
    blocked = bounded_broadcast(active)
    per_batch(
        log_stream(spark, base_dir),
        lambda batch, batch_id: split_lines_batch(batch, f"{out}/lines", batch_id, blocked),
        f"{out}/checkpoint",
    )
    return split_output(spark, f"{out}/lines", "records")


def stream_window_ip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per client key over 6-second windows sliding by 4 seconds (event time ``ts``)."""
    out = fresh_dir(spark, "log-windows")
    keyed = log_stream(spark, base_dir).where(F.col("key").isNotNull()).select(
        F.col("key").alias("ip"), "timestamp"
    )
    return summed_window_counts(keyed, "timestamp", "ip", 6, 4, f"{out}/counts", f"{out}/checkpoint")


def stream_running_word_count(spark: SparkSession, base_dir: str, mode: str = "complete") -> DataFrame:
    """Running word totals over the streamed prose lines; all totals are emitted every batch."""
    out = fresh_dir(spark, "running-words")
    lines = read_table_stream(spark, table_path(base_dir, "text_lines")).select("line")
    running_counts(stream_words(lines), ["word"], f"{out}/totals", f"{out}/checkpoint", mode=mode)
    return current_counts(spark, f"{out}/totals", ["word"], mode=mode)


def active_words(lines: DataFrame, idle_s: int = IDLE_WORD_S) -> DataFrame:
    """Totals of the words in use at the end of a stream of lines (``line``, ``modified_at``).

    A word unused for more than ``idle_s`` seconds is forgotten and starts again on return."""
    out = fresh_dir(lines.sparkSession, "active-words")
    # A line without words still tells the time.
    words = lines.select(F.explode_outer(tokens(F.col("line"))).alias("key"), F.col("modified_at").alias("time"))
    expiring_totals(words, idle_s, f"{out}/totals", f"{out}/checkpoint")
    totals = current_expiring_totals(lines.sparkSession, f"{out}/totals")
    return totals.select(F.col("key").alias("word"), "count", F.col("first").alias("since"), F.col("last").alias("last_seen"))


def stream_batch_record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch id, time and record count of every non-empty batch of the log stream."""
    out = fresh_dir(spark, "batch-counts")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        row = spark.createDataFrame([(batch_id, n)], "batch long, records long")
        write_batch(row.withColumn("batch_time", F.current_timestamp()), f"{out}/counts", batch_id)

    per_batch(log_stream(spark, base_dir), count_batch, f"{out}/checkpoint")
    return read_batches(spark, f"{out}/counts", "batch bigint, batch_time timestamp, records bigint").select(
        "batch", "batch_time", "records"
    )


def word_counts_per_file(lines: DataFrame, out: str, checkpoint: str, file_col: str = "path") -> DataFrame:
    """Word counts of each arriving file on its own; nothing carries over between files or batches.

    ``lines`` is a stream of (``file_col``, ``line``) rows. A batch may bring many files, each
    whole: their counts are written to the batch's folder, one file's rows together. Returns ``file_col, word, count`` as read back.
    """
    spark = lines.sparkSession

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        words = stream_words(batch, "line", keep=[file_col])
        counts = words.groupBy(file_col, "word").agg(F.count(F.lit(1)).alias("count"))
        write_batch(counts.sortWithinPartitions(file_col), out, batch_id)

    per_batch(lines.select(file_col, "line"), count_batch, checkpoint)
    return read_batches(spark, out, f"{file_col} string, word string, count bigint").select(file_col, "word", "count")


def consume_log_with_ledger(spark: SparkSession, base_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Consume the log for ``group`` from its saved positions, saving next offsets after each batch."""
    out = fresh_dir(spark, "ledger-consumer")
    log = read_table(spark, base_dir, "log_records")
    partitions = log.groupBy("topic", "partition").agg(F.min("offset").alias("log_start"))
    starts = start_positions(partitions, read_table(spark, base_dir, "offset_ledger"), group)
    # The start positions are written once, so every batch reads the same small table.
    starts.write.parquet(f"{out}/starts")
    starts = spark.read.parquet(f"{out}/starts")
    consume_with_ledger(log_stream(spark, base_dir), starts, group, f"{out}/ledger", f"{out}/checkpoint")
    return consumed_positions(spark, starts, group, f"{out}/ledger")
