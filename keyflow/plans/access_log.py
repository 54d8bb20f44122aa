"""Jobs over the access-log topic ``log_records (topic, partition, offset, msg_key, value, ts)``.

A record's ``value`` is an access line ``ip##time##request##status##bytes``; see
``keyflow.functions.access`` for what counts as well formed and valid. A log position
is ``(topic, partition, offset)``; a redelivered record is an exact copy of its
position's row, so de-duplication keeps one row per position.

Reports over valid lines filter first and de-duplicate after, so only the valid rows
are shuffled on their position.

Constants ending in ``_SQL`` state a job's result in DuckDB SQL over the tables
registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.access import client_and_rest, utc_day, utc_hour, with_access_fields
from keyflow.functions.columns import computed_once
from keyflow.functions.numbers import parse_int
from keyflow.functions.text import trim_blanks
from keyflow.operators import layout, sampling
from keyflow.operators.aggregate import count_by_key, salted_aggregate, salted_count
from keyflow.operators.joins import active_entries, bounded_broadcast
from keyflow.operators.ranking import top_n_per_group
from keyflow.session import fresh_dir, read_table

POSITION = ["topic", "partition", "offset"]
LOG_COLUMNS = ["topic", "partition", "offset", "msg_key", "value", "ts"]

# Response statuses and their reason phrases, as the status report labels them.
STATUS_LABELS = [
    (200, "OK"),
    (206, "Partial Content"),
    (301, "Moved Permanently"),
    (302, "Found"),
    (304, "Not Modified"),
    (403, "Forbidden"),
    (404, "Not Found"),
    (500, "Internal Server Error"),
]

# Parsed fields of every log row in DuckDB: trimmed fields, well-formedness and validity.
ACCESS_FIELDS_SQL = r"""
WITH split AS (
  SELECT *, string_split(value, '##') AS f FROM log_records
), fields AS (
  SELECT *,
    CASE WHEN len(f) = 5 THEN regexp_replace(f[1], '^[ \t]+|[ \t]+$', '', 'g') END AS ip_t,
    CASE WHEN len(f) = 5 THEN regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') END AS time_t,
    CASE WHEN len(f) = 5 THEN regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') END AS req_t,
    CASE WHEN len(f) = 5 THEN regexp_replace(f[4], '^[ \t]+|[ \t]+$', '', 'g') END AS status_t,
    CASE WHEN len(f) = 5 THEN regexp_replace(f[5], '^[ \t]+|[ \t]+$', '', 'g') END AS bytes_t
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(status_t, '[+-]?[0-9]+') THEN TRY_CAST(status_t AS INTEGER) END AS status_v,
    CASE WHEN regexp_full_match(bytes_t, '[+-]?[0-9]+') THEN TRY_CAST(bytes_t AS BIGINT) END AS bytes_v,
    CASE WHEN regexp_full_match(time_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_t, '%Y-%m-%d %H:%M:%S') END AS time_v
  FROM fields
), parsed AS (
  SELECT *,
    coalesce(status_v IS NOT NULL AND (bytes_t = '-' OR bytes_v IS NOT NULL), false) AS well_formed
  FROM typed
)
SELECT *, coalesce(well_formed AND length(ip_t) > 0 AND time_v IS NOT NULL, false) AS valid
FROM parsed
"""

ACCESS_LINE_KEY_REST_SQL = """
SELECT topic, "partition", "offset",
  CASE WHEN strpos(value, '##') > 0 THEN substr(value, 1, strpos(value, '##') - 1) END AS ip,
  CASE WHEN strpos(value, '##') > 0 THEN substr(value, strpos(value, '##') + 2) END AS info
FROM log_records
"""

COUNT_RECORDS_SQL = "SELECT count(*)::BIGINT AS records FROM log_records"

REQUESTS_PER_CLIENT_SQL = (
    "SELECT msg_key, count(*)::BIGINT AS records FROM log_records GROUP BY msg_key"
)

DEDUP_LOG_RECORDS_SQL = "SELECT DISTINCT * FROM log_records"

LOG_RECORDS_SQL = "SELECT * FROM log_records"

SCAN_PARQUET_FILTERED_SQL = "SELECT * FROM log_records WHERE topic = 'origin_access'"

BYTES_BY_STATUS_SQL = f"""
SELECT status_v AS status, coalesce(sum(bytes_v), 0)::BIGINT AS bytes, count(*)::BIGINT AS records
FROM ({ACCESS_FIELDS_SQL}) WHERE well_formed GROUP BY status_v
"""

TOTAL_BYTES_SQL = f"""
SELECT sum(bytes_v)::BIGINT AS bytes FROM ({ACCESS_FIELDS_SQL}) WHERE well_formed
"""

VALID_DISTINCT_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", ip_t AS ip, time_v AS event_time, req_t AS request,
       status_v AS status, bytes_v AS bytes, ts
FROM ({ACCESS_FIELDS_SQL}) WHERE valid
"""

ACCESS_LOG_INGEST_SQL = f"""
SELECT topic, "partition", "offset", ip, event_time::TIMESTAMPTZ AS event_time, request,
       status, bytes, ts
FROM ({VALID_DISTINCT_SQL})
"""

DAILY_STATUS_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, status, count(*)::BIGINT AS requests,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM ({VALID_DISTINCT_SQL}) GROUP BY ALL
"""

TOP_CLIENTS_PER_DAY_SQL = f"""
SELECT day, rank, ip, requests FROM (
  SELECT day, ip, requests,
         (row_number() OVER (PARTITION BY day ORDER BY requests DESC, ip ASC))::INTEGER AS rank
  FROM (SELECT CAST(event_time AS DATE) AS day, ip, count(*)::BIGINT AS requests
        FROM ({VALID_DISTINCT_SQL}) GROUP BY ALL)
) WHERE rank <= 3
"""

HOURLY_DELAY_PROFILE_SQL = f"""
SELECT date_trunc('hour', event_time)::TIMESTAMPTZ AS hour, count(*)::BIGINT AS requests,
       max(d)::BIGINT AS max_delay_s, min(d)::BIGINT AS min_delay_s
FROM (SELECT event_time,
             floor((epoch_us(ts) - epoch_us(event_time::TIMESTAMPTZ)) / 1000000.0) AS d
      FROM ({VALID_DISTINCT_SQL}))
GROUP BY 1
"""

BLOCKED_TRAFFIC_SUMMARY_SQL = """
SELECT b.ip, count(r.value)::BIGINT AS records
FROM (SELECT DISTINCT ip FROM blocklist WHERE flag = 1) b
LEFT JOIN (SELECT value, substr(value, 1, strpos(value, '##') - 1) AS ip
           FROM log_records WHERE strpos(value, '##') > 0) r
  ON r.ip = b.ip
GROUP BY b.ip
"""

# Upper edges, in seconds, of the log-delay bands: 1 s, 10 s, 1 min, 10 min, 1 h, 6 h.
DELAY_BAND_EDGES = [0, 1, 10, 60, 600, 3600, 21600]


def _delay_band_sql(d: str) -> str:
    cases = [f"WHEN {d} < 0 THEN 0"]
    cases += [f"WHEN {d} < {hi} THEN {i + 1}" for i, hi in enumerate(DELAY_BAND_EDGES[1:])]
    return "CASE " + " ".join(cases) + f" ELSE {len(DELAY_BAND_EDGES)} END"


DELAY_HISTOGRAM_SQL = f"""
WITH d AS (
  SELECT floor((epoch_us(ts) - epoch_us(event_time::TIMESTAMPTZ)) / 1000000.0)::BIGINT AS d
  FROM ({VALID_DISTINCT_SQL})
), b AS (SELECT {_delay_band_sql("d")} AS band FROM d)
SELECT band::INTEGER AS band,
       CASE band {" ".join(f"WHEN {i + 1} THEN {lo}" for i, lo in enumerate(DELAY_BAND_EDGES))} END::BIGINT AS lower_s,
       CASE band {" ".join(f"WHEN {i} THEN {hi}" for i, hi in enumerate(DELAY_BAND_EDGES))} END::BIGINT AS upper_s,
       count(*)::BIGINT AS requests
FROM b GROUP BY band
"""

CLIENT_BYTES_SALTED_SQL = f"""
SELECT ip_t AS ip, count(*)::BIGINT AS requests, avg(bytes_v) AS mean_bytes
FROM ({ACCESS_FIELDS_SQL}) WHERE well_formed GROUP BY ip_t
"""

STATUS_LABELS_FROM_ROWS_SQL = f"""
SELECT s.status, l.label, s.records FROM (
  SELECT TRY_CAST(status_t AS INTEGER) AS status, count(*)::BIGINT AS records
  FROM ({ACCESS_FIELDS_SQL})
  WHERE regexp_full_match(status_t, '[+-]?[0-9]+') AND TRY_CAST(status_t AS INTEGER) IS NOT NULL
  GROUP BY 1
) s LEFT JOIN (VALUES {", ".join(f"({code}, '{label}')" for code, label in STATUS_LABELS)}) AS l(status, label)
  ON l.status = s.status
"""


def log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "log_records")


def valid_requests(records: DataFrame) -> DataFrame:
    """Valid access lines, one per log position, with parsed fields."""
    parsed = with_access_fields(records).where(F.col("valid"))
    return parsed.dropDuplicates(POSITION)


def access_line_key_rest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record cut at its first ``##`` into client address and rest (untrimmed)."""
    df = log_records(spark, base_dir)
    ip, info = client_and_rest(F.col("value"))
    return df.select(*POSITION, ip.alias("ip"), info.alias("info"))


def count_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of rows in the log, repeated and malformed ones included."""
    return log_records(spark, base_dir).agg(F.count(F.lit(1)).alias("records"))


def requests_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per client key (null keys form one group)."""
    return count_by_key(log_records(spark, base_dir).select("msg_key"), "msg_key", "records")


def dedup_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per log position: redelivered copies removed."""
    return log_records(spark, base_dir).dropDuplicates(POSITION)


def bytes_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes sent and record count per status over well-formed lines (repeats kept)."""
    parsed = with_access_fields(log_records(spark, base_dir).select("value"))
    return (
        parsed.where(F.col("well_formed"))
        .groupBy("status")
        .agg(
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def total_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total bytes over well-formed lines; null when no line has a numeric byte count."""
    parsed = with_access_fields(log_records(spark, base_dir).select("value"))
    return parsed.where(F.col("well_formed")).agg(F.sum("bytes").cast("long").alias("bytes"))


INGEST_COLUMNS = ["topic", "partition", "offset", "ip", "event_time", "request", "status", "bytes", "ts"]


def ingest_access_log(records: DataFrame, out: str) -> DataFrame:
    """Write valid requests partitioned by event day and quarantine the rest, in one pass.

    Every position is parsed once and de-duplicated once (copies of a position are
    equal, so they agree on validity); one write then splits the rows by ``outcome``:
    ``out/outcome=valid`` holds the typed requests partitioned by ``day``,
    ``out/outcome=quarantine`` the positions with null, empty or invalid values and
    their raw value. Only the latter carry it through the shuffles. Rows are gathered by
    outcome and day before the write, large days in several parts, so each folder has few
    files. Returns the table as read back.
    """
    parsed = with_access_fields(records)
    valid = F.col("valid")
    rows = parsed.select(
        *POSITION,
        *[F.when(valid, F.col(c)).alias(c) for c in INGEST_COLUMNS if c not in POSITION and c != "ts"],
        "ts",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, utc_day(F.col("event_time"))).alias("day"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    ).dropDuplicates(POSITION)
    rows.hint("rebalance", "outcome", "day").write.mode("errorifexists").partitionBy("outcome", "day").parquet(out)
    return records.sparkSession.read.schema(rows.schema).parquet(out)


def access_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, de-duplicated requests table with malformed lines quarantined."""
    table = ingest_access_log(log_records(spark, base_dir), fresh_dir(spark, "access-log"))
    return table.where(F.col("outcome") == "valid").select(*INGEST_COLUMNS)


def daily_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and bytes per UTC day of access and status over valid, de-duplicated lines."""
    valid = valid_requests(log_records(spark, base_dir))
    return (
        valid.withColumn("day", utc_day(F.col("event_time")))
        .groupBy("day", "status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
        )
    )


def top_clients_per_day(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per UTC day, the ``n`` addresses with the most valid requests (ties by address)."""
    valid = valid_requests(log_records(spark, base_dir))
    per_ip = valid.withColumn("day", utc_day(F.col("event_time"))).groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("requests")
    )
    ranked = top_n_per_group(per_ip, "day", [F.col("requests").desc(), F.col("ip").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "ip", "requests")


def hourly_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour of access time: valid requests and the largest and smallest log delay."""
    valid = valid_requests(log_records(spark, base_dir))
    delay = F.floor((F.unix_micros("ts") - F.unix_micros("event_time")) / F.lit(1_000_000))
    return (
        valid.select(utc_hour(F.col("event_time")).alias("hour"), delay.cast("long").alias("d"))
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.max("d").alias("max_delay_s"),
            F.min("d").alias("min_delay_s"),
        )
    )


def blocked_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every actively blocked address, the number of log records it sent (0 if none)."""
    active = active_entries(read_table(spark, base_dir, "blocklist"))
    ip, _ = client_and_rest(F.col("value"))
    records = computed_once(log_records(spark, base_dir).select(ip.alias("ip")), ["ip"])
    # Only records of listed addresses reach the shuffle: the semi join runs map-side.
    listed = records.join(bounded_broadcast(active), "ip", "left_semi")
    counts = listed.groupBy("ip").agg(F.count(F.lit(1)).alias("records"))
    return active.join(counts, "ip", "left").select(
        "ip", F.coalesce(F.col("records"), F.lit(0)).alias("records")
    )


def status_labels_from_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record counts per status joined to a lookup table built from literal rows."""
    labels = spark.createDataFrame(STATUS_LABELS, "status int, label string")
    parts = F.split(F.col("value"), "##")
    status_text = F.when(F.size(parts) == 5, trim_blanks(F.get(parts, 3)))
    status = parse_int(status_text, "int")
    statuses = computed_once(
        log_records(spark, base_dir).select("value").select(status.alias("status")), ["status"]
    )
    counts = (
        statuses.where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return counts.join(F.broadcast(labels), "status", "left").select("status", "label", "records")


def scan_parquet_filtered(spark: SparkSession, base_dir: str, topic: str = "origin_access") -> DataFrame:
    """The rows of one topic; the equality filter is pushed into the Parquet scan."""
    return log_records(spark, base_dir).where(F.col("topic") == F.lit(topic))


def limit_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` rows of the log, for a quick look."""
    return log_records(spark, base_dir).limit(n)


def coalesce_partitions(spark: SparkSession, base_dir: str, target: int = 2) -> DataFrame:
    """The log in at most ``target`` partitions, merged without a shuffle."""
    return layout.coalesce_partitions(log_records(spark, base_dir), target)


def repartition_rows(spark: SparkSession, base_dir: str, n: int = 8) -> DataFrame:
    """The log dealt into exactly ``n`` partitions."""
    return layout.repartition_rows(log_records(spark, base_dir), n)


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition of the log as read: row count and smallest and largest offset."""
    return layout.partition_profile(log_records(spark, base_dir), "offset")


def sample_bernoulli(spark: SparkSession, base_dir: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Each record kept with probability ``p``, reproducibly from its log position."""
    return sampling.bernoulli(log_records(spark, base_dir), p, seed, id_cols=POSITION)


def sample_with_replacement(
    spark: SparkSession, base_dir: str, p: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each record repeated a Poisson(``p``) number of times, reproducibly from its position."""
    return sampling.poisson(log_records(spark, base_dir), p, seed, id_cols=POSITION)


def sample_fixed_size(spark: SparkSession, base_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``k`` records drawn uniformly without replacement."""
    return sampling.fixed_size(log_records(spark, base_dir), k, seed, id_cols=POSITION)


def selective_salted_requests(
    spark: SparkSession,
    base_dir: str,
    p: float = 0.05,
    share: float = 0.05,
    buckets: int = 16,
    seed: int = 42,
) -> DataFrame:
    """Records per client key, salting only the keys a sample finds hot.

    Hot keys (at least ``share`` of the keyed records in a ``p`` sample) are spread over
    ``buckets`` salt values by a hash of the log position; other keys keep one bucket.
    At most ``1 / share`` keys can be hot, so the hot list is broadcast. The result
    equals ``requests_per_client``.
    """
    records = log_records(spark, base_dir).select("msg_key", *POSITION)
    hot = sampling.hot_keys(records, "msg_key", p, share, seed).select("msg_key", F.lit(True).alias("_hot"))
    tagged = records.join(bounded_broadcast(hot), "msg_key", "left")
    salt = F.when(F.col("_hot"), F.xxhash64(*POSITION)).otherwise(F.lit(0))
    return salted_count(tagged, "msg_key", buckets, name="records", salt=salt)


def client_bytes_salted(spark: SparkSession, base_dir: str, buckets: int = 8) -> DataFrame:
    """Per client address of well-formed lines: requests and mean bytes, through a salted aggregate.

    The mean travels as a (sum, count) pair through both stages, so salting a hot
    address cannot change it; the salt is a hash of the log position.
    """
    parsed = with_access_fields(log_records(spark, base_dir).select(*POSITION, "value"))
    lines = parsed.where(F.col("well_formed"))
    partials = {
        "requests": (F.count(F.lit(1)), "sum"),
        "_sum": (F.sum("bytes"), "sum"),
        "_n": (F.count("bytes"), "sum"),
    }
    totals = salted_aggregate(lines, "ip", partials, buckets, salt=F.xxhash64(*POSITION))
    return totals.select("ip", "requests", F.try_divide(F.col("_sum"), F.col("_n")).alias("mean_bytes"))


def delay_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, de-duplicated requests per band of log delay (log time minus line time).

    Bands end at 0 s (negative delays), 1 s, 10 s, 1 min, 10 min, 1 h and 6 h; the last
    is open. ``lower_s`` is inclusive and ``upper_s`` exclusive; null means unbounded.
    The counts show how late records arrive, which is what a streaming watermark must
    cover.
    """
    valid = valid_requests(log_records(spark, base_dir))
    delay = F.floor((F.unix_micros("ts") - F.unix_micros("event_time")) / F.lit(1_000_000))
    band = F.when(F.col("d") < 0, F.lit(0))
    for i, hi in enumerate(DELAY_BAND_EDGES[1:]):
        band = band.when(F.col("d") < hi, F.lit(i + 1))
    band = band.otherwise(F.lit(len(DELAY_BAND_EDGES)))
    lower = F.element_at(F.array(*[F.lit(x) for x in [None] + DELAY_BAND_EDGES]).cast("array<bigint>"), F.col("band") + 1)
    upper = F.element_at(F.array(*[F.lit(x) for x in DELAY_BAND_EDGES + [None]]).cast("array<bigint>"), F.col("band") + 1)
    counts = (
        valid.select(delay.cast("long").alias("d"))
        .select(band.alias("band"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counts.select(F.col("band").cast("int").alias("band"), lower.alias("lower_s"), upper.alias("upper_s"), "requests")


def hot_key_detection(
    spark: SparkSession, base_dir: str, p: float = 0.05, share: float = 0.05, seed: int = 42
) -> DataFrame:
    """Client keys that hold at least ``share`` of the keyed records, estimated from a sample."""
    return sampling.hot_keys(log_records(spark, base_dir), "msg_key", p, share, seed)
