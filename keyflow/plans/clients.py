"""Reports on what the clients of the access log did: visits, traffic and activity.

All jobs read valid access lines, one per log position, and go by the time in the line. One
client may hold a large part of the log, so its requests are never gathered in one task.

Constants ending in ``_SQL`` state a job's result in DuckDB SQL over the tables registered as
views under their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.access import utc_day, utc_hour, with_access_fields
from keyflow.operators.visits import gap_sessions, running_sum
from keyflow.plans.access_log import POSITION, VALID_DISTINCT_SQL, log_records, valid_requests

VISIT_GAP_S = 30 * 60
DAILY_ALLOWANCE = 1_000_000
PIECE_S = 10  # seconds of one client's day that are summed up in one task
HOURS_KEPT = 24

CLIENT_SESSIONS_SQL = f"""
WITH r AS (SELECT ip, event_time, bytes FROM ({VALID_DISTINCT_SQL})),
opened AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL {VISIT_GAP_S} SECOND, true)::INT AS opens
  FROM r WINDOW w AS (PARTITION BY ip ORDER BY event_time)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM opened
)
SELECT ip, min(event_time)::TIMESTAMPTZ AS visit_start, max(event_time)::TIMESTAMPTZ AS visit_end,
       count(*)::BIGINT AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM numbered GROUP BY ip, visit
"""

CLIENT_TRAFFIC_METER_SQL = f"""
WITH r AS (SELECT *, event_time::DATE AS day, coalesce(bytes, 0) AS b FROM ({VALID_DISTINCT_SQL})),
metered AS (
  SELECT *, sum(b) OVER (PARTITION BY day, ip ORDER BY event_time, topic, "partition", "offset"
                         ROWS UNBOUNDED PRECEDING)::BIGINT AS used FROM r
)
SELECT topic, "partition", "offset", day, ip, used,
       greatest(used - {DAILY_ALLOWANCE}, 0) - greatest(used - b - {DAILY_ALLOWANCE}, 0) AS over
FROM metered
"""

HOURLY_ACTIVE_CLIENTS_SQL = f"""
WITH a AS (SELECT DISTINCT ip, date_trunc('hour', event_time) AS hour FROM ({VALID_DISTINCT_SQL})),
firsts AS (SELECT ip, min(hour) AS hour FROM a GROUP BY ip),
h AS (SELECT DISTINCT hour FROM a)
SELECT h.hour::TIMESTAMPTZ AS hour,
  (SELECT count(*) FROM a WHERE a.hour = h.hour)::BIGINT AS clients,
  (SELECT count(DISTINCT ip) FROM a WHERE a.hour <= h.hour AND a.hour > h.hour - INTERVAL {HOURS_KEPT} HOUR)::BIGINT AS clients_24h,
  (SELECT count(*) FROM firsts WHERE firsts.hour = h.hour)::BIGINT AS new_clients
FROM h
"""

ORIGIN_REQUEST_TRACE_SQL = f"""
WITH r AS (SELECT * FROM ({VALID_DISTINCT_SQL})),
matched AS (
  SELECT o."partition", o."offset", o.ip, o.event_time, e."partition" AS edge_partition, e."offset" AS edge_offset,
         date_diff('second', e.event_time, o.event_time)::BIGINT AS delay_s,
         row_number() OVER (PARTITION BY o."partition", o."offset"
                            ORDER BY e.event_time DESC NULLS LAST, e."partition" DESC, e."offset" DESC) AS place
  FROM (SELECT * FROM r WHERE topic = 'origin_access') o
  LEFT JOIN (SELECT * FROM r WHERE topic = 'edge_access') e ON e.ip = o.ip AND e.event_time <= o.event_time
)
SELECT "partition", "offset", ip, event_time::TIMESTAMPTZ AS event_time, edge_partition, edge_offset, delay_s
FROM matched WHERE place = 1
"""


def client_sessions(spark: SparkSession, base_dir: str, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """Each client's visits, which end after ``gap_s`` seconds without a request."""
    requests = valid_requests(log_records(spark, base_dir))
    totals = {"requests": F.count(F.lit(1)), "bytes": F.coalesce(F.sum("bytes"), F.lit(0)).cast("long")}
    visits = gap_sessions(requests, ["ip"], "event_time", gap_s, totals)
    return visits.withColumnsRenamed({"session_start": "visit_start", "session_end": "visit_end"})


def client_traffic_meter(spark: SparkSession, base_dir: str, allowance: int = DAILY_ALLOWANCE) -> DataFrame:
    """Per request, the bytes its client used that day so far and its share above ``allowance``."""
    requests = valid_requests(log_records(spark, base_dir)).select(
        *POSITION, utc_day(F.col("event_time")).alias("day"), "ip", "event_time", F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")
    )
    piece = F.floor(F.unix_seconds("event_time") / PIECE_S)
    order = [F.col(name) for name in ("event_time", *POSITION)]
    metered = running_sum(requests, ["day", "ip"], piece, order, F.col("bytes"), "used")

    def above(used: Column) -> Column:
        return F.greatest(used - allowance, F.lit(0))

    over = above(F.col("used")) - above(F.col("used") - F.col("bytes"))
    return metered.select(*POSITION, "day", "ip", "used", over.alias("over"))


def hourly_active_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: clients active in it, clients active in the 24 hours up to its end, and new clients.

    A client counts towards the 24 hours that begin with each of its active hours, up to where
    its next active hour takes over, so it is counted once for any hour. These stretches are
    added where they begin and taken off where they end, and no set of clients is ever built."""
    parsed = with_access_fields(log_records(spark, base_dir).select("value")).where("valid")
    hour = (F.unix_seconds(utc_hour(F.col("event_time"))) / 3600).cast("long")
    active = parsed.select("ip", hour.alias("hour")).distinct()
    by_client = Window.partitionBy("ip").orderBy("hour")
    last = F.least(F.col("hour") + HOURS_KEPT, F.coalesce(F.lead("hour").over(by_client), F.col("hour") + HOURS_KEPT))
    stretches = active.select("hour", last.alias("until"), F.lag("hour").over(by_client).isNull().cast("long").alias("new"))
    begun = stretches.groupBy("hour").agg(F.count(F.lit(1)).alias("clients"), F.sum("new").alias("new_clients"))
    ended = stretches.groupBy(F.col("until").alias("hour")).agg(F.count(F.lit(1)).alias("ended"))
    # One row per hour of the log: few enough for a single window.
    hours = begun.join(ended, "hour", "full").na.fill(0)
    running = F.sum(F.col("clients") - F.col("ended")).over(Window.orderBy("hour"))
    return hours.withColumn("clients_24h", running).where("clients > 0").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "clients", "clients_24h", "new_clients"
    )


def origin_request_trace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each origin request with the same client's latest edge request at or before it.

    An as-of join without a join: both kinds of requests are put in order of time, and each
    origin request takes the last edge request before it. Stretches of a client's time are
    searched by many tasks; one that begins without an edge request takes the latest of the
    stretches before it."""
    requests = valid_requests(log_records(spark, base_dir)).where(F.col("topic").isin("edge_access", "origin_access"))
    edge = F.when(F.col("topic") == "edge_access", F.struct("event_time", "partition", "offset"))
    rows = requests.select(
        "ip", "event_time", "topic", "partition", "offset", edge.alias("edge"), F.floor(F.unix_seconds("event_time") / PIECE_S).alias("piece")
    )
    # Edge requests of the same second come first, the largest position last.
    order = ["event_time", F.col("topic") == "origin_access", "partition", "offset"]
    inside = Window.partitionBy("ip", "piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.withColumn("near", F.last("edge", ignorenulls=True).over(inside)).where("topic = 'origin_access'")
    latest = rows.groupBy("ip", "piece").agg(F.max("edge").alias("latest"))
    earlier = Window.partitionBy("ip").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("ip", "piece", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    match = F.coalesce("near", "before")
    return found.join(carried, ["ip", "piece"]).select(
        "partition",
        "offset",
        "ip",
        "event_time",
        match["partition"].alias("edge_partition"),
        match["offset"].alias("edge_offset"),
        (F.unix_seconds("event_time") - F.unix_seconds(match["event_time"])).alias("delay_s"),
    )
