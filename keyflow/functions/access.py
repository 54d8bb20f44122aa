"""Parsing of access-log lines ``ip##yyyy-MM-dd HH:mm:ss##request##status##bytes``.

Two levels of checking are used by the jobs:

- *well formed*: exactly five ``##`` fields; after trimming spaces and tabs the status
  is an integer and bytes is an integer or ``-`` (no value);
- *valid*: well formed, and also a non-empty address and a time that reads as
  ``yyyy-MM-dd HH:mm:ss`` in UTC.

All parsing is JVM-side expressions; nothing raises on bad input, so one malformed
record never fails a job. Times are read as UTC whatever the session time zone, and
days and hours are derived from epoch seconds for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.columns import computed_once
from keyflow.functions.numbers import parse_int
from keyflow.functions.text import split_first, trim_blanks

FIELD_SEPARATOR = "##"
FIELD_COUNT = 5
PARSED_COLUMNS = [
    "ip", "time_text", "request", "status", "bytes", "event_time", "well_formed", "valid"
]
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def client_and_rest(value: Column) -> tuple[Column, Column]:
    """``(ip, info)``: the text before and after the first ``##``, untrimmed."""
    return split_first(value, FIELD_SEPARATOR)


def parse_utc_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as a UTC timestamp; null if the text has another shape."""
    return F.when(
        F.coalesce(text.rlike(TIME_SHAPE), F.lit(False)),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def with_access_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed fields of column ``value`` and the two validity flags.

    Added columns: ``ip`` (trimmed), ``time_text``, ``event_time`` (UTC timestamp),
    ``request`` (trimmed), ``status`` (int), ``bytes`` (bigint, null for ``-``),
    ``well_formed`` and ``valid`` (never null). Parsed columns are null unless the
    line has five fields; filter on the flags.

    The parse is built in flat stages (split once, trim each field once, type each
    field once, then the flags from those columns), and the parsed columns are
    computed once per row, so a later filter on a flag repeats no split or regex.
    """
    parts = F.split(F.col(value), FIELD_SEPARATOR)
    five = F.coalesce(F.size(parts) == FIELD_COUNT, F.lit(False))
    fields = df.withColumn("_f", F.when(five, parts))
    fields = fields.withColumns(
        {
            "ip": trim_blanks(F.get(F.col("_f"), 0)),
            "time_text": trim_blanks(F.get(F.col("_f"), 1)),
            "request": trim_blanks(F.get(F.col("_f"), 2)),
            "_status_text": trim_blanks(F.get(F.col("_f"), 3)),
            "_bytes_text": trim_blanks(F.get(F.col("_f"), 4)),
        }
    )
    typed = fields.withColumns(
        {
            "status": parse_int(F.col("_status_text"), "int"),
            "bytes": parse_int(F.col("_bytes_text"), "bigint"),
            "event_time": parse_utc_time(F.col("time_text")),
            "_dash": F.coalesce(F.col("_bytes_text") == F.lit("-"), F.lit(False)),
        }
    )
    well_formed = F.col("status").isNotNull() & (F.col("_dash") | F.col("bytes").isNotNull())
    flagged = typed.withColumn("well_formed", F.coalesce(well_formed, F.lit(False)))
    valid = F.col("well_formed") & (F.length(F.col("ip")) > 0) & F.col("event_time").isNotNull()
    parsed = flagged.withColumn("valid", F.coalesce(valid, F.lit(False))).drop(
        "_f", "_status_text", "_bytes_text", "_dash"
    )
    return computed_once(parsed, PARSED_COLUMNS)
