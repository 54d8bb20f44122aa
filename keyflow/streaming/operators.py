"""Streaming operators: run to completion, per-batch jobs, running totals and sliding windows.

Sinks are chosen so a restarted query never double counts:

- stateless streams use the file sink, which commits each batch's files atomically;
- per-batch jobs (``foreachBatch``) write each batch into its own ``batch_id=<n>``
  folder with overwrite, so a batch replayed after a failure replaces its own output;
- stateful aggregates keep their state in the checkpoint's state store; in ``update``
  mode each batch writes only the keys that changed, and the current value of a key is
  its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from keyflow.functions.text import raw_split
from keyflow.operators.visits import joined_stretches, stretches

BATCH_COLUMN = "batch_id"


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` on everything available now and wait until it is processed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, out: str, batch_id: int, format: str = "parquet") -> None:
    """Write one batch's rows into the batch's own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(format).save(batch_folder(out, batch_id))


def per_batch(
    stream: DataFrame,
    job: Callable[[DataFrame, int], None],
    checkpoint: str,
    skip_empty: bool = True,
) -> StreamingQuery:
    """Run ``job(batch, batch_id)`` on every batch (empty ones skipped) until drained."""

    def each(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        job(batch, batch_id)

    return run_until_drained(stream.writeStream.foreachBatch(each), checkpoint)


def to_files(stream: DataFrame, out: str, checkpoint: str, format: str = "parquet") -> StreamingQuery:
    """Append a stateless stream to files at ``out`` (exactly once through the sink's log)."""
    writer = stream.writeStream.format(format).option("path", out).outputMode("append")
    return run_until_drained(writer, checkpoint)


def stream_words(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of every streamed line (runs of the six separators split)."""
    return lines.select(*keep, F.explode(raw_split(F.col(line))).alias("word")).where(
        F.col("word") != ""
    )


def running_counts(
    stream: DataFrame,
    keys: Sequence[str],
    out: str,
    checkpoint: str,
    mode: str = "complete",
    name: str = "count",
) -> StreamingQuery:
    """Keep counts per key since the first batch in the state store.

    ``complete`` writes every key's total after each batch (a snapshot per batch);
    ``update`` writes only the keys a batch changed, for large key sets. Read the
    current totals with ``current_counts``.
    """
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    writer = counts.writeStream.outputMode(mode).foreachBatch(each)
    return run_until_drained(writer, checkpoint)


def current_counts(
    spark: SparkSession, out: str, keys: Sequence[str], mode: str = "complete", name: str = "count"
) -> DataFrame:
    """The current totals written by ``running_counts``.

    Complete mode: the latest snapshot. Update mode: per key, the row of the latest
    batch that changed it (counts only grow, so that is also the largest count).
    """
    if mode == "complete":
        last = latest_batch_id(spark, out)
        return spark.read.parquet(batch_folder(out, last)).select(*keys, name)
    written = spark.read.parquet(out)
    return written.groupBy(*keys).agg(F.max(name).alias(name))


def batch_ids(spark: SparkSession, out: str) -> list[int]:
    """Ids of the ``batch_id=<n>`` folders under ``out`` (none if ``out`` does not exist).

    Only folder names are listed, so the cost does not grow with the data written.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    prefix = f"{BATCH_COLUMN}="
    return sorted(
        int(status.getPath().getName()[len(prefix):])
        for status in fs.listStatus(path)
        if status.isDirectory() and status.getPath().getName().startswith(prefix)
    )


def read_batches(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """The rows of every batch written under ``out``; none if no batch had any."""
    if not batch_ids(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def latest_batch_id(spark: SparkSession, out: str) -> int:
    """The largest batch id written under ``out``."""
    ids = batch_ids(spark, out)
    if not ids:
        raise FileNotFoundError(f"no batch folders under {out}")
    return ids[-1]


def running_totals_with_state(
    stream: DataFrame,
    key: str,
    value: str,
    out: str,
    checkpoint: str,
) -> StreamingQuery:
    """Running sums of ``value`` per ``key`` kept as custom state (``applyInPandasWithState``).

    The user-defined state is one running total per key, as a keyed update function
    keeps it; each batch emits the keys it changed with their new total. Only the key
    and value columns reach Python, one Arrow batch at a time. Read totals with
    ``current_state_totals``. Keys stay for good; see ``expiring_totals`` for totals that
    are forgotten after an idle time.
    """
    import pandas as pd
    from pyspark.sql.streaming.state import GroupStateTimeout

    def update(group_key, frames, state):
        total = state.get[0] if state.exists else 0
        for frame in frames:
            total += int(frame["v"].fillna(0).sum())
        state.update((total,))
        yield pd.DataFrame({"key": [group_key[0]], "total": [total]})

    slim = stream.select(F.col(key).cast("string").alias("key"), F.col(value).cast("long").alias("v"))
    totals = slim.groupBy("key").applyInPandasWithState(
        update, "key string, total long", "total long", "update", GroupStateTimeout.NoTimeout
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run_until_drained(totals.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def current_state_totals(spark: SparkSession, out: str) -> DataFrame:
    """Latest total per key written by ``running_totals_with_state`` (totals only grow)."""
    written = spark.read.parquet(out)
    return written.groupBy("key").agg(F.max("total").alias("total"))


EXPIRING_TOTALS = "key string, first timestamp, last timestamp, count bigint"


def expiring_totals(stream: DataFrame, idle_s: int, out: str, checkpoint: str) -> StreamingQuery:
    """Running counts per ``key`` that are forgotten once more than ``idle_s`` seconds pass without it.

    ``stream`` has ``key`` and ``time``, which must not fall from batch to batch; rows without a
    key only move the time on. A key that returns starts again from zero. Every batch joins its
    counts to the totals that the last one left, and writes those not forgotten into a folder
    of its own: idle keys leave with the next batch, also if they never return, and a replayed
    batch starts from the same totals. Read them with ``current_expiring_totals``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("time")).first()[0]
        counted = stretches(batch.where("key is not null"), ["key"], "time", idle_s, {"count": F.count(F.lit(1))})
        known = counted.unionByName(current_expiring_totals(batch.sparkSession, out, before=batch_id))
        alive = F.unix_micros(F.lit(now)) - F.unix_micros("last") <= idle_s * 1_000_000
        # Of a key's runs only the last can be alive.
        write_batch(joined_stretches(known, ["key"], idle_s, ["count"]).where(alive), out, batch_id)

    return per_batch(stream.select("key", "time"), each, checkpoint)


def current_expiring_totals(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The totals left by the last batch of ``expiring_totals``, or by the last one ``before`` a batch:
    ``key``, ``first`` and ``last`` time since it last started, and ``count``."""
    done = [batch for batch in batch_ids(spark, out) if before is None or batch < before]
    if not done:
        return spark.createDataFrame([], EXPIRING_TOTALS)
    return spark.read.schema(EXPIRING_TOTALS).parquet(batch_folder(out, done[-1]))


def sliding_window(ts: Column, length_s: int, slide_s: int) -> Column:
    """Windows ``length_s`` long every ``slide_s``, ending on multiples of the slide since the epoch.

    ``F.window`` aligns window starts; an end on a multiple of the slide means a start
    offset of ``(-length) mod slide``. Windows are half-open ``[start, end)``. For gapped
    windows (slide longer than length) this is the tumbling window of the slide; use
    ``in_gapped_window`` to keep only the rows in its last ``length_s``.
    """
    if slide_s > length_s:
        return F.window(ts, f"{slide_s} seconds")
    offset = (-length_s) % slide_s
    return F.window(ts, f"{length_s} seconds", f"{slide_s} seconds", f"{offset} seconds")


def in_gapped_window(ts: Column, window: Column, length_s: int) -> Column:
    """True when ``ts`` lies in the last ``length_s`` seconds of its tumbling ``window``."""
    return F.unix_micros(ts) >= F.unix_micros(window["end"]) - F.lit(length_s * 1_000_000)


def windowed_counts(
    stream: DataFrame,
    time_col: str,
    key: str,
    length_s: int,
    slide_s: int,
    out: str,
    checkpoint: str,
    watermark: str | None = None,
) -> StreamingQuery:
    """Per (sliding window, key) record counts in update mode; read them with ``current_window_counts``.

    Without ``watermark`` every window stays open, so late records still count; a
    watermark bounds the state at the price of dropping records later than it.
    """
    source = stream.withWatermark(time_col, watermark) if watermark else stream

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    counts = count_in_windows(source, time_col, key, length_s, slide_s)
    return run_until_drained(counts.writeStream.outputMode("update").foreachBatch(each), checkpoint)


def count_in_windows(rows: DataFrame, time_col: str, key: str, length_s: int, slide_s: int) -> DataFrame:
    """Records per (sliding window, key) of a stream or a table."""
    windowed = rows.withColumn("w", sliding_window(F.col(time_col), length_s, slide_s))
    start = F.col("w.start")
    if slide_s > length_s:
        windowed = windowed.where(in_gapped_window(F.col(time_col), F.col("w"), length_s))
        start = F.col("w.end") - F.expr(f"INTERVAL {length_s} SECONDS")
    counts = windowed.groupBy("w", key).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(start.alias("window_start"), F.col("w.end").alias("window_end"), key, "count")


def summed_window_counts(
    stream: DataFrame, time_col: str, key: str, length_s: int, slide_s: int, out: str, checkpoint: str
) -> DataFrame:
    """Per (sliding window, key) record counts of a whole backlog, however late a record comes.

    Each batch counts its own records into its own folder and the result adds them up, so
    no window is kept as state between batches.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_in_windows(batch, time_col, key, length_s, slide_s), out, batch_id)

    per_batch(stream, each, checkpoint)
    schema = count_in_windows(stream, time_col, key, length_s, slide_s).schema
    written = read_batches(stream.sparkSession, out, schema)
    return written.groupBy("window_start", "window_end", key).agg(F.sum("count").alias("count"))


def current_window_counts(spark: SparkSession, out: str, key: str) -> DataFrame:
    """Final per-window counts written by ``windowed_counts`` (latest value of each window and key)."""
    written = spark.read.parquet(out)
    return written.groupBy("window_start", "window_end", key).agg(F.max("count").alias("count"))
