"""An archive that stores every position of a log once, however often it is delivered.

Deliveries come late, repeated and out of order, without any limit on how late. Each batch
therefore asks the archive itself what it already holds. That question is cheap: beside the
records, the archive keeps the stored offsets as bits, in folders per stretch of offsets, and
a batch reads only the stretches that it touches.

Every batch writes into folders of its own and reads only those of earlier batches, so a
batch that is replayed after a failure replaces its own output and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.offsets import bit_is_set, offset_words, word_of
from keyflow.streaming.operators import BATCH_COLUMN, batch_folder, batch_ids, per_batch, read_batches, write_batch

PARTITION_KEY = ["topic", "partition"]
SPAN_BITS = 24  # offsets per folder of stored bits
STORED_BITS = "topic string, partition int, word bigint, bits bigint, first bigint, last bigint, span bigint"


def first_deliveries(rows: DataFrame, delivery: str) -> DataFrame:
    """One row per log position: as delivered first, by the smallest ``delivery`` number."""
    rest = [name for name in rows.columns if name not in (*PARTITION_KEY, "offset", delivery)]
    first = rows.groupBy(*PARTITION_KEY, "offset").agg(F.min(F.struct(delivery, *rest)).alias("_first"))
    return first.select(*PARTITION_KEY, "offset", "_first.*")


def stored_offsets(spark: SparkSession, out: str, before: int, spans: list[int]) -> DataFrame:
    """Bits of the offsets in ``spans`` that batches before ``before`` have stored."""
    if not any(batch < before for batch in batch_ids(spark, f"{out}/offsets")):
        return spark.createDataFrame([], STORED_BITS)
    words = spark.read.schema(f"{STORED_BITS}, {BATCH_COLUMN} bigint").parquet(f"{out}/offsets")
    return words.where((F.col(BATCH_COLUMN) < before) & F.col("span").isin(spans))


def archive_batch(batch: DataFrame, batch_id: int, out: str, delivery: str) -> None:
    """Store the positions of ``batch`` that no earlier batch has stored."""
    spark = batch.sparkSession
    span = F.shiftright("offset", SPAN_BITS)
    spans = [row.span for row in batch.select(span.alias("span")).distinct().collect()]
    known = stored_offsets(spark, out, batch_id, spans).groupBy(*PARTITION_KEY, "word").agg(F.bit_or("bits").alias("_bits"))
    arrived = first_deliveries(batch, delivery).withColumn("word", word_of(F.col("offset")))
    fresh = arrived.join(known, [*PARTITION_KEY, "word"], "left").where(~bit_is_set(F.col("_bits"), F.col("offset")))
    write_batch(fresh.drop("word", "_bits"), f"{out}/records", batch_id)
    written = spark.read.parquet(batch_folder(f"{out}/records", batch_id)).select(*PARTITION_KEY, "offset")
    words = offset_words(written, PARTITION_KEY).withColumn("span", F.shiftright("word", SPAN_BITS - 6))
    words.write.mode("overwrite").partitionBy("span").parquet(batch_folder(f"{out}/offsets", batch_id))


def archive_stream(deliveries: DataFrame, out: str, checkpoint: str, delivery: str = "file_no") -> StreamingQuery:
    """Archive a stream of log records (``topic``, ``partition``, ``offset``, ``delivery`` and others) at ``out``.

    Deliveries must arrive in rising order of ``delivery``, one or several per batch."""
    return per_batch(deliveries, lambda batch, batch_id: archive_batch(batch, batch_id, out, delivery), checkpoint)


def read_archive(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All records of the archive at ``out``, one per log position."""
    return read_batches(spark, f"{out}/records", schema)
