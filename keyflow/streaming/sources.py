"""Streaming sources: partitioned logs (Kafka or files with the same record shape) and landing folders.

Every log source yields the record columns of Kafka's source with key and value decoded
as strings: ``topic, partition, offset, key, value, timestamp``.

- ``kafka_options`` / ``read_kafka``: subscribe to topics (or a pattern, or assigned
  partitions) from the earliest offsets or per-partition start offsets. Structured
  Streaming never commits positions back to the brokers; the checkpoint is the only
  record of progress. Needs the Kafka connector on the classpath.
- ``read_log_files``: the same records from Parquet files of a log export, one row per
  delivered record, each file read once.
- ``watch_folder``: lines of text files as they appear in a folder, each file once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.files import without_return

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
EARLIEST = -2
LATEST = -1


def starting_offsets_json(starts: Mapping[tuple[str, int], int]) -> str:
    """Kafka ``startingOffsets`` JSON from ``{(topic, partition): offset}`` (-2 earliest, -1 latest)."""
    by_topic: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in sorted(starts.items()):
        by_topic.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(by_topic, sort_keys=True)


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    assign: Mapping[str, Sequence[int]] | None = None,
    starting_offsets: str | Mapping[tuple[str, int], int] = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Reader options for Kafka's streaming source; exactly one of topics, pattern or assign.

    ``starting_offsets`` is ``earliest``, ``latest`` or a per-partition map; it only
    applies when a query starts without a checkpoint and, as a map, must list every
    partition. ``max_offsets_per_trigger`` caps the records of one batch.
    """
    chosen = [x is not None for x in (topics, pattern, assign)]
    if sum(chosen) != 1:
        raise ValueError("give exactly one of topics, pattern or assign")
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": str(fail_on_data_loss).lower()}
    if topics is not None:
        opts["subscribe"] = ",".join(topics)
    elif pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["assign"] = json.dumps({t: list(ps) for t, ps in sorted(assign.items())})
    if isinstance(starting_offsets, str):
        opts["startingOffsets"] = starting_offsets
    else:
        opts["startingOffsets"] = starting_offsets_json(starting_offsets)
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def decode_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows with key and value decoded from UTF-8 bytes (null stays null)."""
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """A decoded record stream from Kafka (see ``kafka_options``)."""
    return decode_records(spark.readStream.format("kafka").options(**options).load())


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isFile()


def read_log_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    key_column: str = "msg_key",
    time_column: str = "ts",
) -> DataFrame:
    """A record stream from Parquet files of a log export at ``path`` (a file or a folder).

    Rows keep their delivery order within a file; every row is one delivered record,
    copies included.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(path)
    return stream.select(
        "topic",
        "partition",
        "offset",
        F.col(key_column).alias("key"),
        "value",
        F.col(time_column).alias("timestamp"),
    )


def read_table_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of a Parquet table (a file or a folder) as a stream, each file read once."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def watch_folder(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of the text files appearing under ``folder``, oldest file first, each file once.

    Columns: ``file_path``, ``line`` (terminator removed), plus any ``key=value``
    partition folders as columns.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = without_return(reader.text(folder), "value")
    extra = [c for c in stream.columns if c != "value"]
    return stream.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"), *extra
    )


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Streams of files that run inside the ``with`` block spend fewer tasks on small files.

    Spark looks up the files of a batch in up to 10,000 tasks and then reads about 32 in
    each. Here the cores share the look-up, and a task reads up to about 1,000 small files.
    These are settings of the session, put back at the end: do not run two such blocks
    of one session at a time.
    """
    wanted = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(128 * 1024),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
