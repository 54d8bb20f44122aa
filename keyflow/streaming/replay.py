"""A streaming source that plans batches over a stored log by offset.

``OffsetRanges`` streams ranges, not records: every batch gets the next range of each log
partition, at most ``limit`` offsets long. The job reads the records of these ranges from the
stored log, which is first filed by range, so that a batch opens only its own records however
the log is sorted. Progress is kept in the stream's checkpoint as one offset per partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from keyflow.session import fresh_dir
from keyflow.streaming.operators import BATCH_COLUMN, batch_folder, batch_ids

RANGES = "step int, topic string, partition int, from_offset bigint, until_offset bigint"
# Batches that run side by side, each as a job of its own. The driver plans every one of them, so more
# would not end sooner but hold more of its memory.
MAX_JOBS = 4
Bounds = Mapping[tuple[str, int], tuple[int, int]]


class OffsetRanges(DataSource):
    """Ranges of a partitioned log. Options: ``bounds`` (JSON list of topic, partition, first
    offset and exclusive end), ``limit``, the most offsets of one range, and ``steps``, how many
    ranges of a partition are planned at a time; ``step`` numbers them from 0."""

    @classmethod
    def name(cls) -> str:
        return "offset_ranges"

    def schema(self) -> str:
        return RANGES

    def simpleStreamReader(self, schema: StructType) -> SimpleDataSourceStreamReader:
        return _RangeReader(json.loads(self.options["bounds"]), int(self.options["limit"]), int(self.options["steps"]))


class _RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, bounds: list, limit: int, steps: int) -> None:
        self.bounds = {json.dumps([topic, partition]): (start, end) for topic, partition, start, end in sorted(bounds)}
        self.limit = limit
        self.steps = steps

    def initialOffset(self) -> dict:
        return {key: start for key, (start, _) in self.bounds.items()}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        # Partitions that joined the log after the stream began start at their first offset.
        now = self.initialOffset() | start
        end = {key: max(at, min(at + self.limit * self.steps, self.bounds[key][1])) if key in self.bounds else at for key, at in now.items()}
        return self.readBetweenOffsets(now, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        start = self.initialOffset() | start
        return iter(
            [
                (step, *json.loads(key), low, min(low + self.limit, until))
                for key, until in end.items()
                for step, low in enumerate(range(start[key], until, self.limit))
            ]
        )


class FiledLog:
    """The records of a log within ``bounds``, stored in one folder (a block) per ``limit`` offsets of each
    partition, each record with the ends of its range."""

    def __init__(self, log: DataFrame, bounds: Bounds, limit: int) -> None:
        self.spark, self.bounds, self.limit = log.sparkSession, bounds, limit
        self.path = fresh_dir(self.spark, "replayed-log")
        ends = self._as_table([(*key, *ends) for key, ends in bounds.items()])
        low = F.col("from_offset") + F.col(BATCH_COLUMN) * limit
        filed = (
            log.join(ends, ["topic", "partition"])
            .where(_in_range())
            .withColumn(BATCH_COLUMN, F.floor((F.col("offset") - F.col("from_offset")) / limit))
            .withColumns({"from_offset": low, "until_offset": F.least(low + limit, "until_offset")})
        )
        filed.repartition(BATCH_COLUMN).write.partitionBy(BATCH_COLUMN).parquet(self.path)
        self.columns = filed.drop(BATCH_COLUMN).schema
        self.blocks = set(batch_ids(self.spark, self.path))

    def _as_table(self, ranges: list[tuple]) -> DataFrame:
        # One row per log partition, so this side of a join stays small however long the log is.
        types = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("from_offset", pa.int64()), ("until_offset", pa.int64())])
        rows = [dict(zip(types.names, one, strict=True)) for one in ranges]
        return F.broadcast(self.spark.createDataFrame(pa.Table.from_pylist(rows, schema=types)))

    def _block(self, number: int) -> set[tuple]:
        """The ranges whose records are in block ``number``."""
        first = number * self.limit
        return {(*key, start + first, min(start + first + self.limit, end)) for key, (start, end) in self.bounds.items() if start + first < end}

    def read(self, ranges: list[tuple]) -> DataFrame:
        """Records whose offset lies in one of ``ranges`` (topic, partition, first offset, exclusive end;
        one per partition), with the ends of that range. Only the blocks that hold a part of them are opened."""
        blocks = set()
        for topic, partition, low, until in ranges:
            start = self.bounds[topic, partition][0]
            blocks |= {(low - start) // self.limit, (until - 1 - start) // self.limit}
        folders = [batch_folder(self.path, block) for block in sorted(blocks & self.blocks)]
        if not folders:
            return self.spark.createDataFrame([], self.columns)
        records = self.spark.read.schema(self.columns).parquet(*folders)
        if len(blocks) == 1 and set(ranges) == self._block(*blocks):
            return records
        # A run that goes on with other bounds than before can have ranges across blocks.
        return records.drop("from_offset", "until_offset").join(self._as_table(ranges), ["topic", "partition"]).where(_in_range())


def _in_range() -> Column:
    return (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))


def replay(
    log: DataFrame, bounds: Bounds, limit: int, job: Callable[[DataFrame, int], None], checkpoint: str, at_once: int = 1
) -> None:
    """Run ``job(records, batch_id)`` on the stored ``log`` in batches of at most ``limit`` offsets per partition.

    ``bounds`` gives each partition's first offset and exclusive end. Records carry the
    ``from_offset`` and ``until_offset`` of their range. Up to ``at_once`` batches are planned
    together and run side by side, so ``job`` must not depend on their order if it is above 1.
    A run with the same ``checkpoint`` and ``at_once`` goes on with the batches that were not
    finished; one that failed in ``job`` is repeated under the same number.
    """
    spark: SparkSession = log.sparkSession
    spark.dataSource.register(OffsetRanges)
    filed = FiledLog(log, bounds, limit)
    listed = [[topic, partition, *ends] for (topic, partition), ends in sorted(bounds.items())]
    options = {"bounds": json.dumps(listed), "limit": str(limit), "steps": str(at_once)}
    stream = spark.readStream.format("offset_ranges").options(**options).load()
    finished = f"{checkpoint.rstrip('/')}-finished"

    def run(batch_id: int, ranges: list) -> None:
        job(filed.read([tuple(row)[1:] for row in ranges]), batch_id)
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch_folder(finished, batch_id))
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(mark)

    def each(planned: DataFrame, plan_id: int) -> None:
        batches: dict[int, list] = {}
        for row in planned.collect():
            batches.setdefault(plan_id * at_once + row.step, []).append(row)
        left = sorted(batches.keys() - set(batch_ids(spark, finished)))
        with ThreadPoolExecutor(min(at_once, MAX_JOBS)) as pool:
            runs = [pool.submit(run, batch_id, batches[batch_id]) for batch_id in left]
            try:
                for one in runs:
                    one.result()
            except BaseException:
                pool.shutdown(cancel_futures=True)
                raise

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
