"""Intermediate results in the session's shared folder, and bounded batches for tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps neither repeat its
    work nor depend on the executors that did it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, parts: int, purpose: str) -> DataFrame:
    """Like ``stored``, with rows filed by ``key`` in ``parts`` buckets, so that they can be grouped or
    joined by ``key`` without moving again. The catalog knows the files only while they are opened."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
    name = "keyflow_" + path.rsplit("/", 1)[-1].replace("-", "_")
    df.write.format("parquet").option("path", path).bucketBy(parts, key).saveAsTable(name)
    filed = spark.table(name)
    filed.schema  # resolves the files before their name goes
    spark.sql(f"DROP TABLE {name}")
    return filed


def without_rows(docs: DataFrame, rows: DataFrame, how: str = "left_anti") -> DataFrame:
    """``docs`` less those in ``rows`` (``doc_id``, ``text_key``), or only those with ``left_semi``.
    Null ids count as equal, and the hash of the text tells rows of one id apart."""
    rows = rows.select(F.col("doc_id").alias("_row_id"), F.col("text_key").alias("_row_key")).distinct()
    same = docs["doc_id"].eqNullSafe(rows["_row_id"]) & (F.xxhash64(docs["text"]) == rows["_row_key"])
    return docs.join(rows, same, how)


def text_slices(
    batch: pa.RecordBatch, column: str = "text", max_bytes: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text each (one longer text
    stays whole). Yields the rows, the UTF-8 bytes of their texts laid end to end, and the
    row bounds in those bytes. A null text has no bytes."""
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield (
            batch.slice(first, last - first),
            raw[bounds[first] : bounds[last]],
            bounds[first : last + 1] - bounds[first],
        )
        first = last
