"""Near-duplicate vectors by iterative quantisation and multi-index tables.

A learned rotation turns vectors into balanced bits, of which near vectors share most. Each
table looks at some of the bits and brings together the vectors that agree on all of them;
there the original vectors decide. A pair that agrees in several tables counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components, spanning_links
from keyflow.llm.storage import stored
from keyflow.session import read_table

BLOCK = 4096  # vectors of one bucket that a task compares with another such block at a time
GROUP_BYTES = 1 << 26  # vectors of small buckets that are compared in one go


def learn_rotations(sample: np.ndarray, count: int, rounds: int = 30) -> np.ndarray:
    """``count`` orthogonal matrices under which the signs of ``sample`` are balanced and close to it."""
    size = sample.shape[1]
    rotations = []
    for seed in range(count):
        rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
        for _ in range(rounds if len(sample) else 0):
            signs = np.sign(sample @ rotation)
            left, _, right = np.linalg.svd(sample.T @ signs)
            rotation = left @ right
        rotations.append(rotation)
    return np.stack(rotations)


def table_plan(count: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables: buckets stay small as the collection grows, and a
    pair right at ``min_cosine`` still meets in some table with probability ``recall``."""
    bits = min(24, max(12, count.bit_length() - 4))
    meet = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def centre_plan(sample: np.ndarray, min_cosine: float, recall: float, bits: int, tables: int) -> tuple[np.ndarray, int]:
    """What to take off the vectors before they become bits, and the tables needed then.

    Less their mean, vectors with a common direction spread over more buckets, but the angle
    between near ones widens. How much is measured between ``sample`` and made-up partners
    right at ``min_cosine``. Where that takes over four times ``tables``, nothing is taken off."""
    centre = sample.mean(axis=0)
    aside = np.random.default_rng(0).standard_normal(sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    one, other = sample - centre, min_cosine * sample + math.sqrt(1 - min_cosine**2) * aside - centre
    lengths = np.linalg.norm(one, axis=1) * np.linalg.norm(other, axis=1)
    cosine = np.clip((one * other).sum(axis=1) / np.maximum(lengths, 1e-9), -1, 1)
    missed = 1 - (1 - np.arccos(cosine) / math.pi) ** bits
    for needed in range(tables, 4 * tables + 1):
        if (missed**needed).mean() <= 1 - recall:
            return centre, needed
    return np.zeros_like(centre), tables


def _units(batch_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector (no null, finite, not zero) and their unit vectors, by length."""
    rows, vectors = [], []
    for row, value in enumerate(batch_column):
        if value.is_valid and len(value.values) and not value.values.null_count:
            vector = value.values.to_numpy().astype(float)
            length = float(np.abs(vector).max())
            if np.isfinite(vector).all() and length > 0:
                vector = vector / length
                rows.append(row)
                vectors.append(vector / np.linalg.norm(vector))
    return np.array(rows, np.int64), vectors


def near_vectors(embeddings: DataFrame, min_cosine: float = 0.95, recall: float = 0.97, sample_rows: int = 8192) -> DataFrame:
    """Link the vectors of ``embeddings`` (``vec_id``, ``embedding``) with cosine ``min_cosine`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its own id).
    Links found are exact; of all links at least a share ``recall`` is expected to be found.
    The rotation is learned from ``sample_rows`` vectors. Null and zero vectors and those with
    null or non-finite parts link with nothing, nor do vectors of unequal length. Rows that
    repeat an id and vector count once; further columns are ignored.
    """
    spark = embeddings.sparkSession

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _units(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array([v.tobytes() for v in vectors], pa.binary())],
                ["vec_id", "unit"],
            )

    found = embeddings.select("vec_id", "embedding").where("vec_id is not null").mapInArrow(unit, "vec_id bigint, unit binary")
    units = stored(found.distinct(), "unit-vectors")
    count, size = units.agg(F.count("*"), F.coalesce(F.sum(F.length("unit")), F.lit(0))).first()
    bits, tables = table_plan(count, min_cosine, recall)
    sample = [row.unit for row in units.orderBy(F.xxhash64("vec_id", "unit")).limit(sample_rows).select("unit").collect()]
    samples = {
        length: np.frombuffer(b"".join(one for one in sample if len(one) == length)).reshape(-1, length // 8)
        for length in {len(one) for one in sample}
    }
    centres = {length: centre_plan(own, min_cosine, recall, bits, tables) for length, own in samples.items()}
    tables = max([tables, *(needed for _, needed in centres.values())])
    plans = {
        length: (centres[length][0], learn_rotations(own - own.mean(axis=0), math.ceil(bits * tables / own.shape[1])))
        for length, own in samples.items()
    }
    shared = spark.sparkContext.broadcast(plans)

    def codes(raw: list[bytes]) -> np.ndarray:
        """One key per vector and table."""
        size = len(raw[0]) // 8
        values = np.frombuffer(b"".join(raw)).reshape(-1, size)
        centre, rotations = shared.value.get(len(raw[0])) or (
            np.zeros(size),
            learn_rotations(np.zeros((0, size)), math.ceil(bits * tables / size)),
        )
        signs = np.concatenate([(values - centre) @ rotation > 0 for rotation in rotations], axis=1)[:, : bits * tables]
        return signs.reshape(-1, tables, bits) @ (1 << np.arange(bits))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column(1).to_pylist()
            for length in sorted({len(one) for one in raw}):
                rows = [row for row, one in enumerate(raw) if len(one) == length]
                keys = codes([raw[row] for row in rows])
                own = batch.take(pa.array(rows))
                for table in range(tables):
                    bucket = (keys[:, table] * tables + table) * 1009 + length % 1009
                    yield pa.RecordBatch.from_arrays([pa.array(bucket), *own.columns], ["bucket", "vec_id", "unit"])

    filed = stored(units.mapInArrow(file, "bucket bigint, vec_id bigint, unit binary"), "buckets")
    sizes = filed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("vec_id", "unit"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")),
    )
    # Buckets of one block are compared many at a time, each pair of blocks of a larger one by itself.
    groups = max(1, spark.sparkContext.defaultParallelism * 4, size * tables // GROUP_BYTES)
    group = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(groups)))
    dealt = (
        filed.join(sizes, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumns({"group": group, "large": F.when(F.col("blocks") > 1, F.col("bucket"))})
        .select("group", "large", "bucket", "vec_id", "unit", "own", F.explode(pairs).alias("pair"))
        .select("group", "large", "bucket", "vec_id", "unit", "own", "pair.low", "pair.high")
    )

    def compare(rows: list[tuple[int, int, int, int, int]], raw: list[bytes]) -> tuple[dict[int, int], list[tuple[int, int]]]:
        """Links of one pair of blocks: how many each vector has, and enough to connect them."""
        values = np.frombuffer(b"".join(raw)).reshape(len(raw), -1)
        keys, ids = codes(raw), np.array([row[1] for row in rows])
        own, low, high = (np.array([row[at] for row in rows]) for at in (2, 3, 4))
        table = rows[0][0] // 1009 % tables
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        links: dict[int, int] = {}
        tied: list[tuple[int, int]] = []
        for start in range(0, len(left), 512):
            some = left[start : start + 512]
            near = values[some] @ values[right].T >= min_cosine
            first, second = np.nonzero(near)
            first, second = some[first], right[second]
            fresh = ids[first] < ids[second] if low[0] == high[0] else ids[first] != ids[second]
            first, second = first[fresh], second[fresh]
            if table:
                new = ~(keys[first, :table] == keys[second, :table]).any(axis=1)
                first, second = first[new], second[new]
            for at, times in zip(*np.unique(np.concatenate([first, second]), return_counts=True), strict=True):
                links[int(ids[at])] = links.get(int(ids[at]), 0) + int(times)
            tied = spanning_links(tied + list(zip(ids[first].tolist(), ids[second].tolist(), strict=True)))
        return links, tied

    def link(table: pa.Table) -> pa.Table:
        columns = [table.column(name).to_pylist() for name in ("bucket", "vec_id", "own", "low", "high", "unit")]
        groups: dict[tuple, list[int]] = {}
        for at, key in enumerate(zip(columns[0], columns[3], columns[4], strict=True)):
            groups.setdefault(key, []).append(at)
        out: list[tuple[int, int, int]] = []
        for members in groups.values():
            rows = [tuple(column[at] for column in columns[:5]) for at in members]
            links, tied = compare(rows, [columns[5][at] for at in members])
            out += [(one, one, times) for one, times in links.items()] + [(a, b, 0) for a, b in tied]
        a, b, times = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "times": pa.array(times, pa.int64())})

    linked = dealt.groupBy("group", "large", "low", "high").applyInArrow(link, "a bigint, b bigint, times bigint")
    linked = stored(linked, "vector-links")
    groups = connected_components(linked.where("a <> b").select("a", "b"))
    links = linked.groupBy(F.col("a").alias("own")).agg(F.sum("times").alias("times"))
    placed = embeddings.select("vec_id").join(links, F.col("vec_id") == F.col("own"), "left").drop("own")
    placed = placed.join(groups, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return placed.select(
        "vec_id",
        F.coalesce("times", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
