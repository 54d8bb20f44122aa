"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Vectors are first extended by one component that brings them all to the same length; then the
nearest by distance are those with the largest inner product. A table hashes a vector by
several random projections (Gaussian, so 2-stable), each cut into slots of equal width. A
query visits its own bucket and then neighbouring ones, in the order of their estimated
success: the closer a projection lies to the edge of its slot, the sooner the slot behind that
edge is tried. Candidates of all tables are merged and ranked by their exact inner product.

Slot width, number of projections and number of visits are planned on a bounded sample of
queries whose true neighbours are searched in all rows, so recall is measured, not assumed.
Equal vectors are hashed once, with as many of their ids as an answer can hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.operators.ranking import top_n_per_group
from keyflow.session import read_table

MAX_PROJECTIONS = 8  # a table visits at most 3 ** 8 buckets
SHARD_ROWS = 8192


@dataclass
class Plan:
    """How vectors are hashed: ``projections`` (table, projection, component), ``offsets``,
    slot ``width``, the greatest length ``radius`` of a vector, and the buckets to visit."""

    projections: np.ndarray
    offsets: np.ndarray
    width: float
    radius: float
    visits: int

    @property
    def steps(self) -> np.ndarray:
        """All ways to stay in a slot or move to a neighbouring one, per projection."""
        return np.array(list(product((0, -1, 1), repeat=self.projections.shape[1])), np.int64)

    def slots(self, vectors: np.ndarray, table: int, query: bool) -> np.ndarray:
        """Places of vectors on each projection, in slots. Queries have no extra component."""
        flat = vectors @ self.projections[table, :, :-1].T
        if not query:
            rest = np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(axis=1), 0))
            flat += rest[:, None] * self.projections[table, :, -1]
        return flat / self.width + self.offsets[table]

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return bucket_keys(np.floor(self.slots(vectors, table, False)).astype(np.int64), table)

    def probes(self, queries: np.ndarray, table: int, visits: int) -> np.ndarray:
        """Keys of the ``visits`` likeliest buckets of each query, likeliest first."""
        places = self.slots(queries, table, True)
        own = np.floor(places).astype(np.int64)
        inside = places - own
        steps = self.steps
        # The squared distance to the edges that are crossed: the smaller, the likelier.
        cost = (inside**2) @ (steps == -1).T + ((1 - inside) ** 2) @ (steps == 1).T
        best = np.argsort(cost, axis=1, kind="stable")[:, :visits]
        keys = own[:, None, :] + steps[best]
        return bucket_keys(keys.reshape(best.size, keys.shape[2]), table).reshape(best.shape)


def bucket_keys(slots: np.ndarray, table: int) -> np.ndarray:
    """One 64-bit number for each row of slots, whose last byte is the number of the table."""
    key = np.zeros(len(slots), np.uint64)
    for column in slots.T.astype(np.uint64):
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return ((key << np.uint64(8)) | np.uint64(table)).view(np.int64)


def usable(vector: Column) -> Column:
    """True for vectors with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors of an Arrow list column as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` greatest scores of each row, in any order."""
    if scores.shape[1] <= count:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of rows, each summed in the same way wherever its pair turns up."""
    return (left * right).sum(axis=-1)


def make_plan(sample: np.ndarray, near: list[np.ndarray], rows: int, radius: float, tables: int, recall: float) -> Plan:
    """A plan under which ``recall`` of the true neighbours ``near`` of the queries ``sample`` are
    found, as far as neighbouring slots can hold them, at the least number of visits."""
    draw = np.random.default_rng(11)
    far = [np.sqrt(np.maximum(radius**2 + q @ q - 2 * found @ q, 0)) for q, found in zip(sample, near, strict=True)]
    reach = max(float(np.quantile(np.concatenate(far), 0.9)), 1e-3 * radius)
    size = sample.shape[1] + 1
    plan = Plan(draw.normal(size=(tables, 1, size)), draw.random((tables, 1)), 2.5 * reach, radius, 1)
    # Enough projections for buckets of some hundred rows, by the spread of one projection over its slots.
    counts = np.unique(np.floor(plan.slots(np.concatenate(near), 0, False)), return_counts=True)[1] / sum(map(len, near))
    bits = max(float(-(counts * np.log2(counts)).sum()), 0.3)
    depth = min(math.ceil(math.log2(max(rows / 512, 1)) / bits), MAX_PROJECTIONS)
    plan.projections, plan.offsets = draw.normal(size=(tables, depth, size)), draw.random((tables, depth))
    everything = len(plan.steps)
    needed = []
    for query, found in zip(sample, near, strict=True):
        at = np.full(len(found), everything)
        for table in range(tables):
            order = plan.probes(query[None], table, everything)[0]
            hit = plan.buckets(found, table)[:, None] == order
            at = np.minimum(at, np.where(hit.any(axis=1), hit.argmax(axis=1), everything))
        needed.append(at)
    plan.visits = min(int(np.quantile(np.concatenate(needed), recall)) + 1, everything)
    return plan


def _true_neighbours(rows: DataFrame, sample: np.ndarray, count: int) -> list[np.ndarray]:
    """The ``count`` vectors with the greatest inner product for each of a few queries, from all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(sample)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(shared.value), 0), 0.0)
        kept = np.zeros((len(shared.value), 0, shared.value.shape[1]))
        for batch in batches:
            vectors = matrix(batch.column(0))
            scores = np.concatenate([best, shared.value @ vectors.T], axis=1)
            every = np.concatenate([kept, np.broadcast_to(vectors, (len(best), *vectors.shape))], axis=1)
            top = _best(scores, count)
            best, kept = np.take_along_axis(scores, top, 1), np.take_along_axis(every, top[:, :, None], 1)
        query = np.repeat(np.arange(len(best)), best.shape[1])
        flat = pa.array(list(kept.reshape(-1, kept.shape[2])), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ravel()), flat], ["query", "score", "vector"])

    found = rows.select("vector").mapInArrow(search, "query bigint, score double, vector array<double>")
    top = top_n_per_group(found, "query", [F.desc("score")], count).select("query", "vector").toArrow()
    query, vectors = top.column("query").to_numpy(), matrix(top.column("vector").combine_chunks())
    return [vectors[query == at] for at in range(len(sample))]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 20,
    tables: int = 2,
    recall: float = 0.97,
    sample_queries: int = 128,
) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for every row of ``queries`` (both ``vec_id`` and
    ``embedding``, all of one length), by inner product in double precision.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by the
    smaller id. A row is never its own neighbour, rows that are equal are each other's. Vectors
    that are null or zero or have null or non-finite components take no part, nor do null ids.
    An empty table gives no rows and further columns are ignored. All rows are indexed;
    ``recall`` is the share of true neighbours found for ``sample_queries`` sampled queries,
    whose neighbours are searched in all rows.
    """
    spark = vectors.sparkSession
    clean = [df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding") for df in (vectors, queries)]
    vector = F.col("embedding").cast("array<double>").alias("vector")
    # One row for all equal vectors, with the smallest ids: an answer holds no more of them.
    ranked = top_n_per_group(clean[0], "embedding", [F.col("vec_id")], count + 1)
    rows = ranked.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    rows = stored(rows.select(F.element_at("ids", 1).alias("row_id"), "ids", vector), "distinct-vectors")
    asked = clean[1].groupBy("embedding").agg(F.min("vec_id").alias("asker"))
    asked = stored(asked.select("asker", "embedding", vector), "distinct-queries")
    total, longest = rows.agg(F.count("*"), F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x * x)))).first()
    chosen = asked.orderBy(F.xxhash64("asker")).limit(sample_queries).select("vector").toArrow().column(0).combine_chunks()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not total or not len(chosen):
        return spark.createDataFrame([], empty)
    sample = matrix(chosen)
    plan = make_plan(sample, _true_neighbours(rows, sample, count), total, longest, tables, recall)
    found = _search(rows, asked, spark.sparkContext.broadcast(plan), total, count + 1)
    # Back from distinct queries and distinct vectors to all of both.
    answers = found.groupBy("asker").agg(F.collect_list(F.struct("ids", "score")).alias("found"))
    answers = answers.join(asked.select(F.col("asker").alias("of"), "embedding"), F.col("asker") == F.col("of"))
    each = clean[1].join(answers.select("embedding", "found"), "embedding").select(F.col("vec_id").alias("query_id"), "found")
    pairs = F.flatten(
        F.transform("found", lambda one: F.transform(one["ids"], lambda id: F.struct((-one["score"]).alias("down"), id.alias("vec_id"))))
    )
    others = F.filter(pairs, lambda pair: pair["vec_id"] != F.col("query_id"))
    top = each.select("query_id", F.posexplode(F.slice(F.array_sort(others), 1, count)))
    return top.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.down")).alias("score"))


def _search(rows: DataFrame, asked: DataFrame, plan, total: int, count: int) -> DataFrame:
    """For every distinct query its ``count`` best distinct vectors among all buckets it visits.

    Buckets are dealt to shards, large ones in several pieces. A query is sent once to each
    shard that has a bucket for it, and streams past the vectors of that shard. One that lies so
    far out that its buckets hold too few vectors goes to all shards of the first table."""
    tables = len(plan.value.projections)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(2))
            for table in range(tables):
                keys = plan.value.buckets(vectors, table)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["row_id", "ids", "vector", "bucket"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                queries = matrix(part.column(1))
                keys = np.concatenate([plan.value.probes(queries, table, plan.value.visits) for table in range(tables)], axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(keys), pa.list_(pa.int64()))], ["asker", "buckets"])

    indexed = stored(rows.mapInArrow(index, "row_id bigint, ids array<bigint>, vector array<double>, bucket bigint"), "hashed-vectors")
    shards = max(math.ceil(total / SHARD_ROWS), 1)
    sizes = indexed.groupBy(F.col("bucket").alias("known")).agg(F.ceil(F.count("*") / SHARD_ROWS).alias("pieces"))
    sizes = stored(sizes, "bucket-pieces")

    def shard(piece: Column) -> Column:
        # A shard belongs to one table, so it never holds a vector twice.
        table = F.col("known").bitwiseAND(255)
        return (F.pmod(F.xxhash64("known", piece), F.lit(shards)) + table * shards).cast("int").alias("shard")

    held = indexed.join(sizes, F.col("bucket") == F.col("known"))
    held = held.select(shard(F.pmod(F.xxhash64("row_id"), "pieces")), F.lit(None).cast("bigint").alias("asker"), "row_id", "ids", "vector", F.array("bucket").alias("buckets"))
    visits = asked.select("asker", "vector").mapInArrow(visit, "asker bigint, buckets array<bigint>")
    visits = visits.select("asker", F.explode("buckets").alias("bucket")).join(sizes, F.col("bucket") == F.col("known"))
    visits = visits.select("asker", "bucket", "known", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    visits = visits.select("asker", "bucket", shard(F.col("piece"))).groupBy("asker", "shard").agg(F.collect_set("bucket").alias("buckets"))

    def send(visits: DataFrame) -> DataFrame:
        sent = visits.join(asked.select(F.col("asker").alias("of"), "vector"), F.col("asker") == F.col("of"))
        none = [F.lit(None).cast("bigint").alias("row_id"), F.lit(None).cast("array<bigint>").alias("ids")]
        return held.unionByName(sent.select("shard", "asker", *none, "vector", "buckets"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, known = None, [], None
        for batch in batches:
            shard_of = batch.column(0).to_numpy()
            for first, last in _runs(shard_of, batch.column(1).is_null().to_numpy(zero_copy_only=False)):
                part = batch.slice(first, last - first)
                if part.column(1)[0].as_py() is None:
                    if shard_of[first] != now:
                        now, parts = shard_of[first], []
                    parts.append(part)
                    known = None
                elif shard_of[first] == now:
                    known = known or _Shard(parts)
                    yield from known.answer(part, count)

    def best(stream: DataFrame) -> DataFrame:
        stream = stream.repartition(shards * tables, "shard").sortWithinPartitions("shard", F.col("asker").asc_nulls_first())
        found = stream.select("shard", "asker", "row_id", "ids", "vector", "buckets").mapInArrow(
            match, "asker bigint, row_id bigint, ids array<bigint>, score double"
        )
        # The same vector may turn up in several tables, with the same score.
        once = found.groupBy("asker", "row_id").agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
        return top_n_per_group(once, "asker", [F.desc("score"), F.col("row_id")], count).select("asker", "ids", "score")

    found = stored(best(send(visits)), "found-neighbours")
    served = found.groupBy("asker").agg(F.count("*").alias("answers")).where(F.col("answers") >= min(count, total))
    short = stored(asked.select("asker").join(served, "asker", "left_anti"), "short-answers")
    if short.isEmpty():
        return found
    everywhere = short.select("asker", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(None).cast("array<bigint>").alias("buckets"))
    return found.join(short, "asker", "left_anti").unionByName(best(send(everywhere)))


def _runs(*columns: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of rows that are equal in all columns."""
    changed = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), len(columns[0])]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


class _Shard:
    """The vectors of one shard, in order of their buckets."""

    def __init__(self, parts: list[pa.RecordBatch]) -> None:
        rows = pa.Table.from_batches(parts).combine_chunks()
        buckets = rows.column("buckets").combine_chunks().flatten().to_numpy()
        rows = rows.take(pa.array(np.argsort(buckets, kind="stable")))
        self.buckets, self.starts = np.unique(np.sort(buckets), return_index=True)
        self.sizes = np.diff([*self.starts, len(buckets)])
        self.row_ids, self.ids = rows.column("row_id").combine_chunks(), rows.column("ids").combine_chunks()
        self.vectors = matrix(rows.column("vector").combine_chunks())

    def answer(self, queries: pa.RecordBatch, count: int) -> Iterator[pa.RecordBatch]:
        """The best vectors of each query among the buckets that it visits here."""
        for at in range(0, queries.num_rows, 512):
            part = queries.slice(at, 512)
            asked, visited = matrix(part.column(4)), part.column(5)
            owner = np.repeat(np.arange(len(asked)), pc.fill_null(pc.list_value_length(visited), 0).to_numpy())
            # No list of buckets stands for all of them.
            open_to = np.repeat(visited.is_null().to_numpy(zero_copy_only=False)[:, None], len(self.buckets), axis=1)
            open_to[owner, np.searchsorted(self.buckets, visited.flatten().to_numpy())] = True
            scores = np.where(np.repeat(open_to, self.sizes, axis=1), asked @ self.vectors.T, -np.inf)
            top = _best(scores, count)
            query = np.repeat(np.arange(len(asked)), top.shape[1])
            row = top.ravel()
            seen = np.take_along_axis(scores, top, 1).ravel() > -np.inf
            query, row = query[seen], row[seen]
            yield pa.RecordBatch.from_arrays(
                [part.column(1).take(pa.array(query)), self.row_ids.take(pa.array(row)), self.ids.take(pa.array(row)), pa.array(exact_products(asked[query], self.vectors[row]))],
                ["asker", "row_id", "ids", "score"],
            )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every id divisible by 20, searched in all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
