"""Near-duplicate texts by SimHash fingerprints, compared through vantage-point trees.

Two 64-bit fingerprints that differ in few bits differ in even fewer bits on one of three
pieces. Each piece has a vantage-point tree: a node sends a fingerprint left if it lies
within some distance of the node's vantage point, else right. By the triangle inequality the
neighbours of a fingerprint can only lie across a boundary that it is close to, so it visits
its own shard and the few shards beyond near boundaries, where whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components, spanning_links
from keyflow.llm.storage import stored, without_rows
from keyflow.session import read_table

PIECES = tuple(np.uint64(((1 << width) - 1) << at) for at, width in ((0, 22), (22, 21), (43, 21)))
SHARD_SIZE = 4096
MAX_DEPTH = 12
SAMPLE = 1 << 16
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text``: a bit is set if it is set in over half of
    the shingles' hashes. Fewer words than ``shingle`` make one shingle; no word gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    spans = zip([0, *ends], ends[shingle - 1 :], strict=False) if len(words) >= shingle else [(0, ends[-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text, which tells rows of one id apart) and
    ``fingerprint`` (a signed long with the same bits) of every row."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"]
            )

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(hash_texts, "doc_id bigint, text_key bigint, fingerprint bigint")


def _distance(values: np.ndarray, other: np.uint64, piece: np.uint64) -> np.ndarray:
    return np.bitwise_count((values ^ other) & piece)


def plant(sample: np.ndarray, piece: np.uint64, depth: int) -> list[tuple[np.uint64, int]]:
    """Vantage point and boundary of each tree node, the children of ``i`` at ``2i+1``, ``2i+2``."""
    nodes, parts = [], [sample]
    for at in range((1 << depth) - 1):
        own = parts[at] if len(parts[at]) else sample
        vantage = own[at % len(own)]
        distance = _distance(own, vantage, piece)
        middle = int(np.median(distance))
        nodes.append((vantage, middle))
        parts += [own[distance <= middle], own[distance > middle]]
    return nodes


def shards(values: np.ndarray, nodes: list, depth: int, piece: np.uint64, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Which shards each value visits, as (index of the value, shard), if it seeks ``reach`` bits."""
    index, node = np.arange(len(values)), np.zeros(len(values), np.int64)
    vantages = np.array([vantage for vantage, _ in nodes], np.uint64)
    middles = np.array([middle for _, middle in nodes], np.int64)
    for _ in range(depth):
        distance = np.bitwise_count((values[index] ^ vantages[node]) & piece).astype(np.int64)
        near, far = distance - reach <= middles[node], distance + reach > middles[node]
        index, node = np.concatenate([index[near], index[far]]), np.concatenate([2 * node[near] + 1, 2 * node[far] + 2])
    return index, node


def _groups(home: np.ndarray, guests: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values of the two arrays that lie within ``max_bits``."""
    links = []
    for at in range(0, len(guests), 8192):
        some = guests[at : at + 8192]
        near = np.bitwise_count(home[:, None] ^ some[None, :]) <= max_bits
        open_rows = near.any(axis=1)
        own = near.sum(axis=1)
        open_rows &= (own > 1) | (some[near.argmax(axis=1)] != home)
        while (first := int(open_rows.argmax())) or open_rows[0]:
            rows, columns = np.array([first]), np.zeros(len(some), bool)
            open_rows[first] = False
            while len(rows):
                links += [(int(home[first]), int(home[row])) for row in rows]
                new = near[rows].any(axis=0) & ~columns
                columns |= new
                reached = open_rows & near[:, new].any(axis=1)
                open_rows &= ~reached
                rows = np.flatnonzero(reached)
            links += [(int(home[first]), int(value)) for value in some[columns]]
    return links


def search(home: np.ndarray, guests: np.ndarray, piece: np.uint64, reach: int, max_bits: int) -> list[tuple[int, int]]:
    """Link ``home`` with the ``guests`` near it, splitting the shard further while that helps."""
    if len(home) > 512 and len(guests) > 512:
        vantage = home[len(home) // 2]
        own, other = _distance(home, vantage, piece), _distance(guests, vantage, piece).astype(np.int64)
        middle = int(np.median(own))
        inner = own <= middle
        if not inner.all():
            return search(home[inner], guests[other - reach <= middle], piece, reach, max_bits) + search(
                home[~inner], guests[other + reach > middle], piece, reach, max_bits
            )
    return [link for at in range(0, len(home), 1024) for link in _groups(home[at : at + 1024], guests, max_bits)]


def near_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the distinct longs ``values.fingerprint``
    joined by steps of at most ``max_bits`` differing bits.

    The trees come from a sample, which only steers how evenly the shards are filled: any
    tree finds every neighbour."""
    spark = values.sparkSession
    count = values.count()
    depth = min(MAX_DEPTH, max(0, (count // SHARD_SIZE).bit_length()))
    sample = values.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    reach = max_bits // len(PIECES)
    trees = [plant(sample.view(np.uint64), piece, depth) for piece in PIECES] if count else []
    shared = spark.sparkContext.broadcast(trees)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for tree, (piece, nodes) in enumerate(zip(PIECES, shared.value, strict=True)):
                home = np.zeros(len(own), np.int64)
                at, shard = shards(own, nodes, depth, piece, 0)
                home[at] = shard
                at, shard = shards(own, nodes, depth, piece, reach)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((shard * len(PIECES) + tree).astype(np.int32)),
                        pa.array(home[at] == shard),
                        pa.array(own[at].view(np.int64)),
                    ],
                    ["shard", "home", "value"],
                )

    def compare(table: pa.Table) -> pa.Table:
        piece = PIECES[table.column("shard")[0].as_py() % len(PIECES)]
        value = table.column("value").to_numpy().view(np.uint64)
        home = table.column("home").to_numpy()
        links = spanning_links(search(value[home], value, piece, reach, max_bits))
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pa.array(ends[:, 0]), "b": pa.array(ends[:, 1])})

    dealt = values.select("fingerprint").mapInArrow(deal, "shard int, home boolean, value bigint")
    return dealt.groupBy("shard").applyInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``fingerprints`` with ``component`` (one long per group) and ``component_id`` (its smallest id)."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(first, max_bits))
    placed = first.join(groups, first.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    placed = stored(placed, "fingerprint-groups")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select(F.col("fingerprint").alias("own"), "component", "component_id")
    return marked.join(named, marked.fingerprint == named.own, "left").drop("own")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) by SimHash.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable through fingerprints that differ in at most
    ``max_bits`` bits. Equal texts share a fingerprint, which is compared once. Null, empty
    and blank texts have fingerprint zero and are linked like any other. Null ids never
    become a component's id unless it has no other. Further columns are ignored.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, **options) -> DataFrame:
    """One row of ``docs`` for each group: that with its smallest id, null only where the
    whole group has none. Among rows of that id one text stays, and of equal rows one."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    groups = stored(_grouped(docs, **options).select("component", row.alias("row")), "near-duplicates")
    rows = groups.groupBy("component", "row").agg(F.count("*").alias("times"))
    best = groups.groupBy("component").agg(F.min("row").alias("best"))
    is_best = F.col("row").eqNullSafe(F.col("best"))
    judged = stored(rows.join(best, "component").select("row.doc_id", "row.text_key", "times", is_best.alias("best")), "group-rows")
    kept = without_rows(docs, judged.where("not best"))
    repeated = judged.where("best and times > 1")
    if repeated.isEmpty():
        return kept
    one = without_rows(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return without_rows(kept, repeated).unionByName(one)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
