"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows hash to leaves, and the leaves of each tree (a language, a source) hash level by level
to its root. The roots of the trees are the leaves of one more tree, whose root stands for
the whole dataset. With the proof of its row, anyone can check a row against that root.

Every tree is cut into aligned blocks of leaves, which are hashed each by itself. The upper
levels come from a butterfly exchange: in every round, blocks form groups of ``fanout``
members that lie one subtree apart, swap the roots of their subtrees and all hash the common
parent. After the last round each block holds the siblings on its whole way up, so no pass
leads back down.

All work is done in Spark expressions. A tree may hold all rows: its blocks are spread over
the tasks, and no task sees more than one block or one group at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.operators.ranking import rank_within_groups
from keyflow.session import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts as lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """The leaf of a row: its fields with their lengths in bytes, so that no two rows read alike.
    A null field is a dash."""

    def sized(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(sized, fields))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, level by level and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _hashed_blocks(leaves: DataFrame, order: Sequence[str], fanout: int, height: int) -> DataFrame:
    """Blocks of ``fanout ** height`` leaves: ``tree``, ``block``, ``rows`` (the leaves with their
    columns), ``levels`` (the nodes from the leaves up) and ``node``, the block's own root."""
    by = [F.col(name).asc_nulls_first() for name in order]
    ranked = rank_within_groups(leaves, "tree", by, rank_type="long").withColumn("place", F.col("rank") - 1)
    blocks = ranked.groupBy("tree", F.floor(F.col("place") / fanout**height).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", *[name for name in leaves.columns if name != "tree"]))).alias("rows")
    )
    blocks = blocks.withColumn("level0", F.col("rows.leaf"))
    for at in range(height):
        below = F.col(f"level{at}")
        starts = F.sequence(F.lit(1), F.size(below), F.lit(fanout))
        parents = F.transform(starts, lambda start: digest(_joined(F.slice(below, start, fanout))))
        # A tree that fits in its first block ends where one node is left.
        level = F.when((F.col("block") > 0) | (F.size(below) > 1), parents)
        blocks = blocks.withColumn(f"level{at + 1}", level)
    levels = F.filter(F.array(*[f"level{at}" for at in range(height + 1)]), lambda level: level.isNotNull())
    blocks = blocks.select("tree", "block", "rows", levels.alias("levels"))
    return stored(blocks.withColumn("node", F.element_at(F.element_at("levels", -1), 1)), "hashed-blocks")


def _upper_proofs(blocks: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``block``, the tree's root and the proof from the block's root up, by butterfly exchange."""
    sizes = blocks.groupBy("tree").agg(F.count("*").alias("blocks"))
    rounds, most = 0, sizes.agg(F.max("blocks")).first()[0] or 1
    held = blocks.select("tree", "block", "node").join(
        sizes.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of"))
    )
    held = held.select("tree", "block", "blocks", "node", F.array().cast(PROOF).alias("upper"))
    while fanout**rounds < most:
        held = stored(_exchange(held, fanout, fanout**rounds), "exchanged-roots")
        rounds += 1
    return held.select("tree", "block", F.col("node").alias("root"), "upper")


def _exchange(held: DataFrame, fanout: int, width: int) -> DataFrame:
    """One round: blocks that lie ``width`` apart learn each other's subtree roots and hash the parent.

    The last subtree of a tree may have fewer blocks than ``width``; each of them then also
    answers for the missing ones, in turn."""
    subtree = F.floor(F.col("block") / width)
    lane = F.col("block") % width
    members = F.least(F.lit(width), F.col("blocks") - subtree * width)
    has_siblings = F.col("blocks") > F.floor(subtree / fanout) * fanout * width + width
    lanes = F.when(has_siblings, F.sequence(lane, F.lit(width - 1).cast("long"), members)).otherwise(F.array(lane))
    sent = held.select(
        "*", subtree.alias("subtree"), F.floor(subtree / fanout).alias("parent"), lane.alias("home"), F.explode(lanes).alias("lane")
    )
    at_home = F.when(F.col("lane") == F.col("home"), F.struct("block", "blocks", "upper"))
    group = sent.groupBy("tree", "parent", "lane").agg(
        F.array_sort(F.collect_list(F.struct("subtree", "node", at_home.alias("member")))).alias("run")
    )
    own = group.select(
        "tree", "run", F.explode(F.filter("run", lambda one: one["member"].isNotNull())).alias("own")
    )
    before = _joined(F.filter("run", lambda one: one["subtree"] < F.col("own.subtree"))["node"])
    after = _joined(F.filter("run", lambda one: one["subtree"] > F.col("own.subtree"))["node"])
    step = F.struct(before.alias("before"), after.alias("after"))
    # Where a tree has a single node left, it is finished and stays as it is.
    finished = F.col("own.member.blocks") <= width
    return own.select(
        "tree",
        F.col("own.member.block").alias("block"),
        F.col("own.member.blocks").alias("blocks"),
        F.when(finished, F.col("own.node")).otherwise(digest(_joined(F.col("run.node")))).alias("node"),
        F.when(finished, F.col("own.member.upper"))
        .otherwise(F.concat("own.member.upper", F.array(step)))
        .cast(PROOF)
        .alias("upper"),
    )


def prove(leaves: DataFrame, order: Sequence[str], fanout: int = 2, height: int = 10) -> DataFrame:
    """Root and proof for every row of ``leaves`` (``tree``, ``leaf`` and further columns).

    The leaves of a tree stand in the order of the columns ``order``, nulls first; rows equal in
    all of them must have equal leaves. A null ``tree`` is a tree like others. Adds ``root`` (the
    tree's) and ``proof``, the siblings before and after the node on each level.
    """
    blocks = _hashed_blocks(leaves, order, fanout, height)
    upper = _upper_proofs(blocks, fanout).withColumnsRenamed({"tree": "of", "block": "of_block"})
    same = F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))

    def proved(row: Column) -> Column:
        place = row["place"] - F.col("block") * fanout**height

        def step(nodes: Column, level: Column) -> Column:
            at = F.floor(place / F.pow(F.lit(fanout), level)).cast("int")
            own = at % fanout
            before = _joined(F.slice(nodes, at - own + 1, own))
            after = _joined(F.slice(nodes, at + 2, fanout - 1 - own))
            return F.struct(before.alias("before"), after.alias("after"))

        lower = F.transform(F.slice("levels", 1, F.size("levels") - 1), step)
        return F.struct(row.alias("row"), F.concat(lower, "upper").cast(PROOF).alias("proof"))

    # Proofs are made inside the block: exploding its levels with every row would copy them all.
    rows = blocks.join(upper, same).select("tree", "root", F.explode(F.transform("rows", proved)).alias("one"))
    kept = [F.col(f"one.row.{name}") for name in leaves.columns if name != "tree"]
    return rows.select("tree", *kept, "root", "one.proof")


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    tree: str = "lang",
    order: str = "doc_id",
    keep: Sequence[str] = (),
    fanout: int = 2,
) -> DataFrame:
    """The manifest of ``docs``: per row its ``order`` column and those of ``keep``, with ``leaf``,
    ``subroot`` (root of the row's tree), ``root`` (of the dataset) and ``proof`` (from the leaf to it).

    Trees are the values of column ``tree``, in byte order with null first. Rows of a tree stand
    in rising ``order``, nulls first; rows that share it stand in the order of their leaves, so
    repeated rows are proved as well. Nulls and texts of any length are hashed whole. Columns
    that are neither hashed nor kept are ignored, whatever their names, and an empty table has no rows.
    """
    carried = F.struct(F.col(order), *[F.col(name) for name in keep])
    leaves = docs.select(
        F.col(tree).alias("tree"), F.col(order).alias("position"), row_digest(*map(F.col, fields)).alias("leaf"), carried.alias("carried")
    )
    rows = stored(prove(stored(leaves, "leaves"), ["position", "leaf"], fanout), "proved-leaves")
    tops = rows.groupBy(F.col("tree").alias("name")).agg(F.first("root").alias("leaf"))
    tops = prove(stored(tops.withColumn("tree", F.lit(0)), "subroots"), ["name"], fanout)
    tops = stored(tops.select("name", F.col("root").alias("top"), F.col("proof").alias("rest")), "proved-subroots")
    return rows.join(tops, F.col("tree").eqNullSafe(F.col("name"))).select(
        "carried.*",
        "leaf",
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("proof", "rest").alias("proof"),
    )


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of all documents, with one tree for each language."""
    return manifest(read_table(spark, base_dir, "documents"))
