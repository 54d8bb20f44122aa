"""Repairing the turn structure of conversations at least cost.

A well-formed conversation is empty, or has an optional system turn and then pairs of a user
and an assistant turn. Turns may be kept, given another role, deleted or inserted, each at a
price, and every conversation gets the cheapest edits that make it well-formed.

The edits come from weighted CYK parsing. The grammar is in Chomsky normal form: a symbol
``(p, q)`` stands for turns that lead from place ``p`` of the pattern to place ``q``, and its
rules are ``(p, q) -> (p, r) (r, q)``. Each span of turns has a cell per symbol with the least
(cost, audit), where the audit names the edits in order; cells of single turns are closed under
insertions on both sides. Longer spans are combined from shorter ones, bottom-up by length.
Since any parse passes some place ``r`` between two neighbouring turns, one split per span finds
the least cell, and so a conversation costs as many steps as it has turns.

Cells compare rightly by cost and then by text: two audits of one span at equal cost are never
the beginning of one another, as the longer one would have more insertions to pay for.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.operators.ranking import rank_within_groups
from keyflow.session import read_table

# Places of the pattern: start, after the system turn, after a user turn, after an assistant turn.
PLACES, ENDS = range(4), (0, 3)
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
CHANGE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

Cells = dict[tuple[int, int], tuple[int, str]]

NO_TEXT = r"[^\x20\x09-\x0D]"
SPAN_TURNS = 512


def combined(left: Cells, right: Cells) -> Cells:
    """Least cells of two neighbouring spans taken together."""
    found: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for q in PLACES:
            if (r, q) in right:
                more, rest = right[r, q]
                if (p, q) not in found or cost + more <= found[p, q][0]:
                    found[p, q] = min(found.get((p, q), (cost + more, audit + rest)), (cost + more, audit + rest))
    return found


def _insertions() -> Cells:
    """Least cells of the empty span: turns may be inserted between any two places."""
    cells: Cells = {(p, p): (0, "") for p in PLACES}
    cells |= {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    for _ in PLACES:
        cells = combined(cells, cells)
    return cells


_EMPTY = _insertions()


def turn_cells(initial: str, must_go: bool, truncated: bool) -> Cells:
    """Least cells of a single turn whose role begins with ``initial``."""
    cells: Cells = {(p, p): (DELETE, "D") for p in PLACES}
    if not must_go:
        fee = TRUNCATED if truncated else 0
        for (p, role), q in STEPS.items():
            edits = [(fee, "K")] if role == initial else []
            edits += [(fee + CHANGE_ROLE, "R")] if role != "s" else []
            if edits:
                cells[p, q] = min(edits)
    return combined(combined(_EMPTY, cells), _EMPTY)


_TURNS = {key: turn_cells(*key) for key in product(("s", "u", "a", ""), (False, True), (False, True))}


def span_cells(turns: list[tuple[str, bool, bool]]) -> Cells:
    """Least cells of a span of turns (initial, must go, truncated), bottom-up by span length."""
    spans = [_TURNS[initial if initial in ("s", "u", "a") else "", must_go, truncated] for initial, must_go, truncated in turns]
    while len(spans) > 1:
        pairs = [combined(spans[at], spans[at + 1]) for at in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0] if spans else _EMPTY


def best_edits(cells: Cells) -> tuple[int, str]:
    """The least (cost, audit) of a whole conversation."""
    return min(cells[0, end] for end in ENDS if (0, end) in cells)


def repaired_places(audit: str, starts_with_system: bool) -> Iterator[tuple[int | None, str | None]]:
    """The turns that an audit leaves: each with the place of the turn it comes from (None if
    inserted) and its new role (None if the role is kept)."""
    place, made = 0, 0
    for edit in audit:
        if edit != "D":
            role = ("user", "assistant")[(made - starts_with_system) % 2]
            yield (None if edit == "I" else place), (None if edit == "K" else role)
            made += 1
        place += edit != "I"


CELLS = "array<struct<p: int, q: int, cost: bigint, audit: string>>"


def _packed(cells: Cells) -> list[dict]:
    return [{"p": p, "q": q, "cost": cost, "audit": audit} for (p, q), (cost, audit) in cells.items()]


def _unpacked(cells: list[dict]) -> Cells:
    return {(one["p"], one["q"]): (one["cost"], one["audit"]) for one in cells}


def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in its conversation (from 0) and its first ``fault``.

    Turns stand in the order of ``turn`` (nulls first), then role and text. Faults: ``blank``
    (no text), ``duplicate`` (an earlier turn has the same role and text) and ``truncated``
    (the text does not end in ``.``, ``!`` or ``?``).
    """
    turns = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    placed = rank_within_groups(stored(turns, "turns"), "conv_id", order, rank_type="long")
    placed = placed.withColumn("place", F.col("rank") - 1).withColumn("text_key", F.sha2("text", 256)).drop("rank")
    placed = stored(placed, "placed-turns")
    same = ["conv_id", "role", "text_key"]
    # Only the first places of repeated turns are joined back, and a very common turn is counted before it is sent.
    first = placed.groupBy(*same).agg(F.min("place").alias("first_place"), F.count("*").alias("times")).where("times > 1")
    first = first.select(*[F.col(name).alias(f"first_{name}") for name in same], "first_place")
    equal = [F.col(name).eqNullSafe(F.col(f"first_{name}")) for name in same]
    fault = (
        F.when(~F.col("text").rlike(NO_TEXT), "blank")
        .when(F.col("place") > F.col("first_place"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return placed.join(first, equal, "left").select("conv_id", "turn", "place", "role", "text", fault.alias("fault"))


def _edits(turns: DataFrame) -> DataFrame:
    """Cheapest edits per conversation, from the turns' places, roles and faults."""

    def parse(key: tuple, table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table.column(name).to_pylist() for name in ("place", "initial", "fault")), strict=True))
        cells = span_cells([(initial, fault in ("blank", "duplicate"), fault == "truncated") for _, initial, fault in rows])
        return pa.table([[key[0].as_py()], [key[1].as_py()], [_packed(cells)]], schema=arrow)

    def join(key: tuple, table: pa.Table) -> pa.Table:
        cells = None
        for _, span in sorted(zip(table.column("span").to_pylist(), table.column("cells").to_pylist(), strict=True), key=lambda one: one[0]):
            cells = _unpacked(span) if cells is None else combined(cells, _unpacked(span))
        return pa.table([[key[0].as_py()], [key[1].as_py()], [_packed(cells)]], schema=arrow)

    item = pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
    arrow = pa.schema([("conv_id", pa.int64()), ("span", pa.int64()), ("cells", pa.list_(item))])
    schema = f"conv_id bigint, span bigint, cells {CELLS}"
    slim = turns.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), "fault")
    spans = slim.groupBy("conv_id", F.floor(F.col("place") / SPAN_TURNS).alias("span")).applyInArrow(parse, schema)
    spans = stored(spans, "spans")
    longest = spans.agg(F.max("span")).first()[0] or 0
    while longest > 0:
        wider = spans.groupBy("conv_id", F.floor(F.col("span") / 2).alias("wider"))
        spans = stored(wider.applyInArrow(join, schema), "spans")
        longest //= 2
    whole = F.filter("cells", lambda one: (one["p"] == 0) & one["q"].isin(*ENDS))
    best = F.array_min(F.transform(whole, lambda one: F.struct(one["cost"].alias("cost"), one["audit"].alias("audit"))))
    return spans.select("conv_id", best.alias("best")).select("conv_id", "best.*")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns two tables. The report has per conversation ``gaps`` (turn numbers missing between
    the first and the last), the numbers of ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` turns (the latter: neighbours whose roles may not follow each other), ``cost``
    and ``audit``, the edits in order: K keeps a turn, R changes its role, D deletes it and I
    inserts one. The repaired turns are ``conv_id``, ``position`` (from 0), ``role``, ``text``.

    A null role or text counts as a blank, and turns without a number come first. Equal turns
    are duplicates. Texts of any length are judged whole, an empty table gives empty tables and
    further columns are ignored. Long conversations are parsed in spans by many tasks.
    """
    judged = stored(judged_turns(turns), "judged-turns")
    edits = stored(_edits(judged), "edits")
    # The turn after each one, by its place, so that no window holds a whole conversation.
    after = judged.select(F.col("conv_id").alias("next_id"), (F.col("place") - 1).alias("next_place"), F.col("role").alias("next_role"))
    follows = F.col("conv_id").eqNullSafe(F.col("next_id")) & (F.col("place") == F.col("next_place"))
    pair = F.concat(F.substring("role", 1, 1), F.substring("next_role", 1, 1))
    illegal = judged.select("conv_id", "place", "role").join(after, follows).where(~pair.isin("su", "ua", "au"))
    illegal = illegal.groupBy(F.col("conv_id").alias("bad_id")).agg(F.count("*").alias("illegal"))
    numbers = judged.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    faults = judged.groupBy("conv_id").agg(*[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")])
    report = faults
    for other in (numbers, edits, illegal.withColumnRenamed("bad_id", "conv_id")):
        other = other.withColumnRenamed("conv_id", "other_id")
        report = report.join(other, F.col("conv_id").eqNullSafe(F.col("other_id")), "left").drop("other_id")
    report = report.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", F.coalesce("illegal", F.lit(0)).cast("long").alias("illegal"), "cost", "audit"
    )
    return report, _repaired(judged, edits)


def _repaired(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that are left after the edits, with their new roles."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, audit, system in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                rows = list(repaired_places(audit, bool(system)))
                for at in range(0, len(rows), 1 << 16):
                    part = rows[at : at + (1 << 16)]
                    positions = range(at, at + len(part))
                    places, roles = zip(*part, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conv_id] * len(part), pa.int64()), pa.array(positions, pa.int64()), pa.array(places, pa.int64()), pa.array(roles, pa.string())],
                        ["edited_id", "position", "from_place", "new_role"],
                    )

    # A system turn can only be the first one that is kept, after deleted ones alone.
    lead = F.length(F.regexp_extract("audit", "^D*", 0))
    first = judged.select(F.col("conv_id").alias("first_id"), F.col("place").alias("first_place"), F.col("role").alias("first_role"))
    starts = F.col("conv_id").eqNullSafe(F.col("first_id")) & (F.col("first_place") == lead)
    system = F.coalesce(F.col("first_role").startswith("s") & (F.substring("audit", lead + 1, F.lit(1)) == "K"), F.lit(False))
    laid = edits.join(first, starts, "left").select("conv_id", "audit", system.alias("system")).mapInArrow(
        lay_out, "edited_id bigint, position bigint, from_place bigint, new_role string"
    )
    own = F.col("edited_id").eqNullSafe(F.col("conv_id")) & (F.col("from_place") == F.col("place"))
    return laid.join(judged, own, "left").select(
        F.col("edited_id").alias("conv_id"),
        "position",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's turns, as lines ``role:text`` in the order of ``position``.

    Turns stream through their task one after another, so a conversation may be of any length."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        own, state = None, None
        done: list[tuple] = []
        for batch in batches:
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if state is None or conv_id != own:
                    if state is not None:
                        done.append((own, state.hexdigest()))
                    own, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            if len(done) > 4096:
                yield _digest_rows(done)
                done = []
        if state is not None:
            done.append((own, state.hexdigest()))
        yield _digest_rows(done)

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text")
    return lines.mapInArrow(read, "conv_id bigint, repaired_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """All conversations with their faults and edits repaired, as turns."""
    return repair(read_table(spark, base_dir, "conversations"))[1]
