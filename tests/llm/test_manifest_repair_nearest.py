"""Manifests, conversation repair and nearest neighbours against brute-force versions.

All texts, chat turns and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import conversation_repair, merkle, nearest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs_of(leaves, fanout):
    """Root of a tree and the (before, after) siblings of every leaf."""
    nodes, places, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            first = at - at % fanout
            steps[leaf].append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + fanout])))
            places[leaf] = at // fanout
        nodes = [sha(*nodes[at : at + fanout]) for at in range(0, len(nodes), fanout)]
    return nodes[0], steps


def test_exchange_gives_the_proofs_of_uneven_trees(spark):
    for fanout in (2, 3):
        trees = {None: 1, "a": 7, "b": 16, "c": 23}
        rows = [(tree, at, sha(str(tree), str(at))) for tree, count in trees.items() for at in range(count)]
        leaves = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "tree string, at int, leaf string")
        proved = merkle.prove(leaves, ["at"], fanout=fanout, height=1)
        found = {(row.tree, row.at): (row.root, [tuple(step) for step in row.proof]) for row in proved.collect()}
        for tree, count in trees.items():
            root, steps = proofs_of([sha(str(tree), str(at)) for at in range(count)], fanout)
            assert [found[tree, at] for at in range(count)] == [(root, one) for one in steps]


def test_manifest_detects_changed_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree string, leaf int, one string"
    rows = [(at, "s", ("de", None, "en")[at % 3], at, "é" * at, "x", 1, "y") for at in range(20)]
    rows += [(20, None, "fr", None, None, None, None, None), (None, "s", "en", 1, "", "x", 1, "y"), rows[0]]
    docs = spark.createDataFrame(rows, schema)
    proved = merkle.manifest(docs, keep=["n_chars"]).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(proved) == len(rows) and {row.folded for row in proved} == {proved[0].root}
    leaves = [sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[1], r[2], r[3], r[4]))) for r in rows]
    assert sorted(row.leaf for row in proved) == sorted(leaves)
    forged = merkle.manifest(docs).withColumn("folded", merkle.fold(F.sha2("leaf", 256), F.col("proof")))
    assert forged.where("folded = root").count() == 0
    assert merkle.manifest(docs.limit(0)).count() == 0


NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def cheapest(turns):
    """Least (cost, audit) and the repaired turns, by a search over all edits in order of price."""
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, place, made = heapq.heappop(heap)
        if at == len(turns) and place in (0, 3):
            return cost, audit, list(made)
        if (at, place) in done:
            continue
        done.add((at, place))
        moves = [(5, "I", 0, role, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, place, made))
            if fault not in ("blank", "duplicate"):
                fee = 5 * (fault == "truncated")
                moves += [(fee, "K", 1, role, role, text)]
                moves += [(fee + 1, "R", 1, new, new, text) for new in ("user", "assistant")]
        for price, edit, step, role, new, text in moves:
            if (place, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + price, audit + edit, at + step, NEXT[place, role[:1]], (*made, (new, text))))


def judged(turns):
    seen, found = set(), []
    for role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else None if letters[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "SPAN_TURNS", 3)  # so that spans of several tasks are combined
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut off", " ", "Why?", "One. ", "Two."]
    talks = [[(draw.choice(roles), draw.choice(texts) if draw.random() < 0.4 else f"{draw.random()}.") for _ in range(draw.randint(1, 14))] for _ in range(60)]
    talks.append([("user" if at % 2 else "assistant", f"Line {at}.") for at in range(200)])
    rows = [(conv, turn, role, text, "x", 1) for conv, talk in enumerate(talks) for turn, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(draw.sample(rows, len(rows)), "conv_id long, turn long, role string, text string, place string, cells int")
    report, repaired = conversation_repair.repair(turns)
    found = {row.conv_id: row for row in report.collect()}
    digests = {row.conv_id: row.repaired_sha256 for row in conversation_repair.conversation_digests(repaired).collect()}
    for conv, talk in enumerate(talks):
        faults = judged(talk)
        cost, audit, made = cheapest(faults)
        row = found[conv]
        assert (row.cost, row.audit, row.gaps) == (cost, audit, 0), talk
        assert [row.blank, row.duplicate, row.truncated] == [sum(one[2] == name for one in faults) for name in ("blank", "duplicate", "truncated")]
        assert digests.get(conv, sha("")) == sha("\n".join(f"{role}:{text}" for role, text in made))


def test_odd_conversations_have_defined_results(spark):
    rows = [(1, None, None, None), (1, 4, "user", "Hi."), (1, 7, "assistant", "Hello."), (2, None, "user", ""), (None, 1, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = conversation_repair.repair(turns)
    found = {row.conv_id: row for row in report.collect()}
    assert (found[1].audit, found[1].gaps, found[1].blank, found[1].cost) == ("DKK", 2, 1, 2)
    assert (found[2].audit, found[2].gaps) == ("D", 0) and found[None].audit == "D"
    assert sorted(tuple(row) for row in repaired.collect()) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello.")]
    report, repaired = conversation_repair.repair(turns.limit(0))
    assert report.count() == 0 and repaired.count() == 0


def test_neighbours_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[100:900] = vectors[100]  # a large group of equal vectors
    vectors[[40, 60]] *= 40  # far from all others
    rows = [(at, vector.tolist(), "x", 1) for at, vector in enumerate(vectors)]
    rows += [(5000, None, "x", 1), (5020, [0.0] * 16, "x", 1), (5040, [float("nan")] * 16, "x", 1), (5060, [None] * 16, "x", 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, ids string, bucket int")
    found: dict = {}
    for row in nearest.nearest(table, table.where("vec_id % 20 = 0"), count=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, answers in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        true = np.lexsort((np.arange(3000), -scores))[:10].tolist()
        assert len(answers) == 10 and answers == sorted(answers, key=lambda one: (-one[1], one[0]))
        assert all(np.isclose(score, scores[vec_id], rtol=1e-12) for vec_id, score in answers)
        hits += len(set(true) & {vec_id for vec_id, _ in answers})
    assert hits >= 0.9 * 10 * len(found)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(row) for row in nearest.nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1, 2, 1.0), (0, 2, 1, 0.0)]
    assert nearest.nearest(table.limit(0), table).count() == 0 and nearest.nearest(table, table.limit(0)).count() == 0
