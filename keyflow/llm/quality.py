"""Text quality from weak labels.

No single rule of thumb is a good judge of text, but several that overlap can be weighed
against each other. Labellers vote on every text; expectation-maximisation estimates from
the counts of vote patterns how reliable each labeller is, and so how likely each pattern
means a bad text. These likelihoods are the labels for a linear scorer over hashed words,
which then judges every text, also those on which the labellers are silent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import stored, text_slices, without_rows
from keyflow.llm.wordhash import hash_words, mix
from keyflow.session import read_table

GOOD, BAD, SILENT = 0, 1, 2
LOG_BUCKETS = 22
STEMS = (5, 8)  # bytes; inflected forms of a word begin alike

# Words of personal abuse, in two overlapping lists.
INSULTS = "clown creep fool idiot imbecile jerk loser moron pig scum stupid trash"
CONTEMPT = "disgusting filth garbage idiot moron pathetic scum stupid trash vermin worthless"

LABELLERS = {
    "junk": ("symbols", "capitals", "echoes", "marks"),
    "abuse": ("insults", "contempt"),
}


def _word_set(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    return np.unique(hash_words(data, np.array([0, len(data)]))[0])


def _byte_class(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters.encode())] = 1
    return table


_SYMBOLS = _byte_class("#$%&*+/<=>@[\\]^_`{|}~")
_MARKS = _byte_class("!?")
_CAPITALS = _byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SMALL = _byte_class("abcdefghijklmnopqrstuvwxyz")
_INSULTS, _CONTEMPT = _word_set(INSULTS), _word_set(CONTEMPT)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _vote(share: np.ndarray, good_below: float, bad_above: float) -> np.ndarray:
    return np.where(share >= bad_above, BAD, np.where(share < good_below, GOOD, SILENT)).astype(np.int64)


def examine(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Votes and hashed features of texts laid end to end.

    Returns the vote pattern of each labeller group per text (one base-3 digit per labeller),
    the feature buckets in order of texts, and the bounds of each text's features."""
    words, word_bounds, *stems = hash_words(data, bounds, STEMS)
    n_words = np.diff(word_bounds)
    text = np.repeat(np.arange(len(n_words)), n_words)
    echo = np.zeros(len(words), np.int64)
    echo[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    per_word = np.maximum(n_words, 1)
    capitals, small = _sums(_CAPITALS[data], bounds), _sums(_SMALL[data], bounds)
    shares = {
        "symbols": _sums(_SYMBOLS[data], bounds) / per_word,
        "capitals": capitals / np.maximum(capitals + small, 1),
        "echoes": _sums(echo, word_bounds) / per_word,
        "marks": _sums(_MARKS[data], bounds) / per_word,
    }
    insults, contempt = (_sums(np.isin(words, known), word_bounds) for known in (_INSULTS, _CONTEMPT))
    votes = {
        "symbols": _vote(shares["symbols"], 0.1, 0.3),
        "capitals": _vote(shares["capitals"], 0.2, 0.4),
        "echoes": _vote(shares["echoes"], 0.05, 0.2),
        "marks": _vote(shares["marks"], 0.1, 0.3),
        "insults": np.where(insults > 0, BAD, SILENT),  # a list of one language clears no text
        "contempt": np.where(contempt > 0, BAD, SILENT),
    }
    patterns = {
        group: sum(votes[name] * 3**at for at, name in enumerate(names)) for group, names in LABELLERS.items()
    }
    every = np.arange(len(n_words))
    buckets, owners = [words, *stems], [text] * (1 + len(stems))
    for number, share in enumerate(shares.values(), 1):
        for step in range(1, 21):  # a share counts as every step that it reaches
            reached = every[share * 20 >= step]
            buckets.append(np.full(len(reached), mix(np.uint64([100 * number + step]))[0]))
            owners.append(reached)
    bucket = np.concatenate(buckets) >> np.uint64(64 - LOG_BUCKETS)
    owner = np.concatenate(owners).astype(np.uint64)
    pairs = np.unique((owner << np.uint64(LOG_BUCKETS)) | bucket)
    features = (pairs & np.uint64((1 << LOG_BUCKETS) - 1)).astype(np.int64)
    starts = np.searchsorted(pairs >> np.uint64(LOG_BUCKETS), np.arange(len(n_words) + 1, dtype=np.uint64))
    return patterns, features, starts


def pattern_likelihoods(
    counts: dict[int, int], labellers: int, rounds: int = 100, trust: float = 0.9, usual_share: float = 0.1
) -> dict[int, float]:
    """How likely each vote pattern means a bad text, by expectation-maximisation.

    Texts are good or have one of several kinds of fault, at first one kind per labeller, as
    most labellers see a single kind. Given the class, labellers are taken as independent;
    each has its own chances to vote good, bad or nothing for every class, so both of its error
    rates are estimated. A kind is learned from the texts that its own labeller accuses.

    The last labeller is the people who annotated some texts. They are believed where they
    voted, and what these texts say about a labeller's chances has the share ``trust``.
    Without people, a labeller that nobody confirms could as well be right as careless: it is
    believed as long as it accuses fewer than about ``usual_share`` of the texts."""
    patterns = np.array(sorted(counts), np.int64)
    weight = np.array([counts[pattern] for pattern in patterns.tolist()], float)
    votes = (patterns[:, None] // 3 ** np.arange(labellers)) % 3
    people, votes = votes[:, -1], votes[:, :-1]
    seen, every = people != SILENT, np.arange(labellers - 1)
    anchored = {GOOD, BAD} <= set(people.tolist())
    parts = [(seen, trust), (~seen, 1 - trust)] if anchored else [(~seen | seen, 1.0)]
    # Without people, labellers are expected to be careful, as if they had cleared all texts once more.
    careful = np.array([0.0 if anchored else weight.sum(), 0, 0])
    busy = np.array([weight[column == BAD].sum() / max(weight.sum(), 1) for column in votes.T])
    credit = np.ones(len(every)) if anchored else 1 / (1 + (busy / usual_share) ** 4)
    kinds = np.where(votes == BAD, credit, 0.01 / len(every))
    belief = np.column_stack([np.maximum(1 - kinds.sum(axis=1), 0.01), kinds])

    def settled(belief: np.ndarray) -> np.ndarray:
        belief = belief / belief.sum(axis=1, keepdims=True)
        bad = np.where(seen, np.where(people == BAD, 0.99, 0.01), 1 - belief[:, 0])
        shares = belief[:, 1:] / np.maximum(belief[:, 1:].sum(axis=1, keepdims=True), 1e-300)
        return np.column_stack([1 - bad, bad[:, None] * shares])

    belief = settled(belief)
    for _ in range(rounds):
        scores = []
        for number, column in enumerate(belief.T):
            column = column if number == 0 else column * (votes[:, number - 1] == BAD)
            chances = np.zeros((len(every), 3))
            for part, share in parts:
                total = weight * part * column
                table = np.array([[total[votes[:, at] == vote].sum() for vote in range(3)] for at in every]) + 0.5
                table += careful if number == 0 else 0
                chances += share * table / table.sum(axis=1, keepdims=True)
            scores.append(np.log((weight * column).sum() + 1e-3) + np.log(chances[every, votes]).sum(axis=1))
        scores = np.column_stack(scores) + np.log([1, *credit])
        belief = settled(np.exp(scores - scores.max(axis=1, keepdims=True)))
    return dict(zip(patterns.tolist(), (1 - belief[:, 0]).tolist(), strict=True))


def telling_features(described: DataFrame, likely: dict[str, dict[int, float]]) -> dict[str, np.ndarray]:
    """Per labeller group, the buckets that are clearly more frequent in bad texts.

    ``described`` has the vote pattern of each group and the ``features`` of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            found, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            bad = [
                np.bincount(column, _likelihoods(batch.column(at), likely[group])[owner], len(found)) for at, group in enumerate(likely)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(column, minlength=len(found))), *map(pa.array, bad)], ["bucket", "times", *likely])

    schema = "bucket int, times bigint, " + ", ".join(f"{group} double" for group in likely)
    counts = described.select(*likely, "features").mapInArrow(count, schema).groupBy("bucket").agg(*[F.sum(name).alias(name) for name in ("times", *likely)])
    patterns = described.groupBy(*likely).agg(F.count("*").alias("texts")).collect()
    texts = max(sum(row.texts for row in patterns), 1)
    telling = {}
    for group in likely:
        mean = min(max(sum(row.texts * likely[group][row[group]] for row in patterns) / texts, 1e-6), 1 - 1e-6)
        excess = (F.col(group) - F.col("times") * mean) / F.sqrt(F.col("times") * mean * (1 - mean))
        telling[group] = (excess > 5) & (F.col(group) > 0.5 * F.col("times")) & (F.col("times") >= 4)
    kept = counts.select("bucket", *[telling[group].alias(group) for group in likely]).where(" or ".join(likely)).toArrow()
    bucket = kept.column("bucket").to_numpy()
    return {group: np.sort(bucket[kept.column(group).to_numpy()]) for group in likely}


def _likelihoods(patterns: pa.Array | pa.ChunkedArray, likely: dict[int, float]) -> np.ndarray:
    return np.array([likely[pattern] for pattern in patterns.to_pylist()], float)


def fit_linear(features: np.ndarray, owner: np.ndarray, labels: np.ndarray, rounds: int = 500) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on binary features, given as (feature, text) pairs; labels may be
    likelihoods. Returns the features, their weights and the bias.

    Weights are never negative: harmless words cannot outvote a fault, however long the text is."""
    used, column = np.unique(features, return_inverse=True)
    weight, bias = np.zeros(len(used)), -2.0
    speed, bias_speed = np.full(len(used), 1e-8), 1e-8
    for _ in range(rounds):
        score = np.bincount(owner, weight[column], len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - labels
        slope = np.bincount(column, error[owner], len(used)) + 0.002 * weight
        speed += slope**2
        bias_speed += error.sum() ** 2
        weight = np.maximum(weight - 0.5 * slope / np.sqrt(speed), 0)
        bias -= 0.5 * error.sum() / np.sqrt(bias_speed)
    return used, weight.astype(np.float32), float(bias)


def fit_scorers(
    docs: DataFrame, annotations: DataFrame | None = None, train_rows: int = 20_000
) -> dict[str, tuple[np.ndarray, np.ndarray, float]]:
    """One linear scorer per labeller group, for ``docs`` (``doc_id``, ``text``).

    People who annotated some of the texts are one more labeller of each group:
    ``annotations`` has ``doc_id``, ``junk`` and ``abuse`` (true, false or null for no
    opinion). Vote patterns are counted over all texts. The scorers are fitted on at most
    ``train_rows`` texts, annotated ones first and otherwise in an order given by a hash of
    the id (of the text where there is none). Their features are counted in Spark, and the
    driver gathers only those that tell bad texts from good ones."""
    spark, groups = docs.sparkSession, list(LABELLERS)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                patterns, _, _ = examine(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], *[pa.array(patterns[group]) for group in groups]], ["doc_id", "text_key", *groups]
                )

    votes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        vote, "doc_id bigint, text_key bigint, " + ", ".join(f"{group} bigint" for group in groups)
    )
    if annotations is None:
        annotations = spark.createDataFrame([], "doc_id bigint, junk boolean, abuse boolean")
    opinions = annotations.groupBy(F.col("doc_id").alias("own_id")).agg(*[F.max(one).alias(f"{one}_seen") for one in groups])

    def with_opinion(group: str) -> Column:
        seen = F.col(f"{group}_seen")
        digit = F.when(seen, BAD).when(~seen, GOOD).otherwise(SILENT)
        return (F.col(group) + digit * 3 ** len(LABELLERS[group])).alias(group)

    votes = stored(
        votes.join(opinions, F.col("doc_id") == F.col("own_id"), "left").select(
            "doc_id", "text_key", F.col("own_id").isNotNull().alias("annotated"), *map(with_opinion, groups)
        ),
        "votes",
    )
    counted = votes.groupBy(*groups).agg(F.count("*").alias("texts")).collect()
    chosen = (
        votes.orderBy(F.desc("annotated"), F.when(F.col("doc_id").isNull(), F.col("text_key")).otherwise(F.xxhash64("doc_id")), *groups)
        .limit(train_rows)
        .dropDuplicates(["doc_id", "text_key"])
        .withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"})
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                _, features, starts = examine(data, bounds)
                lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(features.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*rows.columns[1:], lists], [*groups, "features"])

    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.xxhash64("text") == F.col("own_key"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), same)
    schema = ", ".join(f"{group} bigint" for group in groups) + ", features array<int>"
    described = stored(texts.select("text", *groups).mapInArrow(describe, schema), "described-texts")
    likely = {}
    for group in groups:
        counts: Counter[int] = Counter()
        for row in counted:
            counts[row[group]] += row.texts
        likely[group] = pattern_likelihoods(counts, len(LABELLERS[group]) + 1)
    telling = telling_features(described, likely)
    wanted = [int(bucket) for bucket in np.unique(np.concatenate(list(telling.values())))]

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(groups))
            values = lists.flatten().to_numpy()
            keep = np.isin(values, wanted)
            starts = np.concatenate([[0], np.cumsum(keep)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            kept = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values[keep]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept], [*groups, "features"])

    sample = described.select(*groups, "features").mapInArrow(narrow, schema).toArrow()
    lists = sample.column("features").combine_chunks()
    features = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(lists), dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    scorers = {}
    for group in groups:
        own = np.isin(features, telling[group])
        scorers[group] = fit_linear(features[own], owner[own], _likelihoods(sample.column(group), likely[group]))
    return scorers


def score_quality(
    docs: DataFrame, annotations: DataFrame | None = None, train_rows: int = 20_000, reject_above: float = 0.5
) -> DataFrame:
    """Judge every whole text of ``docs`` (``doc_id``, ``text``); see ``fit_scorers`` for the rest.

    Returns per row ``doc_id``, ``junk`` and ``abuse`` (0 to 1, likelihood of either fault),
    ``score`` (1 less the greater of the two) and ``kept``, false where a fault's likelihood
    is above ``reject_above``. Null and empty texts have no fault and are kept. Repeated rows get equal scores
    and further columns are ignored.
    """
    return _judged(docs, annotations, train_rows, reject_above).drop("text_key")


def _judged(docs: DataFrame, annotations: DataFrame | None, train_rows: int = 20_000, reject_above: float = 0.5) -> DataFrame:
    """``score_quality`` with ``text_key``, the hash of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_scorers(docs, annotations, train_rows))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {group: np.zeros(1 << LOG_BUCKETS, np.float32) for group in LABELLERS}
        for group, (buckets, weights, _) in shared.value.items():
            tables[group][buckets] = weights
        for batch in batches:
            for rows, data, bounds in text_slices(batch):
                _, features, starts = examine(data, bounds)
                faults = []
                for group in LABELLERS:
                    table, bias = tables[group], shared.value[group][2]
                    total = np.diff(np.concatenate([[0.0], np.cumsum(table[features], dtype=float)])[starts]) + bias
                    likely = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
                    faults.append(np.where(np.diff(bounds) > 0, likely, 0.0))
                worst = np.maximum(*faults)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:2], *map(pa.array, faults), pa.array(1 - worst), pa.array(worst <= reject_above)],
                    ["doc_id", "text_key", "junk", "abuse", "score", "kept"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        score, "doc_id bigint, text_key bigint, junk double, abuse double, score double, kept boolean"
    )


def known_faults(labels: DataFrame) -> DataFrame:
    """Annotations from a table of ``doc_id``, ``quality`` (1 good, 0 bad) and ``toxic`` (1 yes, 0 no)."""
    return labels.select("doc_id", (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("abuse"))


def good_texts(docs: DataFrame, annotations: DataFrame | None = None, **options) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns unchanged. Each text is judged
    by itself, also among rows that share an id or have none."""
    return without_rows(docs, stored(_judged(docs, annotations, **options).where(~F.col("kept")), "rejected"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    labels = read_table(spark, base_dir, "labels")
    return score_quality(read_table(spark, base_dir, "documents"), known_faults(labels))
