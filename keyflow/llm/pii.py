"""Personal data in text: direct identifiers by pattern, telling terms by information.

Mail addresses, IP addresses, card and phone numbers are found by their form. But a word that
always stands near one of them gives its owner away as well. How much a term discloses is the
information it carries about an entity, estimated from how often the two occur together in
the whole corpus; terms above a threshold are treated as personal data wherever they stand.
Everything here runs on built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.columns import computed_once
from keyflow.llm.storage import stored
from keyflow.session import read_table

# Patterns of direct identifiers in the order in which they are reported. A match may only
# begin where a run of its first characters begins or the last match ended, and repetition
# never gives characters back: the matches stay the same and long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = r"[\p{L}\p{N}]{3,}"
_PIECE = 1024  # characters
_SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(match, F.lit(rf"^{_OCTET}(\.{_OCTET}){{3}}$"))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``add``. Each step reaches back twice as far as the one
    before, so an array of n values takes log n steps, and none grows an array value by value."""

    def widen(state: Column, reach: Column) -> Column:
        return F.transform(state, lambda value, at: F.when(at >= reach, add(value, F.get(state, at - reach))).otherwise(value))

    def total(known: Column) -> Column:
        steps = F.filter(F.array(*[F.lit(1 << step) for step in range(31)]), lambda reach: reach < F.size(known))
        return F.aggregate(steps, known, widen)

    return _named(values, total)


def find_spans(text: Column, pattern: Column, kind: str) -> Column:
    """Matches of ``pattern`` as an array of (kind, start, end, value), counted in characters.

    The stretches between matches and the matches themselves take turns, so their lengths
    add up to the positions."""
    gaps = F.transform(F.split(text, pattern), F.length)

    def placed(values: Column) -> Column:
        ends = running(F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, value: gap + F.length(value)), Column.__add__)
        return F.zip_with(
            ends,
            values,
            lambda end, value: F.struct(
                F.lit(kind).alias("kind"), (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
            ),
        )

    found = _named(F.regexp_extract_all(text, pattern, F.lit(0)), placed)
    return F.filter(found, lambda one: _valid(kind, one["value"])).cast(_SPANS)


def pattern_spans(text: Column) -> Column:
    """Spans of all ``PATTERNS``, by kind and then by start."""
    hints = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    none = F.array().cast(_SPANS)
    each = [
        F.when(text.contains(hints[kind]), find_spans(text, F.lit(pattern), kind)).otherwise(none)
        for kind, pattern in PATTERNS.items()
    ]
    return F.concat(*each)


def _pieces(text: Column) -> Column:
    """A text in pieces of equal length: finding a character means reading all before it, so long texts are cut from these."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))


def _cut(pieces: Column, start: Column, length: Column) -> Column:
    """The characters from ``start`` (counted from 0) of a text given in ``pieces``."""
    first = F.floor(start / _PIECE).cast("int")
    last = F.floor((start + length) / _PIECE).cast("int")
    return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start - first * _PIECE + 1, length)


def disclosing_terms(
    docs: DataFrame, min_bits: float = 6.0, min_share: float = 0.5, max_chance: float = 0.01, reach: int = 40
) -> DataFrame:
    """Terms that give an entity away, with the texts of ``docs`` they stand in.

    A term is a word within ``reach`` characters of a direct identifier. It discloses the
    identifier's entity if at least ``min_share`` of the term's different texts hold the
    entity, if seeing the term makes the entity ``2 ** min_bits`` times as likely, and if the
    two meet too often for chance: in two different surroundings at least, and in so many that
    among all pairs of term and entity the odds of even one such accident are at most
    ``max_chance``. So few meetings suffice where they are exclusive. Returns ``doc_id``, ``text_key``
    and ``terms`` for every text with such a term, whether or not it holds the entity.
    """
    found = docs.select("text", F.xxhash64("text").alias("text_key"), pattern_spans(F.col("text")).alias("base"))
    found = computed_once(found.where("text is not null"), ["base"]).where(F.size("base") > 0)
    found = computed_once(found.withColumn("pieces", _pieces(F.col("text"))), ["pieces"])

    def surroundings(one: Column) -> Column:
        before = _cut(F.col("pieces"), F.greatest(one["start"] - reach, F.lit(0)), F.least(one["start"], F.lit(reach)))
        after = _cut(F.col("pieces"), one["end"], F.lit(reach))
        return F.struct(F.lower(one["value"]).alias("entity"), before.alias("before"), after.alias("after"))

    near = found.select("text_key", F.inline(F.transform("base", surroundings)))
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws(" | ", "before", "after")), F.lit(_WORD), F.lit(0)))
    near = stored(near.select("text_key", "entity", F.xxhash64("before", "after").alias("context"), words.alias("words")), "contexts")
    beside = near.select("entity", "context", "text_key", F.explode("words").alias("term"))
    together = (
        beside.groupBy("entity", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("text_key").alias("both"))
        .where("contexts > 1")
    )
    every = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), F.lit(0)))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def mentioned(texts: DataFrame) -> DataFrame:
        return texts.select("doc_id", "text_key", F.explode(every).alias("term")).join(together.select("term").distinct(), "term")

    def may_tell(some: DataFrame) -> DataFrame:
        """Leave out terms that already stand in too many of ``some`` texts to reach ``min_share``."""
        counted = some.groupBy("term").agg(F.count_distinct("text_key").alias("least"))
        return together.join(counted, "term", "left").where(F.col("both") >= min_share * F.coalesce("least", F.lit(0))).drop("least")

    together = stored(may_tell(beside), "term-entities")
    together = stored(may_tell(mentioned(keyed.where(F.pmod("text_key", F.lit(16)) == 0))), "rare-term-entities")
    mentions = stored(mentioned(keyed), "term-mentions")
    texts = docs.select(F.xxhash64("text").alias("text_key")).agg(F.approx_count_distinct("text_key").alias("texts"))
    pairs = near.select("entity", F.explode("words").alias("term")).agg(
        F.approx_count_distinct(F.xxhash64("entity", "term")).alias("pairs")
    )
    known = near.groupBy("entity").agg(F.count_distinct("text_key").alias("with_entity"))
    share, usual = F.col("both") / F.col("with_term"), F.least(F.col("with_entity") / F.col("texts"), F.lit(1.0))
    # Chernoff's bound on the odds of a share this high among the term's surroundings, in bits.
    apart = F.when(share < 1, (1 - share) * (F.log2(1 - share) - F.log2(1 - usual))).otherwise(0.0)
    evidence = F.col("contexts") / share * (share * F.log2(share / usual) + apart)
    telling = (
        together.join(mentions.groupBy("term").agg(F.count_distinct("text_key").alias("with_term")), "term")
        .join(known, "entity")
        .join(F.broadcast(texts), F.lit(True))
        .join(F.broadcast(pairs), F.lit(True))
        .where((share >= min_share) & (F.log2(share / usual) >= min_bits))
        .where(evidence >= F.log2(F.col("pairs") / max_chance))
        .select("term")
        .distinct()
    )
    found = mentions.join(telling, "term").groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    return stored(found, "telling-terms")


def find_personal_data(docs: DataFrame, **options) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``docs`` with ``base``, the spans of the patterns by kind and start, and
    ``spans``, the same with those of disclosing terms behind them (see
    ``disclosing_terms`` for the thresholds). A term inside a base span is not listed again.
    Columns of ``docs`` with these two names give way; any others stay as they are.
    Null and empty texts have no spans; repeated rows get equal results. The time for a text
    grows with its length and its matches, however many there are.
    """
    found = _found(docs, **options)
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name not in ("base", "spans")]
    return found.select(*kept, "base", "spans")


def _found(docs: DataFrame, **options) -> DataFrame:
    """``row`` (all columns of ``docs`` as they are), ``text``, ``base`` and ``spans``."""
    terms = disclosing_terms(docs.select("doc_id", "text"), **options).select(
        F.col("doc_id").alias("term_id"), F.col("text_key").alias("term_key"), "terms"
    )
    slim = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("key"))
    same = F.col("key").eqNullSafe(F.col("term_key")) & F.col("doc_id").eqNullSafe(F.col("term_id"))
    return _with_spans(slim.join(terms, same, "left").select("row", "text", "terms"))


def _apart(terms: Column, base: Column) -> Column:
    """The spans of ``terms`` that overlap none of ``base``. In one order of base starts and term
    ends, a term is apart if no base span before its end reaches beyond its start."""

    def entry(at: str, is_base: bool) -> Callable[[Column], Column]:
        return lambda one: F.struct(one[at].alias("at"), F.lit(is_base).alias("is_base"), one.alias("span"))

    def unhidden(both: Column) -> Column:
        reached = running(F.transform(both, lambda one: F.when(one["is_base"], one["span"]["end"]).otherwise(0)), F.greatest)
        seen = F.zip_with(both, reached, lambda one, end: F.struct(one.alias("one"), end.alias("reached")))
        free = F.filter(seen, lambda pair: ~pair["one"]["is_base"] & (pair["reached"] <= pair["one"]["span"]["start"]))
        return F.transform(free, lambda pair: pair["one"]["span"])

    return _named(F.array_sort(F.concat(F.transform(terms, entry("end", False)), F.transform(base, entry("start", True)))), unhidden)


def _with_spans(marked: DataFrame) -> DataFrame:
    text, none = F.coalesce("text", F.lit("")), F.array().cast(_SPANS)
    found = computed_once(marked.withColumn("base", pattern_spans(text)), ["base"])
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))

    terms = F.when(F.col("terms").isNotNull(), _apart(find_spans(text, pattern, "term"), F.col("base"))).otherwise(none)
    return computed_once(found.withColumn("spans", F.concat("base", terms)), ["spans"]).drop("terms")


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``[email]``.

    Where spans overlap, the one that begins first stands for all. Columns other than
    ``text`` (and ``n_chars``, the length of the text, if there is one) are unchanged."""
    found = _found(docs, **options)
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def replaced(spans: Column) -> Column:
        """What stands before each span, then its kind; the rest of the text comes last."""

        def parts(ends: Column) -> Column:
            def part(one: Column, at: Column) -> Column:
                done = F.when(at > 0, F.get(ends, at - 1)).otherwise(0)
                between = _cut(F.col("pieces"), done, one["start"] - done)
                return F.when(one["start"] < done, "").otherwise(F.concat(between, F.lit("["), one["kind"], F.lit("]")))

            rest = F.substring(F.col("text"), F.element_at(ends, -1) + 1, F.length("text"))
            return F.concat(F.array_join(F.transform(spans, part), ""), rest)

        return _named(running(F.transform(spans, lambda one: one["end"]), F.greatest), parts)

    found = computed_once(found.withColumn("pieces", F.when(F.size("spans") > 0, _pieces(F.col("text")))), ["pieces"])
    text = F.when(F.size("spans") > 0, _named(ordered, replaced)).otherwise(F.col("text"))
    clean = computed_once(found.withColumn("text", text), ["text"])
    fresh = {"text": F.col("text"), "n_chars": F.length("text")}
    return clean.select(
        *[fresh[name].cast(docs.schema[name].dataType).alias(name) if name in fresh else F.col(f"row.`{name}`") for name in docs.columns]
    )


def span_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the base spans and the list of all spans, per row."""

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("base", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return span_report(find_personal_data(docs))
