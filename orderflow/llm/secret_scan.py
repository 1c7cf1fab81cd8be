"""Secrets in text: known notations, and strings that look random.

Known notations are found by pattern. Any other long string of encoded characters goes
through three tests of randomness, within the alphabet it seems to be encoded in. How well
a string must do depends on its length: the limit rises where strings of that length
that are no secrets would otherwise pass too. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import stored

# Notations of secrets, in the order in which spans at one place are listed.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SHORTEST_VALUE = 6  # characters that an assignment must give
ENCODED = r"[A-Za-z0-9+/_-]{20,}"

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = {"hex": DIGITS + "abcdef", "base32": UPPER + "234567", "base64": UPPER + LOWER + DIGITS + "+/"}

FALSE_SHARE = 0.05  # of the strings reported as random, how many may be ordinary ones
STEPS = 100  # p-values are compared in steps of one hundredth


def secret_spans(documents: DataFrame) -> DataFrame:
    """Find secrets in each text of ``documents`` (doc_id, text).

    Returns doc_id and ``spans``, an array of (start, rank, kind, end) by start: characters
    from 0, the end exclusive. ``kind`` is one of :data:`PATTERNS`, or ``random`` for a string
    that passes the tests; such a string may also be part of a known notation.

    A null text counts as empty and has no spans. Repeated rows each get their row, and an
    empty table gives none. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.filter(_places("text", PATTERNS["assign"]), _gives_value).alias("assign"),
        *[_places("text", PATTERNS[kind]).alias(kind) for kind in ("access", "hex")],
        F.filter(_places("text", ENCODED), lambda m: m["found"].rlike("[A-Za-z]")).alias("encoded"),
    )
    tested = stored(found.select(
        "doc_id",
        *[F.transform(kind, lambda m: F.struct(m["start"], m["end"])).alias(kind) for kind in PATTERNS],
        _randomness(F.col("encoded")).alias("encoded"),
    ), "secrets")
    limits = {row["group"]: row["limit"] for row in _limits(tested).collect()}  # one per length class
    known = F.create_map(*[F.lit(part) for pair in limits.items() for part in pair]) if limits else F.lit(None).cast("map<string,int>")
    random = F.filter("encoded", lambda m: m["step"] >= known[m["group"]])
    kinds = [(kind, F.col(kind)) for kind in PATTERNS] + [("random", random)]
    spans = [_labelled(places, rank, kind) for rank, (kind, places) in enumerate(kinds)]
    return tested.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def _labelled(places: Column, rank: int, kind: str) -> Column:
    return F.transform(places, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"),
    ))


def _places(text: str, pattern: str) -> Column:
    """Every match of ``pattern`` from left to right, as (start, end, found).

    The text between the matches says where each begins.
    """
    steps = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
    )
    nothing = F.from_json(F.lit('{"at":0,"out":[]}'), "at int, out array<struct<start:int,end:int,found:string>>")
    return F.when(F.col(text).rlike(pattern), F.aggregate(
        F.filter(steps, lambda s: s["found"].isNotNull()), nothing,
        lambda seen, s: F.struct(
            (seen["at"] + s["gap"] + F.length(s["found"])).alias("at"),
            F.array_append(seen["out"], F.struct(
                (seen["at"] + s["gap"]).alias("start"), (seen["at"] + s["gap"] + F.length(s["found"])).alias("end"), s["found"].alias("found"),
            )).alias("out"),
        ),
        lambda seen: seen["out"],
    )).otherwise(F.from_json(F.lit("[]"), "array<struct<start:int,end:int,found:string>>"))


def _gives_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match["found"], PATTERNS["assign"], 2)) >= SHORTEST_VALUE


def _randomness(strings: Column) -> Column:
    """Test each of ``strings`` (start, end, found); returns (start, end, group, step).

    Strings of one encoding and about one length form a group. ``step`` is the probability, in
    hundredths, that a random string looks less random than this one: Fisher's combination of
    the tests below.
    """
    encoding = F.transform(strings, lambda m: F.struct(
        m["start"], m["end"], m["found"],
        F.when(m["found"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(m["found"].rlike("^[A-Z2-7]+$"), "base32").otherwise("base64").alias("encoding"),
    ))
    plain = F.transform(encoding, lambda m: F.struct(
        m["start"], m["end"],
        F.concat_ws(":", m["encoding"], F.floor(2 * F.log2(F.length(m["found"]))).cast("string")).alias("group"),
        F.when(m["encoding"] == "hex", F.lower(m["found"])).otherwise(F.translate(m["found"], "-_", "+/")).alias("text"),
        F.create_map(*[F.lit(part) for pair in ALPHABETS.items() for part in pair])[m["encoding"]].alias("alphabet"),
    ))
    measured = F.transform(plain, lambda m: F.struct(
        m["start"], m["end"], m["group"],
        F.length(m["text"]).cast("double").alias("n"), F.length(m["alphabet"]).cast("double").alias("k"),
        _sum(F.transform(F.array_distinct(F.split(m["text"], "")), lambda c: F.pow(F.length(m["text"]) - F.length(F.replace(m["text"], c, F.lit(""))), F.lit(2)))).alias("squares"),
        F.transform(F.split(m["text"], ""), lambda c: F.instr(m["alphabet"], c) - (F.length(m["alphabet"]) + 1) / 2).alias("places"),
    ))
    compared = F.transform(measured, lambda m: F.struct(
        m["start"], m["end"], m["group"], m["n"], m["k"], m["squares"],
        _sum(F.transform(m["places"], lambda place: F.when(place > 0, 1.0).otherwise(0.0))).alias("high"),
        F.zip_with(F.slice(m["places"], F.lit(1), F.size(m["places"]) - 1), F.slice(m["places"], F.lit(2), F.size(m["places"]) - 1), lambda a, b: a * b).alias("products"),
    ))
    tests = F.transform(compared, lambda m: F.struct(
        m["start"], m["end"], m["group"],
        _sum(F.transform(F.array(_unevenness(m), _clumping(m), _correlation(m)), lambda p: -F.log(F.greatest(p, F.lit(1e-30))))).alias("logs"),
    ))
    return F.transform(tests, lambda m: F.struct(
        m["start"], m["end"], m["group"],
        F.floor(STEPS * F.exp(-m["logs"]) * (1 + m["logs"] + m["logs"] * m["logs"] / 2)).cast("int").alias("step"),
    ))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _unevenness(m: Column) -> Column:
    """Chi-squared test: are all characters of the alphabet equally common?"""
    n, k = m["n"], m["k"]
    return _tail((m["squares"] * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))


def _clumping(m: Column) -> Column:
    """Runs test: do the upper and lower half of the alphabet alternate as often as by chance?"""
    n, high = m["n"], m["high"]
    runs = 1 + _sum(F.transform(m["products"], lambda product: F.when(product < 0, 1.0).otherwise(0.0)))
    both = 2 * high * (n - high)
    spread = F.sqrt(F.greatest(both * (both - n), F.lit(1.0)) / (n * n * (n - 1)))
    return F.when(both == 0, 0.0).otherwise(2 * _tail(F.abs(runs - both / n - 1) / spread))


def _correlation(m: Column) -> Column:
    """Serial correlation: does a character say anything about the next?"""
    return 2 * _tail(F.abs(_sum(m["products"])) / ((m["k"] * m["k"] - 1) / 12 * F.sqrt(m["n"] - 1)))


def _tail(z: Column) -> Column:
    """How often a normal variable exceeds ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(500.0))))


def _limits(tested: DataFrame) -> DataFrame:
    """The lowest step per group at which few enough ordinary strings pass.

    Random strings are spread evenly over all steps, and ordinary ones lie in the lower half.
    So twice the strings in the upper half (and one more, for groups with few) estimates the random
    ones. What passes beyond their share is ordinary.
    """
    counts = tested.select(F.explode("encoded").alias("m")).groupBy("m.group", "m.step").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("group").orderBy(F.desc("step"))
    passing = F.sum("n").over(above)
    random = 2 * F.sum(F.when(F.col("step") >= STEPS // 2, F.col("n")).otherwise(0)).over(Window.partitionBy("group")) + 1
    ordinary = passing - random * (1 - F.col("step") / STEPS)
    return (
        counts.select("group", "step", (ordinary <= FALSE_SHARE * passing).alias("fit"))
        .filter("fit and step > 0").groupBy("group").agg(F.min("step").alias("limit"))
    )
