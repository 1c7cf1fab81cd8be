"""Line-first cleaning: drop bad lines, then documents that lost too much.

Every rule is a built-in column expression, and a document's row holds all that its
rules need, so cleaning is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
#: Percent of a document's words that may stand in repeated three-word windows.
MOST_REPEATED = 50
#: Percent of a document's characters that its good lines must keep.
LEAST_KEPT = 60

#: One word five times in a row.
FILLER = r"(?:^|\s)(\S++)(?:\s++\1(?!\S)){4}"
BOILERPLATE = (
    r"(?i)\b(?:licensed under|under the \w+ license|all rights reserved|accept (?:all )?cookies|"
    r"privacy policy|terms of (?:use|service)|subscribe to our newsletter)\b"
)


def bad_line(line: Column) -> Column:
    """Whether a line is symbols or shouting, a menu, or boilerplate. Blank lines are fine."""
    size = F.length(line)
    marks = (F.regexp_count(line, F.lit(r"[#*$%&<>]|!!")) * 20 > size)
    menu = F.regexp_count(line, F.lit(r"\s\|\s")) * 40 > size
    return marks | menu | (F.rlike(line, F.lit(FILLER)) | (F.rlike(line, F.lit(BOILERPLATE)) & (size < 200)))


def _measured(documents: DataFrame) -> tuple[DataFrame, str]:
    """Add a struct column of measures under a name that the table doesn't use."""
    p = "_m"
    while any(c.lower().startswith(p) for c in documents.columns):
        p += "_"
    text = F.coalesce("text", F.lit(""))
    df = documents.withColumn(f"{p}w", F.array_remove(F.split(text, SPACES), ""))
    df = df.withColumn(f"{p}n", F.size(f"{p}w").cast("bigint"))
    # Repeated windows: 33 bits of each window's hash and its position share one
    # number, so a plain sort brings candidates together; their words then decide.
    w = F.col(f"{p}w")
    windows = F.when(F.col(f"{p}n") > 2, F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))).otherwise(F.array().cast("array<string>"))
    low = (1 << 31) - 1
    df = df.withColumn(f"{p}k", F.array_sort(F.transform(windows, lambda x, i: F.shiftleft(
        F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), 31).bitwiseOR(i.cast("bigint")))))
    k = F.col(f"{p}k")

    def same(x: Column, j: Column) -> Column:
        other = F.get(k, j)
        return other.isNotNull() & (F.shiftright(x, 31) == F.shiftright(other, 31))

    near = F.filter(k, lambda x, i: F.coalesce(same(x, i + 1), F.lit(False)) | ((i > 0) & F.coalesce(same(x, F.greatest(i - 1, F.lit(0))), F.lit(False))))
    df = df.withColumn(f"{p}c", F.array_sort(F.transform(near, lambda x: F.struct(
        F.slice(w, x.bitwiseAND(F.lit(low)).cast("int") + 1, F.lit(3)).alias("w"), x.bitwiseAND(F.lit(low)).cast("int").alias("i")))))
    c = F.col(f"{p}c")
    twice = F.filter(c, lambda x, i: (x["w"] == F.get(c, i + 1)["w"]) | ((i > 0) & (x["w"] == F.get(c, F.greatest(i - 1, F.lit(0)))["w"])))
    df = df.withColumn(f"{p}r", F.array_sort(F.transform(twice, lambda x: x["i"])))
    r = F.col(f"{p}r")
    repeated = F.aggregate(F.transform(r, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(r, i + 1) - x, F.lit(3)))), F.lit(0).cast("bigint"), lambda a, x: a + x)
    df = df.withColumn(f"{p}l", F.split(text, "\n"))
    lines = F.filter(F.col(f"{p}l"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    df = df.withColumn(f"{p}f", lines)
    df = df.withColumn(f"{p}g", F.filter(F.col(f"{p}l"), lambda x: ~bad_line(x)))
    measures = F.struct(
        F.col(f"{p}n").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        (F.size(f"{p}f") - F.size(F.array_distinct(f"{p}f"))).cast("bigint").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        (F.size(f"{p}l") - F.size(f"{p}g")).cast("bigint").alias("n_bad_lines"),
        F.array_join(f"{p}g", "\n").alias("clean_text"),
        F.length(text).alias("n_chars"),
        # Not deterministic, so that no filter on a measure is pushed below the steps
        # above: it would repeat each step's expressions inside the next one's.
        F.spark_partition_id().alias("computed_in"),
    )
    return df.select(*(F.col(f"`{x.replace('`', '``')}`") for x in documents.columns), measures.alias(p)), p


def _verdicts(m: Column) -> tuple[Column, Column]:
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED * m["n_words"])
    return failed, ~failed & (100 * F.length(m["clean_text"]) >= LEAST_KEPT * m["n_chars"])


def line_report(documents: DataFrame) -> DataFrame:
    """Measure every document and say whether cleaning keeps it.

    One row per row of ``documents``. Null text counts as empty, has no words and
    fails. Columns other than doc_id and text are ignored.
    """
    df, p = _measured(documents.select("doc_id", "text"))
    m = F.col(p)
    failed, kept = _verdicts(m)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bad_lines")
    return df.select("doc_id", *(m[c].alias(c) for c in names), failed.alias("base_failed"), kept.alias("kept"))


def clean_documents(documents: DataFrame) -> DataFrame:
    """Return the documents worth keeping, without their bad lines.

    All columns stay; ``text`` loses the bad lines and ``n_chars``, where there is
    one, follows it.
    """
    df, p = _measured(documents)
    m = F.col(p)
    new = {"text": m["clean_text"]} | ({"n_chars": F.length(m["clean_text"]).cast("bigint")} if "n_chars" in documents.columns else {})
    return df.filter(_verdicts(m)[1]).withColumns(new).drop(p)
