"""Corpus jobs over a folder of Parquet tables (``documents``, ``labels``, ``benchmark``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    decontamination,
    jaccard,
    language_id,
    license_scan,
    line_cleaning,
    mixing,
    quality_rules,
    repeated_text,
    secret_scan,
    token_counts,
    token_files,
    whitening,
)
from orderflow.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document should be seen for its domains' tokens to meet their targets."""
    labelled = mixing.labelled_domains(_table(spark, data_dir, "labels"))
    return mixing.document_rates(_table(spark, data_dir, "documents"), labelled, mixing.TARGETS)


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts before and after private data is taken out of each document."""
    return token_counts.counts_after_redaction(_table(spark, data_dir, "documents"), tokenizer_file())


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices that each document contains."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document gives away."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language."""
    return language_id.identify_languages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score."""
    return quality_rules.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages that each document repeats from earlier ones."""
    return repeated_text.removal_report(_table(spark, data_dir, "documents"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line and repetition measures of each document, and whether cleaning keeps it."""
    return line_cleaning.line_report(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the group of similar documents it belongs to."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), tokenizer_file(), path)
    return token_files.read_token_digests(spark, path)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's four leading whitened components, one per row.

    ``deviation`` is null where it is too large for a long.
    """
    rows = whitening.whitened_vectors(_table(spark, data_dir, "embeddings"), components=4)
    return rows.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error",
    )


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, as kind:start:end, with a digest of those in known notations."""
    found = secret_scan.secret_spans(_table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda span: span["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    return found.select(
        "doc_id", *[count(kind) for kind in secret_scan.PATTERNS],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
