"""The training corpus pipeline: clean, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` applies them
to the ``documents`` table in turn and stores each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import decontamination, jaccard, line_cleaning, mixing, token_files
from orderflow.llm.jobs import tokenizer_file
from orderflow.session import scratch_path, stored


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop bad lines, and documents with too little good text."""
    return line_cleaning.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest doc_id of each group of similar ones."""
    groups = jaccard.similar_documents(docs)
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep clean text whole, less of low quality, and nothing toxic."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return mixing.mixed_documents(docs, mixing.labelled_domains(labels), mixing.TARGETS)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files; returns each document's place in them."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, tokenizer_file(), path)
    return token_files.read_token_digests(spark, path)


STAGES = [
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus")
    return docs
