"""From raw documents to packed training sequences.

Every stage reads what the one before has written and keeps the columns of the
documents table; the last returns packed pieces.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm.decontamination import benchmark_matches
from cinemetrics.llm.line_repeats import drop_repeats
from cinemetrics.llm.near_duplicates import near_duplicates
from cinemetrics.llm.packing import pack_documents
from cinemetrics.llm.quality_rules import judge, learn_rules
from cinemetrics.llm.rows import stored
from cinemetrics.llm.tokens import tokenizer_json


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base check or a learned rule rejects."""
    labels = spark.read.parquet(posixpath.join(sf_dir, "labels.parquet"))
    return judge(docs, learn_rules(docs, labels)).where("kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that stand earlier, and documents of which nothing is left."""
    left = drop_repeats(docs).where("lines_removed = 0 or length(trim(text)) > 0")
    length = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    dropped = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(posixpath.join(sf_dir, "benchmark.parquet"))
    leaks = benchmark_matches(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_json(), end_id=0, size=2048)


STAGES = [
    ("quality rules", keep_good),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the last."""
    docs = spark.read.parquet(posixpath.join(sf_dir, "documents.parquet"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
