"""Jobs over the corpus tables, ``(spark, data_dir) -> DataFrame``.

Each applies one operator of this package to its whole table and returns its
result with short digests in place of long texts and token lists.
"""

from __future__ import annotations

import posixpath
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import spans
from cinemetrics.llm.alignment import align_tokenizers, piece_model
from cinemetrics.llm.decontamination import benchmark_matches
from cinemetrics.llm.divergence import source_divergence
from cinemetrics.llm.license_scan import find_licenses
from cinemetrics.llm.line_repeats import drop_repeats
from cinemetrics.llm.near_duplicates import near_duplicates
from cinemetrics.llm.packing import pack_documents
from cinemetrics.llm.personal_data import KINDS, find_personal_data
from cinemetrics.llm.quality_rules import judge, learn_rules
from cinemetrics.llm.rows import new_folder
from cinemetrics.llm.secrets_scan import find_secrets
from cinemetrics.llm.tokens import read_token_table, tokenizer_json, with_checksums, write_token_table

from cinemetrics.llm.warc import page_records, read_archives, write_archives


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{table}.parquet"))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, written as a token table and read back."""
    path = new_folder(spark, "tokens")
    docs = read(spark, data_dir, "documents")
    write_token_table(docs, path, tokenizer_json(), end_id=1, metadata=("lang", "source"))
    stored = read_token_table(spark, path).select("doc_id", "start", "tokens")
    return with_checksums(stored).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(read(spark, data_dir, "documents"), percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents after deleting passages that stand in an earlier one."""
    return drop_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_rules(docs, read(spark, data_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(docs, rules).select("doc_id", *(f"stats.{c}" for c in counts), "base_failed", "kept", "rule")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, and where."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    return find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(spans.count_kind(k).alias(f"n_{k}") for k in KINDS),
        spans.base_digest().alias("base_sha256"),
        spans.as_text(F.col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens."""
    packed = pack_documents(read(spark, data_dir, "documents"), tokenizer_json(), end_id=0, size=2048)
    return with_checksums(packed).select(
        "doc_id", "piece", "start", F.col("n_tokens").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and places."""
    return find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(spans.count_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        spans.base_digest().alias("base_sha256"),
        spans.as_text(F.col("spans")).alias("spans"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: labels, places and confidence."""
    found = find_licenses(read(spark, data_dir, "documents"))
    phrase_score = F.when(F.size("places") > 0, 0.4).otherwise(0.0)
    labels = F.array_union("base_labels", "labels")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base_labels")), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(phrase_score, F.coalesce(F.array_max("scores"), F.lit(0.0))).alias("score"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cover every document."""
    return align_tokenizers(read(spark, data_dir, "documents"), tokenizer_json(name="byte_bpe_50k.json"), piece_model())


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return source_divergence(read(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as read back from WARC archives written for it."""
    path = new_folder(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return page_records(read_archives(spark, path))
