"""Token-id tables: whole texts as token ids in Parquet list columns.

The table is a folder of Parquet files in ascending document order.  The ids
of a document are one list value, stored apart from its metadata columns, so
a reader of metadata never touches ids, and a reader of a few documents skips
row groups and pages by the id column's statistics and page index.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetrics.llm.words import Lists, WordNumbers, distinct_words, marks_apart, sums

TOKENIZER_FILE = "word_bpe_49k.json"
MAX_KNOWN_WORDS = 800_000
TOKEN_COLUMNS = ("doc_id", "part", "before", "n_tokens", "tokens")


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The definition of a tokenizer, read on the driver and sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.  Executors
    need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Encodes texts word by word and remembers the words it has seen.

    For tokenizers that drop white space and case no token spans two words, so
    the ids of a text are the ids of its lower-cased words in order.  Words
    repeat far more often than texts do, and each is encoded once while it is
    remembered.  A word of Latin letters goes straight to the merge rules; any other
    goes through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write a byte that has no visible character
        # as the next free character from 256 on.
        hidden = [*range(33), *range(127, 161), 173]
        self.visible = {byte: 256 + i for i, byte in enumerate(hidden)}
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = WordNumbers(), Lists()

    def encode_plain(self, word: str) -> list[int] | None:
        """Ids of a word of Latin letters; None for any other."""
        if not word.isalpha():
            return None
        if not word.isascii():
            if max(word) > "\xff":
                return None
            word = word.lower().encode().decode("latin-1").translate(self.visible)
        return [token.id for token in self.model.tokenize(word)]

    def learn(self, words: list[str]) -> None:
        found = [self.encode_plain(word) for word in words]
        others = [i for i, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch([words[i] for i in others], add_special_tokens=False)
        for i, one in zip(others, encoded):
            found[i] = one.ids
        self.ids.add(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        if len(self.known) > MAX_KNOWN_WORDS:
            self.forget()
        words, index, counts = distinct_words(marks_apart(pc.ascii_lower(texts)))
        numbers = self.known.of(words)
        if self.known.new:
            self.learn(self.known.new)
            self.known.new = []
        ids, lengths = self.ids.take(numbers[index])
        return ids, sums(lengths, counts)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this process, which keeps its words from task to task."""
    return WordTokenizer(definition)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same documents, each followed by ``end_id``."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.int32), counts + 1


def list_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))


def small_batches(batch: pa.RecordBatch, text_col: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that a piece holds about ``limit`` bytes of text, or one row."""
    sizes = np.diff(np.frombuffer(batch.column(text_col).cast(pa.large_string()).buffers()[1], np.int64)[
        : len(batch) + 1
    ]) if len(batch) else np.zeros(0)
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(batch):
        yield batch.slice(start)


def write_token_table(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata: tuple[str, ...] = (),
    encoding: str = "dictionary",
    row_group_bytes: int = 32 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode whole texts and write them as a token table at ``path``.

    Documents are range-partitioned and sorted by ``id_col``; ties are ordered
    by text, null ids come first, a null text is an empty one and holds only
    the end id.  ``metadata`` names further columns to keep; one that bears
    the name of a column written here is left out.  ``encoding`` is
    "dictionary" or "delta" and holds for the token ids.  An empty table gives
    a folder without rows.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")
    kept = [c for c in metadata if c not in TOKEN_COLUMNS]
    ordered = (
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"),
            *kept,
        )
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "__text")
        .withColumn("part", F.spark_partition_id())
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, before = word_tokenizer(tokenizer), 0
        for whole in batches:
            for batch in small_batches(whole, "__text"):
                ids, counts = with_end(*coder.encode(batch.column("__text")), end_id)
                ends = before + np.cumsum(counts)
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "part": batch.column("part"),
                    "before": pa.array(ends - counts, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "tokens": list_array(ids, counts),
                }
                before = int(ends[-1])
                yield pa.RecordBatch.from_pydict(columns | {c: batch.column(c) for c in kept})

    types = dict(docs.dtypes)
    schema = "doc_id long, part int, before long, n_tokens long, tokens array<int>" + "".join(
        f", `{c}` {types[c]}" for c in kept
    )
    (
        ordered.mapInArrow(encode, schema)
        .write.option("compression", "zstd")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary#tokens.list.element", str(encoding == "dictionary").lower())
        .parquet(path)
    )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table with ``start``, the number of ids before each."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    rest = [c for c in table.columns if c not in TOKEN_COLUMNS]
    # One row per file, so this side is always small.
    return table.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "tokens", *rest
    )


def with_checksums(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Replace a column of token ids by ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    kept = [c for c in df.columns if c != tokens_col]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(tokens_col)
            data = memoryview(np.asarray(lists.flatten()).astype("<u4")).cast("B")
            ends = 4 * np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(False))]).astype(int)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in kept}
                | {"n_tokens": pa.array(np.diff(ends) // 4, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
            )

    types = dict(df.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in kept), "n_tokens long", "ids_crc32 long"])
    return df.mapInArrow(digest, schema)
