"""Near-duplicate documents by MinHash signatures and a Hamming join.

A document is the set of its distinct word shingles.  Its signature holds a
few bits of many minimum hashes and is cut into chunks.  Two signatures that
differ in few places must, by the pigeonhole principle, have a chunk with at
most one difference; so each chunk is looked up once for every place that may
differ, with that place left out.  All pairs within the signature distance meet
in a lookup group.  No group lists its pairs: its members are tied to one of
them, which yields clusters of candidates, and only inside a cluster are full
sets compared, block against block, until the members are known to be linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.components import components
from cinemetrics.llm.rows import id_and_text, stored
from cinemetrics.llm.shingles import Shingler, mixed
from cinemetrics.llm.tokens import small_batches

CHUNK = 6
MISS = 1e-5
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCS = 1_000


def chunk_count(percent: int) -> int:
    """Chunks needed so that a pair at the threshold is missed with chance MISS."""
    s = percent / 100
    meet = s**CHUNK + CHUNK * s ** (CHUNK - 1) * (1 - s)
    return max(1, math.ceil(math.log(MISS) / math.log(1 - meet))) if s < 1 else 1


class Signer:
    """Signatures and lookup keys of shingle sets."""

    def __init__(self, chunks: int):
        rng = np.random.default_rng(7)
        self.chunks = chunks
        self.factors = rng.integers(1, 1 << 63, chunks * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.weights = rng.integers(1, 1 << 63, CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """16 bits of the minimum hash for each hash function; one row per set."""
        flat = np.concatenate(sets)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        least = [np.minimum.reduceat(mixed_low(flat * f), starts) for f in self.factors]
        return (mixed(np.stack(least, 1)) & np.uint64(0xFFFF)).astype(np.uint16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """For each chunk and each place left out, a hash of the other places."""
        parts = mixed(signatures.astype(np.uint64).reshape(len(signatures), self.chunks, CHUNK) + np.uint64(1))
        parts = parts * self.weights
        whole = parts.sum(2, dtype=np.uint64, keepdims=True)
        tags = np.arange(self.chunks * CHUNK, dtype=np.uint64).reshape(1, self.chunks, CHUNK)
        return mixed((whole - parts) ^ mixed(tags + np.uint64(99))).reshape(len(signatures), -1)


def mixed_low(x: np.ndarray) -> np.ndarray:
    """Let high bits reach the low ones after a multiplication."""
    return x ^ (x >> np.uint64(32))


def sketches(docs: DataFrame, percent: int, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_hash, signature, keys) of every (doc_id, text)."""
    chunks = chunk_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, signer = Shingler(words), Signer(chunks)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                sets = shingler.sets(batch.column("text"))
                sizes = np.array([len(s) for s in sets], np.int64)
                some = np.flatnonzero(sizes)
                sums = [int(mixed(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
                signature: list = [None] * len(sets)
                keys: list = [None] * len(sets)
                if len(some):
                    signed = signer.signatures([sets[i] for i in some])
                    for i, s, k in zip(some, signed, signer.keys(signed).view(np.int64)):
                        signature[i], keys[i] = s.tobytes(), k
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"), pa.array(sizes), pa.array(sums, pa.int64()),
                        pa.array(signature, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_hash", "signature", "keys"],
                )

    return docs.mapInArrow(
        run, "doc_id long, n_shingles long, set_hash long, signature binary, keys array<long>"
    )


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """``docs`` with the text replaced by its shingle set, as bytes."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                sets = pa.array([s.tobytes() for s in shingler.sets(batch.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sets], [*kept, "shingles"])

    types = dict(docs.dtypes)
    return docs.mapInArrow(run, ", ".join([*(f"{c} {types[c]}" for c in kept), "shingles binary"]))


def linked_pairs(group: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that join all near duplicates of a group of documents.

    Compares full sets of documents whose signatures are close and which no
    earlier link joins already, so a large group of copies takes one comparison
    for nearly every member.  When the group holds two blocks, only pairs of
    documents from different blocks count.
    """
    ids = group["doc_id"].tolist()
    sides = (group["block"] == group["low"]).to_numpy()
    crossing = not sides.all()
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    signed = np.stack([np.frombuffer(s, np.uint16) for s in group["signature"]])
    places, share = signed.shape[1], percent / 100
    # Five standard deviations under what a pair at the threshold agrees in.
    least = places * share - 5 * math.sqrt(places * share * (1 - share))
    parents = np.arange(len(ids))
    links = []
    for i in range(1, len(ids)):
        near = (signed[:i] == signed[i]).sum(1) >= least
        near &= 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        if crossing:
            near &= sides[:i] != sides[i]
        for j in np.flatnonzero(near):
            if parents[i] == parents[j]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((ids[i], ids[j]))
                parents[parents == parents[j]] = parents[i]
    return links


def near_duplicates(
    docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    Two documents are linked when 100 times the size of the intersection is at
    least ``percent`` times that of the union; groups are what links connect.
    Returns (doc_id, n_shingles, component_id, kept) for every row:
    ``component_id`` is the smallest id of the group and its document is kept.

    Texts are lower-cased in A to Z.  One with fewer words than a shingle is a
    single shingle; one without words, or null, is linked with nothing.  Rows
    that repeat an id count as one document with all their links.  A row with a
    null id is linked with nothing and kept.  No rows give no rows.
    """
    texts = id_and_text(docs, id_col, text_col)
    sketch = stored(sketches(texts, percent, words), "sketches")
    filled = sketch.where("n_shingles > 0 and doc_id is not null")
    firsts = filled.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    distinct = filled.join(
        firsts.select("set_hash", "n_shingles", F.col("first").alias("doc_id")),
        ["set_hash", "n_shingles", "doc_id"],
        "left_semi",
    )
    lookups = distinct.select("doc_id", F.explode("keys").alias("key"))
    groups = lookups.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    # Each document is tied to its smallest centre, and its other centres to that one.
    centres = (
        lookups.join(groups, "key").where("doc_id != b")
        .groupBy("doc_id").agg(F.sort_array(F.collect_set("b")).alias("centres"))
        .withColumn("b", F.get("centres", F.lit(0)))
    )
    ties = centres.select("b", F.explode(F.array_append(F.slice("centres", 2, 1 << 30), F.col("doc_id"))).alias("a")).distinct()
    links = confirmed_links(texts, distinct, components(ties), percent, words)
    # Copies that carry one id twice tie their sets together as well.
    again = filled.join(firsts, ["set_hash", "n_shingles"]).where("doc_id != first")
    labels = components(links.union(again.select("doc_id", "first")))
    return sketch.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def confirmed_links(texts: DataFrame, distinct: DataFrame, clusters: DataFrame, percent: int, words: int) -> DataFrame:
    """Links (a, b) inside clusters of candidates, confirmed on full sets.

    A cluster is dealt into blocks of bounded size and every pair of blocks is
    a task of its own.
    """
    members = stored(
        clusters.withColumnRenamed("node", "doc_id").join(distinct.select("doc_id", "n_shingles", "signature"), "doc_id"),
        "members",
    )
    sizes = members.groupBy("component").agg(
        F.greatest(
            F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)
        ).cast("int").alias("blocks")
    )
    placed = members.join(sizes, "component").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    sets = shingle_sets(texts.join(placed.drop("n_shingles"), "doc_id"), words)
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", "doc_id", "block", "signature", "shingles",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linked_pairs(group, percent), columns=["a", "b"], dtype="int64")

    return dealt.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
