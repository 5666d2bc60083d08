"""Which tokens of two tokenizers cover the same text, over a whole corpus.

The ends of both token sequences, in bytes, meet again and again; between two
meeting places lies a group of tokens that cover the same bytes.  Most groups
are one token against one.  So the two lists of ends are compared at the
current index shift: the stretch compared doubles while it is equal and is
halved after that, which jumps the one-to-one stretch at once.  The irregular
group behind it is resolved token by token and gives the next shift.

No token of either tokenizer spans the space between two words, so no group
does.  Words new to a task are aligned in one run and remembered; a document
is the sequence of its words' groups.  Documents are read in blocks of a few
megabytes.  A block is one row that lists its distinct token pairs, so
corpus-wide counts are asked for once for each block and pair.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.rows import id_and_text, stored
from cinemetrics.llm.tokens import small_batches
from cinemetrics.llm.words import Lists, WordNumbers, distinct_words, ranges, sums

# What a task remembers: words, and pairs listed for them.
MAX_KNOWN_WORDS, MAX_KNOWN_PAIRS = 250_000, 4_000_000
# Words that are encoded at a time.
LEARNED_WORDS = 20_000
# Words that A encodes as one text, which costs half as much as one by one.
JOINED_WORDS = 200
# Texts of one block, in bytes.
BLOCK_BYTES = 4_000_000
# The pairs of a group with more than this many are counted by distinct ids.
LARGE_GROUP = 4_096
TIMES_BITS = 20


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A sentencepiece model, read on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class PairedTokenizers:
    """Aligned tokens of texts under a byte-level BPE (A) and a sentencepiece model (B).

    Both see a text after a space, which B adds by itself.  Words between single
    spaces are aligned once and remembered; a text with other blanks around its
    spaces counts as one word.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=pieces)
        # A byte without a visible character is written as the next free one from 256 on.
        hidden = [*range(33), *range(127, 161), 173]
        byte_of = {chr(b): b for b in range(256) if b not in hidden} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.a_tokens, self.b_tokens = Lists(), Lists()  # the bytes of every token
        by_number = sorted(self.a.get_vocab().items(), key=lambda item: item[1])
        self.a_tokens.add([byte_of.get(c, 0) for c in token] for token, _ in by_number)
        self.b_tokens.add(
            [int(piece[3:5], 16)] if self.b.is_byte(i) else list(piece.replace("▁", " ").encode())
            for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        )
        self.forget()

    def forget(self) -> None:
        self.known, self.pair_codes = WordNumbers(), WordNumbers()
        self.pairs = np.zeros(0, np.int64)  # a << 32 | b of each pair code
        self.sizes = np.zeros((3, 0), np.int64)  # tokens of A, of B, and groups of each word
        self.shown = np.zeros(0, object)  # groups of each word, as ids
        self.apart = np.zeros(0, bool)  # words that must not be cut out of their text
        self.codes, self.times = Lists(), Lists()

    def encode(self, texts: list[str]) -> tuple[Lists, Lists]:
        """Ids of each text by A and B; none where the tokens do not give back its bytes."""
        spaced = [" " + t for t in texts]
        column = pa.array(spaced, pa.large_string())
        data = np.frombuffer(column.buffers()[2], np.uint8)
        lengths = np.diff(np.frombuffer(column.buffers()[1], np.int64)[: len(texts) + 1])
        right, out = lengths > 1, (self.encode_joined(spaced, lengths), Lists())
        out[1].add(self.b.encode(texts, num_threads=1))
        for lists, tokens in zip(out, (self.a_tokens, self.b_tokens)):
            right &= sums(tokens.lengths[lists.values], lists.lengths) == lengths
        for lists, tokens in zip(out, (self.a_tokens, self.b_tokens)):
            kept = np.repeat(right, lists.lengths)
            given, _ = tokens.take(lists.values[kept])
            wrong = given != data[np.repeat(right, lengths)]
            right[np.flatnonzero(right)[sums(wrong.astype(np.int64), lengths[right]) > 0]] = False
        for lists in out:
            lists.values = lists.values[np.repeat(right, lists.lengths)]
            lists.lengths = np.where(right, lists.lengths, 0)
        return out

    def encode_joined(self, spaced: list[str], lengths: np.ndarray) -> Lists:
        """Ids by A of texts that begin with a space; ``lengths`` counts their bytes.

        No token spans such a space, so texts are encoded many in a row and their ids
        told apart by the bytes they stand for.  Texts with further blanks at an end
        are encoded by themselves, as are all if an id does not end with its text.
        """
        alone = np.array([len(text) == 1 or text[1].isspace() or text[-1].isspace() for text in spaced], bool)
        joined = np.flatnonzero(~alone)
        words = [spaced[i] for i in joined.tolist()]
        runs = ["".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)]
        ids = [np.array(self.a.encode(run, add_special_tokens=False).ids, np.int32) for run in runs]
        ids = np.concatenate([np.zeros(0, np.int32), *ids])
        ends, wanted = np.cumsum(self.a_tokens.lengths[ids]), np.cumsum(lengths[joined])
        last = np.flatnonzero(np.isin(ends, wanted, assume_unique=True))
        out = Lists()
        if len(last) == len(wanted) and ends[-1:].sum() == wanted[-1:].sum():
            out.append(ids, np.diff(last, prepend=-1))
        else:
            alone[:], joined = True, joined[:0]
        if alone.any():
            rest = np.flatnonzero(alone)
            out.add(one.ids for one in self.a.encode_batch([spaced[i] for i in rest.tolist()], add_special_tokens=False))
            values, sizes = out.take(np.argsort(np.concatenate([joined, rest])))
            out = Lists()
            out.append(values, sizes)
        return out

    def learn(self) -> None:
        """Align the words that were asked for and are not known yet."""
        words, self.known.new = self.known.new, []
        for start in range(0, len(words), LEARNED_WORDS):
            self.add(words[start : start + LEARNED_WORDS])

    def add(self, words: list[str]) -> None:
        ids = self.encode(words)
        a, b = ids[0].values, ids[1].values
        # The words follow each other without a gap and end in both, so one run aligns them all.
        a_ends, b_ends = group_ends(np.cumsum(self.a_tokens.lengths[a]), np.cumsum(self.b_tokens.lengths[b]))
        a_sizes, b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
        word = np.searchsorted(np.cumsum(ids[0].lengths), a_ends)
        groups = np.bincount(word, minlength=len(words))
        owner, pairs, times = linked_pairs(a, b, a_sizes, b_sizes, word)
        distinct, code = np.unique(pairs, return_inverse=True)
        code = self.pair_codes.of(pa.array(distinct))[code]
        self.pairs = np.concatenate([self.pairs, np.array(self.pair_codes.new, np.int64)])
        self.pair_codes.new = []
        order = np.argsort(owner, kind="stable")
        listed = np.bincount(owner, minlength=len(words))
        self.codes.append(code[order], listed)
        self.times.append(times[order], listed)
        self.sizes = np.concatenate([self.sizes, [ids[0].lengths, ids[1].lengths, groups]], 1)
        self.shown = np.concatenate([self.shown, shown_groups(a, b, a_sizes, b_sizes, groups)])
        apart = [not n or w[0].isspace() or w[-1].isspace() for w, n in zip(words, ids[0].lengths.tolist())]
        self.apart = np.concatenate([self.apart, np.array(apart, bool)])

    def words_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the known words that make up the texts, and how many each has."""
        if len(self.known) > MAX_KNOWN_WORDS or len(self.codes.values) > MAX_KNOWN_PAIRS:
            self.forget()
        words, index, counts = distinct_words(texts, "")
        at = self.known.of(words)[index]
        self.learn()
        odd = np.flatnonzero(sums(self.apart[at].astype(np.int64), counts))
        if len(odd):
            whole = self.known.of(texts.take(pa.array(odd)))
            self.learn()
            cuts = np.split(at, np.cumsum(counts)[:-1])
            for i, number in zip(odd.tolist(), whole):
                cuts[i] = np.array([number])
            at, counts = np.concatenate(cuts), np.array([len(c) for c in cuts], np.int64)
        return at, counts


@lru_cache(maxsize=1)
def paired_tokenizers(byte_level: str, pieces: bytes) -> PairedTokenizers:
    """The tokenizers of this process, which keep their words from task to task."""
    return PairedTokenizers(byte_level, pieces)


def irregular_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups that are not one token against one: (first, end) in a, then in b.

    ``a`` and ``b`` are ascending ends with the same last value.
    """
    width = a.dtype.itemsize
    x, y = a.tobytes(), b.tobytes()
    a_ends, b_ends = a.tolist(), b.tolist()
    found: list[tuple[int, int, int, int]] = []
    i, shift, n = 0, 0, len(x)
    while True:
        # i and shift count bytes of the arrays; equal stretches compare at once.
        step = 4 * width
        while (part := x[i : i + step]) == y[i + shift : i + shift + step] and part:
            i += len(part)
            step *= 2
        while step > width:
            step //= 2
            part = x[i : i + step]
            if part == y[i + shift : i + shift + step]:
                i += len(part)
        if i >= n:
            return np.array(found, np.int64).reshape(-1, 4)
        p, q = i // width, (i + shift) // width
        first = (p, q)
        end_a, end_b = a_ends[p], b_ends[q]
        while end_a != end_b:
            if end_a < end_b:
                p += 1
                end_a = a_ends[p]
            else:
                q += 1
                end_b = b_ends[q]
        found.append((first[0], p + 1, first[1], q + 1))
        i, shift = (p + 1) * width, (q - p) * width


def group_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each group, the number of tokens up to its end in a and in b."""
    odd = irregular_groups(a, b)
    ends = []
    for size, first, end in ((len(a), odd[:, 0], odd[:, 1]), (len(b), odd[:, 2], odd[:, 3])):
        last = np.ones(size, bool)
        last[ranges(first, end - first - 1)] = False
        ends.append(np.flatnonzero(last) + 1)
    return ends[0], ends[1]


def linked_pairs(
    a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, pair, times) of the links of all groups, pairs as a << 32 | b.

    ``a`` and ``b`` are the ids group after group, ``a_sizes`` and ``b_sizes``
    how many of them each group has, and ``words`` the word of each group.  A
    pair may be listed several times; no ``times`` needs more than TIMES_BITS.
    """
    a, b = a.astype(np.int64) << 32, b.astype(np.int64)
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    large = a_sizes * b_sizes > LARGE_GROUP
    group = np.repeat(np.arange(len(a_sizes)), a_sizes)
    partners = np.where(large, 0, b_sizes)[group]
    pairs = np.repeat(a, partners) | b[ranges(b_first[group], partners)]
    found = [(np.repeat(words[group], partners), pairs, np.ones(len(pairs), np.int64))]
    for g in np.flatnonzero(large).tolist():
        x, n = np.unique(a[a_first[g] : a_first[g] + a_sizes[g]], return_counts=True)
        y, m = np.unique(b[b_first[g] : b_first[g] + b_sizes[g]], return_counts=True)
        times = np.outer(n, m).ravel()
        parts = (times >> (TIMES_BITS - 1)) + 1
        share, rest = np.divmod(times, parts)
        times = np.repeat(share, parts) + (ranges(np.zeros_like(parts), parts) < np.repeat(rest, parts))
        found.append((np.full(len(times), words[g]), np.repeat((x[:, None] | y).ravel(), parts), times))
    return tuple(np.concatenate(part) for part in zip(*found))


@lru_cache(maxsize=64)
def written_ids(bits: int, end: bytes) -> np.ndarray:
    """All ids of so many bits as text, each followed by a comma and then by ``end``."""
    return np.array([b"%d%s" % (i, mark) for i in range(1 << bits) for mark in (b",", end)], object)


def shown_groups(
    a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, per_word: np.ndarray
) -> np.ndarray:
    """The groups of each word, written as ``a1,a2|b1;a3|b2``."""
    a_first, b_first = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    parts = np.empty(len(a) + len(b), object)
    for ids, own, first, before, end in ((a, a_sizes, a_first, b_first, b"|"), (b, b_sizes, b_first, a_first + a_sizes, b";")):
        last = np.zeros(len(ids), np.int64)
        last[first + own - 1] = 1
        written = written_ids(int(ids.max(initial=0)).bit_length(), end)
        parts[np.arange(len(ids)) + np.repeat(before, own)] = written[2 * ids + last]
    parts, sizes = parts.tolist(), sums(a_sizes + b_sizes, per_word)
    ends = np.cumsum(sizes)
    out = np.empty(len(per_word), object)
    out[:] = [b"".join(parts[e - n : e])[:-1] for e, n in zip(ends.tolist(), sizes.tolist())]
    return out


BLOCK = {
    "block": pa.int64(), "doc_id": pa.list_(pa.int64()), "n_a": pa.list_(pa.int64()), "n_b": pa.list_(pa.int64()),
    "n_groups": pa.list_(pa.int64()), "groups_sha256": pa.list_(pa.string()), "n_pairs": pa.list_(pa.int64()),
    "pair_of": pa.list_(pa.int32()), "times": pa.list_(pa.int32()), "pairs": pa.list_(pa.int64()), "held": pa.list_(pa.int32()),
}
BLOCK_SQL = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, groups_sha256 array<string>, "
    "n_pairs array<long>, pair_of array<int>, times array<int>, pairs array<long>, held array<int>"
)


def aligned_block(coder: PairedTokenizers, texts: pa.Array) -> dict[str, np.ndarray | list]:
    """Columns of a block, but for its number and the ids of its documents."""
    words, counts = coder.words_of(texts)
    n_a, n_b, n_groups = (sums(one[words], counts) for one in coder.sizes)
    ends = np.cumsum(counts)
    digests = [
        hashlib.sha256(b";".join(coder.shown[words[end - n : end]].tolist())).hexdigest() if groups else ""
        for end, n, groups in zip(ends.tolist(), counts.tolist(), n_groups.tolist())
    ]
    # Document, pair and times in one number, which sorts faster than three.
    codes, listed = coder.codes.take(words)
    times, _ = coder.times.take(words)
    doc = np.repeat(np.arange(len(texts)), sums(listed, counts))
    packed = np.sort(((doc * len(coder.pairs) + codes) << TIMES_BITS) | times)
    place = packed >> TIMES_BITS
    first = np.flatnonzero(np.diff(place, prepend=-1))
    times = np.add.reduceat(packed & ((1 << TIMES_BITS) - 1), first) if len(first) else packed
    doc, code = np.divmod(place[first], max(len(coder.pairs), 1))
    held = np.bincount(code, minlength=len(coder.pairs))
    used = np.flatnonzero(held)
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups_sha256": digests,
        "n_pairs": np.bincount(doc, minlength=len(texts)), "pair_of": np.searchsorted(used, code), "times": times,
        "pairs": coder.pairs[used], "held": held[used],
    }


def aligned_blocks(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Blocks of (doc_id, text) with their alignment and their distinct pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = paired_tokenizers(byte_level, pieces)
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for batch in small_batches(whole, "text", BLOCK_BYTES):
                found = aligned_block(coder, batch.column("text"))
                found |= {"block": number, "doc_id": batch.column("doc_id")}
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]) if name == "block" else pa.ListArray.from_arrays(
                            pa.array([0, len(found[name])], pa.int32()), pa.array(found[name]).cast(kind.value_type)
                        )
                        for name, kind in BLOCK.items()
                    ],
                    list(BLOCK),
                )
                number += 1

    return docs.mapInArrow(run, BLOCK_SQL)


def align_tokenizers(
    docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how usual that is.

    ``byte_level`` is the definition of a byte-level BPE (A), ``pieces`` a
    sentencepiece model (B).  A's tokens are those of the text after a space.
    Two tokens are linked when they lie in the same group.  Returns a row per
    document: doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is
    found in as many documents as any pair of its A token), count_sum (over all
    links, the documents that hold the pair) and groups_sha256 (of the ids,
    ``a1,a2|b1;a3|b2,b3``).

    A null or empty text, and one whose tokens do not give back its bytes (as
    where B replaces a character), has no tokens: zeros and an empty digest.
    Repeated rows and rows with a null id count as documents of their own;
    other columns are not used; no rows give no rows.
    """
    blocks = stored(aligned_blocks(id_and_text(docs, id_col, text_col), byte_level, pieces), "aligned", compression="zstd")
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held")).alias("at", "of")).select(
        "block", "at", F.col("of.pairs").alias("pair"), F.col("of.held").alias("held")
    )
    counts = asked.groupBy("pair").agg(F.sum("held").alias("count")).withColumn("a", F.shiftright("pair", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    known = counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = asked.join(known, "pair").select(F.col("block").alias("of_block"), "at", "count", "best")
    return _document_rows(blocks.drop("pairs", "held"), answers)


def _document_rows(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """The rows of all documents, given (of_block, at, count, best) for the pairs of each block.

    A task holds one block and its answers at a time, however many it is dealt.
    """
    kept = ["doc_id", "n_a", "n_b", "n_groups"]

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        row = {c: block.column(c).combine_chunks().flatten() for c in block.column_names if c != "block"}
        of, times, per_doc = (row[c].to_numpy(False).astype(np.int64) for c in ("pair_of", "times", "n_pairs"))
        order = np.argsort(found.column("at").to_numpy())
        counts, best = (found.column(c).to_numpy().astype(np.int64)[order][of] for c in ("count", "best"))
        return pa.table(
            {c: row[c] for c in kept} | {
                "n_links": pa.array(sums(times, per_doc)),
                "n_best": pa.array(sums(times * best, per_doc)),
                "count_sum": pa.array(sums(times * counts, per_doc)),
                "groups_sha256": row["groups_sha256"],
            }
        )

    schema = ", ".join(f"{c} long" for c in [*kept, "n_links", "n_best", "count_sum"]) + ", groups_sha256 string"
    return blocks.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(run, schema)
