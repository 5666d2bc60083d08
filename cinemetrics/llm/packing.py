"""Packing documents into training sequences of a fixed length.

The whole table is packed as one: only the number of pieces of each length
decides which lengths share a sequence, and that is a small table however many
documents there are.  Pieces are first placed best fit, longest first; then a
local search dissolves underfull sequences: it moves a piece out of the
emptiest one, or exchanges one or two of its pieces for a shorter one
elsewhere.  Every step raises the sum of squared fills, so the search ends.
The pieces of each task then get their places by length and order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetrics.llm.rows import stored
from cinemetrics.llm.tokens import list_array, small_batches, with_end, word_tokenizer

BATCH_PIECES = 16_384
# A table of places up to this many rows (40 bytes each) is sent to every task.
BROADCAST_PLACES = 1_000_000
# Ranks of pieces among those of their length stay below 1 << RANK_BITS.
RANK_BITS = 40


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Place pieces longest first into the fullest sequence that has room."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when some sequence has r free places
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = size, len(bins)
            bins.append([])
        bins[at].append(piece)
        with_room.setdefault(room - length, []).append(at)
        rooms |= 1 << (room - length)
    return bins


def dissolve(bins: list[list[int]], lengths: np.ndarray, size: int) -> list[list[int]]:
    """Empty underfull sequences into the free places of the others.

    The emptiest sequence gives its pieces away: a piece moves where it fits,
    or one or two pieces change places with a shorter one in a sequence that
    has room for the difference.  Ends when less than one sequence is free in
    total, or when no step is left.
    """
    fill = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    bins = [list(b) for b in bins]
    while len(bins) > 1 and int((size - fill).sum()) >= size:
        low = int(np.argmin(fill))
        others = [i for i in np.flatnonzero(fill < size).tolist() if i != low]
        pieces = np.array([p for i in others for p in bins[i]], np.int64)
        homes = np.repeat(others, [len(bins[i]) for i in others]).astype(np.int64)
        given = _best_exchange(bins[low], others, pieces, homes, lengths, size - fill)
        if given is None:
            break
        out, home, back = given
        for p in out:
            bins[low].remove(p)
        bins[home] += out
        if back is not None:
            bins[home].remove(back)
            bins[low].append(back)
        gain = int(lengths[out].sum()) - (int(lengths[back]) if back is not None else 0)
        fill[home] += gain
        fill[low] -= gain
        if not bins[low]:
            del bins[low]
            fill = np.delete(fill, low)
    return bins


def _best_exchange(low, others, pieces, homes, lengths, room):
    """(pieces that leave, their new home, piece that comes back): the best step."""
    best, found = 0, None
    free = room[others]
    for p in low:
        tightest = np.where(free >= lengths[p], free, np.iinfo(np.int64).max)
        if lengths[p] > best and (free >= lengths[p]).any():
            best, found = int(lengths[p]), ([p], others[int(np.argmin(tightest))], None)
    if found:
        return found
    for out in [*([p] for p in low), *(list(pair) for pair in combinations(low[:64], 2))]:
        gain = int(lengths[out].sum()) - lengths[pieces]
        # An exchange that fills a sequence to the last place beats any other.
        worth = np.where((gain > 0) & (gain <= room[homes]), gain + (gain == room[homes]) * gain.max(initial=0), 0)
        if len(worth) and worth.max() > best:
            at = int(np.argmax(worth))
            best, found = int(worth[at]), (out, int(homes[at]), int(pieces[at]))
    return found


def pack(lengths: np.ndarray, size: int) -> list[list[int]]:
    return dissolve(best_fit(lengths, size), lengths, size)


def sequence_patterns(counts: np.ndarray, size: int, batch_pieces: int = BATCH_PIECES) -> Counter[tuple[int, ...]]:
    """How often each combination of lengths makes a sequence.

    ``counts[n]`` is the number of pieces of length n.  Many pieces are packed
    as equal copies of a smaller set with the same mix of lengths.  What the
    copies leave over, and the emptiest eighth of their sequences, is packed
    again, until one set holds all that is left.
    """
    left, found = counts.astype(np.int64), Counter()
    while total := int(left.sum()):
        # At most size pieces a copy are left over, so half of all are placed.
        copies = max(1, total // max(batch_pieces, 2 * size))
        lengths = np.repeat(np.arange(len(left)), left // copies)
        bins = sorted((lengths[b] for b in pack(lengths, size)), key=lambda b: int(b.sum()))
        again = sum(int(b.sum()) < size for b in bins[: len(bins) // 8]) if copies > 1 else 0
        for b in bins[again:]:
            found[tuple(b.tolist())] += copies
        left -= copies * np.bincount(np.concatenate(bins[again:]), minlength=len(left))
    return found


def slots(patterns: Counter[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of each length go, as runs of pieces.

    Returns the key of each run's first piece (length and rank), its sequence
    and its offset.  The next piece of a run has the same offset in the next
    sequence.
    """
    runs, ranks, sequence = [], Counter(), 0
    for lengths, copies in patterns.items():
        offset = 0
        for length in lengths:
            runs.append(((length << RANK_BITS) + ranks[length], sequence, offset))
            ranks[length] += copies
            offset += length
        sequence += copies
    keys, sequences, offsets = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    return keys, sequences, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    batch_pieces: int = BATCH_PIECES,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``size`` token ids.

    A document is its ids and ``end_id``; only one longer than ``size`` is cut,
    into pieces of ``size`` and a rest.  Returns a row per piece: doc_id, piece
    (from 0), start (ids of the document before it), tokens, sequence_id (from
    0) and offset (place in the sequence).  The pieces of a sequence can come
    from any part of the table, so its rows need not stand together.

    Null texts are empty documents of one id; repeated rows are packed as often
    as they come; null ids are kept; other columns are not used; an empty table
    gives no rows.  About ``batch_pieces`` lengths are packed at a time,
    whatever the size of the table.
    """
    # Small row groups, since each task holds one in memory.
    read = _pieces(docs, tokenizer, end_id, size, id_col, text_col)
    pieces = stored(read, "pieces", **{"parquet.block.size": 32 << 20})
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("held")), "counts")
    per_length = np.zeros(size + 1, np.int64)
    for length, held in counts.groupBy("length").agg(F.sum("held")).collect():
        per_length[length] = held
    places = stored(_places(counts, *slots(sequence_patterns(per_length, size, batch_pieces))), "places")
    if places.count() <= BROADCAST_PLACES:
        places = F.broadcast(places)
    return pieces.join(places, ["part", "length"]).where("low <= nth and nth < high").select(
        "doc_id", "piece", "start", "tokens", (F.col("sequence") + F.col("nth")).alias("sequence_id"), "offset"
    )


def _places(counts: DataFrame, keys: np.ndarray, sequences: np.ndarray, offsets: np.ndarray) -> DataFrame:
    """For pieces low to high of a task's pieces of one length: the sequence of
    a piece, less its nth, and the offset."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, first, held = (batch.column(c).to_numpy(False) for c in ("length", "first", "held"))
            key = (length.astype(np.int64) << RANK_BITS) + first
            low, high = (np.searchsorted(keys, k, "right") - 1 for k in (key, key + held - 1))
            n = high - low + 1
            row = np.repeat(np.arange(len(n)), n)
            slot = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            begins = keys[slot] - key[row]
            ends = np.append(keys, np.iinfo(np.int64).max)[slot + 1] - key[row]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": batch.column("part").take(pa.array(row)),
                    "length": batch.column("length").take(pa.array(row)),
                    "low": pa.array(np.maximum(begins, 0)),
                    "high": pa.array(np.minimum(ends, held[row])),
                    "sequence": pa.array(sequences[slot] - begins),
                    "offset": pa.array(offsets[slot]),
                }
            )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("first", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    return ranked.mapInArrow(run, "part int, length int, low long, high long, sequence long, offset long")


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """All pieces with their length, and nth: how many of that length the task had before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, seen = word_tokenizer(tokenizer), np.zeros(size + 1, np.int64)
        for whole in batches:
            for batch in small_batches(whole, "text"):
                ids, counts = with_end(*coder.encode(batch.column("text")), end_id)
                cuts = -(-counts // size)
                doc = np.repeat(np.arange(len(counts)), cuts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                lengths = np.minimum(counts[doc] - piece * size, size)
                order, here = np.argsort(lengths, kind="stable"), np.bincount(lengths, minlength=size + 1)
                nth = np.empty(len(doc), np.int64)
                nth[order] = np.arange(len(doc)) - np.repeat(np.cumsum(here) - here, here)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(doc)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(piece * size, pa.int64()),
                        "tokens": list_array(ids, lengths),
                        "part": batch.column("part").take(pa.array(doc)),
                        "length": pa.array(lengths, pa.int32()),
                        "nth": pa.array(nth + seen[lengths], pa.int64()),
                    }
                )
                seen += here

    read = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.spark_partition_id().alias("part"),
    )
    schema = "doc_id long, piece int, start long, tokens array<int>, part int, length int, nth long"
    return read.mapInArrow(run, schema)
