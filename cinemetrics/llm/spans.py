"""Scans of whole texts for marked spans, shared by the detectors.

A span is (kind, start, end, base, score): ``start`` and ``end`` count code
points, the end is exclusive, and ``base`` tells fixed patterns from what a
detector adds by its own method.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetrics.llm.rows import id_and_text

Span = tuple[str, int, int, bool, float]
SPAN_SQL = "array<struct<kind:string,start:int,end:int,base:boolean,score:double>>"
SPAN_ARROW = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("score", pa.float64())]
    )
)


def find_spans(
    docs: DataFrame, make_finder: Callable[[], Callable[[str], list[Span]]], id_col: str, text_col: str
) -> DataFrame:
    """(doc_id, spans) for every row; ``make_finder`` runs once in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_finder()
        for batch in batches:
            found = [find(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, SPAN_ARROW)], ["doc_id", "spans"]
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, spans {SPAN_SQL}")


def count_kind(kind: str) -> Column:
    """Number of base spans of a kind."""
    return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def base_digest() -> Column:
    return F.sha2(as_text(F.filter("spans", lambda s: s["base"])), 256)


class Taken:
    """The parts of a text that spans cover, for fast look-ups."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted((s[1], s[2]) for s in spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        """Whether no span overlaps the given range."""
        at = bisect_left(self.starts, end) - 1
        return at < 0 or self.ends[at] <= start
