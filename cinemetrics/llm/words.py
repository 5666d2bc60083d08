"""Words of many texts at once, each distinct word handled a single time."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array, blanks: str = "\n\t") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts at single spaces, and at ``blanks`` as if they were spaces.

    Returns the distinct words, the number among them of every word in order,
    and the number of words of each text.  Neighbouring spaces have an empty
    word between them.
    """
    for blank in blanks:
        texts = pc.replace_substring(texts, blank, " ")
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten().dictionary_encode()
    return words.dictionary, words.indices.to_numpy(False), lists.value_lengths().to_numpy(False).astype(np.int64)


def marks_apart(texts: pa.Array) -> pa.Array:
    """Put a space before each full stop or comma between a letter a to z and a blank."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    around = np.concatenate([[0], data, [32]]).astype(np.uint8)
    marks = np.flatnonzero((data == 46) | (data == 44))
    before, after = around[marks], around[marks + 2]
    last = np.zeros(len(data) + 1, bool)
    last[ends] = True
    blank = (after == 32) | (after == 9) | (after == 10) | last[marks + 1]
    marks = marks[(before >= 97) & (before <= 122) & blank & ~last[marks]]
    moved = (ends + np.searchsorted(marks, ends)).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(moved), pa.py_buffer(np.insert(data, marks, 32)))


class WordNumbers(dict):
    """Numbers words in the order they are first asked for."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def of(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words.to_pylist()), np.int64, len(words))


class Lists:
    """Lists of ids in one flat array, added at the end and taken by number."""

    def __init__(self) -> None:
        self.values = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)

    def add(self, lists: Iterable[list[int]]) -> None:
        lists = list(lists)
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        self.append(np.fromiter(chain.from_iterable(lists), np.int32, int(lengths.sum())), lengths)

    def append(self, flat: np.ndarray, lengths: np.ndarray) -> None:
        """Add lists that stand in a row, of the given lengths."""
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, flat.astype(np.int32)])

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these lists in a row, and the length of each."""
        lengths = self.lengths[numbers]
        return self.values[ranges(self.starts[numbers], lengths)], lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its length says."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values``, which may be empty."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]
