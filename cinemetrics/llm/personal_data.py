"""Personal data in whole texts: fixed patterns and a sequence model.

The fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms.  A linear-chain conditional random field finds
what is written otherwise.  It tags the words of a line from their shapes and
the shapes beside them, is trained on a small labelled table, and decodes many
lines at once with Viterbi's algorithm in numpy.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinemetrics.llm.personal_data_examples import EXAMPLES
from cinemetrics.llm.rows import id_and_text
from cinemetrics.llm.spans import SPAN_ARROW, SPAN_SQL, Span, Taken

KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = (*KINDS, "id")
TAGS = ("O", *(f"{place}-{kind}" for kind in MODEL_KINDS for place in "BI"))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# An @ written as a word in brackets.
AT_WORD = re.compile(r"[(\[{<]\s*at\s*[)\]}>]", re.IGNORECASE)
WORD = re.compile(r"\S+")
MARKED = re.compile(r"\[(\w+)\|((?:[^\]\[]|\[[^\]]*\])*)\]")
MAX_SEEN = 200_000
EDGES = ".,;:!?\"'"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses: the run of name characters before an @, and a domain."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in LOCAL:
            start -= 1
        floor = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            floor = domain.end()
        at = text.find("@", floor)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", a, b, True, 1.0) for a, b in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [
        ("ip", *m.span(), True, 1.0)
        for m in IP.finditer(text)
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))
    ]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span(), True, 1.0))
    if "+" in text:
        found += [
            ("phone", *m.span(), True, 1.0) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15
        ]
    return found


# The sequence model


def shape(word: str) -> str:
    """A word's form: letters as a or A, digits as 9, repeats counted up to 4."""
    out: list[str] = []
    for c in word[:40]:
        kind = "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        if kind in "aA" and len(out) >= 2 and out[-1] == out[-2] == kind:
            continue
        if len(out) >= 4 and out[-4:] == [kind] * 4:
            continue
        out.append(kind)
    return "".join(out)


def own_features(word: str) -> list[str]:
    """Names of the features a word has by itself."""
    inner = word.strip(EDGES)
    return [
        "bias",
        f"shape={shape(inner)}",
        f"digits={min(sum(c.isdigit() for c in word), 17)}",
        f"letters={min(sum(c.isalpha() for c in word), 3)}",
        f"@={'@' in word}",
        f"dots={min(inner.count('.'), 4)}",
        f"dashes={min(word.count('-'), 4)}",
        f"colons={min(inner.count(':'), 4)}",
    ]


def features_before(word: str | None) -> list[str]:
    inner = "^" if word is None else word.strip(EDGES)
    return [f"before={shape(inner)}", f"last={inner.lower()}"]


def features_after(word: str | None) -> list[str]:
    return [f"after={'$' if word is None else shape(word.strip(EDGES))}"]


def beside(words: list[str]) -> Iterator[tuple[str | None, str, str | None]]:
    """Each word with its neighbours; None beyond the line."""
    return zip([None, *words[:-1]], words, [*words[1:], None])


def read_example(line: str) -> tuple[list[str], list[int]]:
    """Words of a marked line and their tags."""
    words, tags, at = [], [], 0

    def add(text: str, kind: str | None) -> None:
        for i, word in enumerate(WORD.findall(text)):
            words.append(word)
            tags.append(TAGS.index(f"{'I' if i else 'B'}-{kind}") if kind else 0)

    for m in MARKED.finditer(line):
        add(line[at : m.start()], None)
        add(m[2], m[1])
        at = m.end()
    rest = line[at:]
    if at and rest and not rest[0].isspace():  # punctuation that belongs to the marked word
        tail = WORD.match(rest)[0]
        words[-1] += tail
        rest = rest[len(tail) :]
    add(rest, None)
    return words, tags


class ShapeTagger:
    """A linear-chain conditional random field over word-shape features."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, moves: np.ndarray):
        self.index, self.weights, self.moves = index, weights, moves
        self.seen: dict[tuple, np.ndarray] = {}

    @classmethod
    def train(cls, examples: list[str], rounds: int = 150, rate: float = 0.3, decay: float = 0.01) -> ShapeTagger:
        """Fit by gradient ascent on the log-likelihood of the marked lines."""
        read = [read_example(line) for line in examples]
        named = [
            [own_features(w) + features_before(b) + features_after(a) for b, w, a in beside(words)] for words, _ in read
        ]
        index = {name: i for i, name in enumerate(sorted({f for line in named for word in line for f in word}))}
        n, longest, width = len(read), max(len(w) for w, _ in read), len(named[0][0])
        at = np.zeros((n, longest, width), np.int64)
        tags, mask = np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
        for k, (line, (_, gold)) in enumerate(zip(named, read)):
            at[k, : len(line)] = [[index[f] for f in word] for word in line]
            tags[k, : len(gold)], mask[k, : len(gold)] = gold, True
        size = len(TAGS)
        weights, moves = np.zeros((len(index), size)), np.zeros((size, size))
        seen_w, seen_m = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        gold_tag = np.eye(size)[tags] * mask[..., None]
        both = mask[:, 1:] & mask[:, :-1]
        gold_move = np.einsum("nti,ntj->ij", gold_tag[:, :-1] * both[..., None], gold_tag[:, 1:])
        for _ in range(rounds):
            emit = weights[at].sum(2)
            tag_p, move_p = _expected(emit, moves, mask)
            slope_w = np.zeros_like(weights)
            np.add.at(slope_w, at, ((gold_tag - tag_p) * mask[..., None])[:, :, None, :])
            slope_w -= decay * weights
            slope_m = gold_move - move_p - decay * moves
            seen_w += slope_w**2
            seen_m += slope_m**2
            weights += rate * slope_w / np.sqrt(seen_w)
            moves += rate * slope_m / np.sqrt(seen_m)
        for i, tag in enumerate(TAGS):  # an inner tag only follows a tag of its kind
            for j, follows in enumerate(TAGS):
                if follows[0] == "I" and tag[2:] != follows[2:]:
                    moves[i, j] = -1e4
        return cls(index, weights, moves)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}}

    def emission(self, before: str | None, word: str, after: str | None) -> np.ndarray:
        """Score of each tag for a word; the parts of the sum are remembered."""
        if len(self.seen) > MAX_SEEN:
            self.seen.clear()
        total = 0.0
        for part, value in ((own_features, word), (features_before, before), (features_after, after)):
            if (part, value) not in self.seen:
                at = [self.index[f] for f in part(value) if f in self.index]
                self.seen[part, value] = self.weights[at].sum(0)
            total = total + self.seen[part, value]
        return total

    def decode(self, lines: list[list[str]]) -> list[np.ndarray]:
        """The best tags of each line of words; all lines advance together."""
        if not lines:
            return []
        order = sorted(range(len(lines)), key=lambda i: -len(lines[i]))
        lengths = np.array([len(lines[i]) for i in order])
        starts = np.concatenate([[0], np.cumsum(lengths)])
        emit = np.array([self.emission(before, word, after) for i in order for before, word, after in beside(lines[i])])
        first = np.array([-1e4 if t[0] == "I" else 0.0 for t in TAGS])
        score = emit[starts[:-1]] + first
        back = np.zeros(emit.shape, np.int8)
        for t in range(1, int(lengths[0])):
            live = int(np.searchsorted(-lengths, -t))  # lines longer than t
            paths = score[:live, :, None] + self.moves
            back[starts[:live] + t] = paths.argmax(1)
            score[:live] = paths.max(1) + emit[starts[:live] + t]
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * len(lines)
        tag = score.argmax(1)
        tags = np.zeros(len(emit), np.int64)
        for t in range(int(lengths[0]) - 1, -1, -1):
            live = int(np.searchsorted(-lengths, -t))
            tags[starts[:live] + t] = tag[:live]
            if t:
                tag[:live] = back[starts[:live] + t, tag[:live]]
        for i, a, b in zip(order, starts, starts[1:]):
            out[i] = tags[a:b]
        return out


def _expected(emit: np.ndarray, moves: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each word, and expected moves between tags."""
    n, longest, size = emit.shape

    def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)

    ahead, behind = np.zeros_like(emit), np.zeros_like(emit)
    ahead[:, 0] = emit[:, 0]
    for t in range(1, longest):
        step = emit[:, t] + log_sum(ahead[:, t - 1, :, None] + moves, 1)
        ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
    total = log_sum(ahead[:, -1], 1)
    for t in range(longest - 2, -1, -1):
        step = log_sum(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(mask[:, t + 1, None], step, 0.0)
    tag_p = np.exp(np.minimum(ahead + behind - total[:, None, None], 0.0)) * mask[..., None]
    move_p = np.zeros((size, size))
    for t in range(1, longest):
        pair = ahead[:, t - 1, :, None] + moves + (emit[:, t] + behind[:, t])[:, None, :] - total[:, None, None]
        move_p += (np.exp(np.minimum(pair, 0.0)) * mask[:, t, None, None]).sum(0)
    return tag_p, move_p


def may_hold_data(text: str) -> bool:
    """Whether a text has a digit, an @ or an @ written as a word."""
    return "@" in text or bool(DIGIT.search(text) or AT_WORD.search(text))


def model_spans(texts: list[str], known: list[list[Span]], model: ShapeTagger) -> list[list[Span]]:
    """Spans of each text that the model adds to the known ones.

    A span must hold a digit or an @, or be an e-mail address with the @
    written as a word, such as (at); lines with none of these are left out.
    """
    lines, places = [], []
    for i, text in enumerate(texts):
        if not may_hold_data(text):
            continue
        at = 0
        for line in text.split("\n"):
            if may_hold_data(line):
                words = list(WORD.finditer(line))
                lines.append([w[0] for w in words])
                places.append((i, at, words))
            at += len(line) + 1
    added: list[list[Span]] = [[] for _ in texts]
    taken = {i: Taken(known[i]) for i, _, _ in places}
    for (i, at, words), tags in zip(places, model.decode(lines)):
        k = 0
        while k < len(tags):
            if tags[k] == 0:
                k += 1
                continue
            kind, first = TAGS[tags[k]][2:], k
            k += 1
            while k < len(tags) and TAGS[tags[k]] == f"I-{kind}":
                k += 1
            held = texts[i][at + words[first].start() : at + words[k - 1].end()]
            start = at + words[first].start() + len(held) - len(held.lstrip(EDGES))
            end = at + words[k - 1].end() - (len(held) - len(held.rstrip(EDGES)))
            inner = texts[i][start:end]
            plain = "@" in inner or DIGIT.search(inner)
            if (plain or kind == "email" and AT_WORD.search(inner)) and taken[i].free(start, end):
                added[i].append((kind, start, end, False, 1.0))
    return added


def find_personal_data(
    docs: DataFrame, examples: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, spans) of every row, by kind and start.

    ``examples`` is the labelled table, lines with ``[kind|text]`` marks; the
    model is trained once, on the driver.  A null text is empty and has no
    spans; repeated rows give repeated rows; null ids are kept; other columns
    are not used; no rows give no rows.
    """
    model = ShapeTagger.train(examples or EXAMPLES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [pattern_spans(text) for text in texts]
            found = [
                sorted(base + more, key=lambda s: (MODEL_KINDS.index(s[0]), s[1]))
                for base, more in zip(known, model_spans(texts, known, model))
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPAN_ARROW)], ["doc_id", "spans"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"doc_id long, spans {SPAN_SQL}")
