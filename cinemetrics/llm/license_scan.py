"""Licence notices in whole texts, by ordered signature rules.

Every rule is a regular expression with a label, a priority and keywords that
each of its matches contains.  Only the rules whose keywords a text holds run.
A space in a rule also stands for line breaks and comment marks, since notices
wrap.  Where detections overlap, one that lies inside another of the same or a
higher priority is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from cinemetrics.llm.rows import id_and_text

# What a space in a rule matches: blanks and line breaks, with comment marks between.
GAP = r"""(?:\s++(?:(?:[#*/;%!>|"'.\\-]++|dnl|rem)\s++)*+)"""

# Label, pattern of the licence's name, and keywords: every name holds all words of one.
NAMES = [
    ("apache-2.0", r"apache(?: software)?(?: licen[cs]e)?,?(?: version)? 2(?:\.0)?", "apache"),
    ("apache-1.1", r"apache(?: software)?(?: licen[cs]e)?,?(?: version)? 1\.1", "apache"),
    ("mit", r"(?:mit|expat)(?: licen[cs]e)?", "mit|expat"),
    ("bsd-2-clause", r"(?:2-clause|simplified|freebsd) bsd(?: licen[cs]e)?", "bsd"),
    ("bsd-3-clause", r"(?:3-clause|new|modified|revised) bsd(?: licen[cs]e)?", "bsd"),
    ("bsd", r"bsd(?:-style)? licen[cs]e", "bsd"),
    ("gpl-2.0", r"(?:gnu )?(?:general public licen[cs]e|gpl),?(?: version| v)? ?2(?:\.0)?", "gpl|general public"),
    ("gpl-3.0", r"(?:gnu )?(?:general public licen[cs]e|gpl),?(?: version| v)? ?3(?:\.0)?", "gpl|general public"),
    ("lgpl-2.1", r"(?:gnu )?(?:lesser general public licen[cs]e|lgpl),?(?: version| v)? ?2\.1", "lgpl|lesser general"),
    ("lgpl-3.0", r"(?:gnu )?(?:lesser general public licen[cs]e|lgpl),?(?: version| v)? ?3(?:\.0)?", "lgpl|lesser general"),
    ("agpl-3.0", r"(?:gnu )?(?:affero general public licen[cs]e|agpl),?(?: version| v)? ?3(?:\.0)?", "agpl|affero"),
    ("mpl-1.1", r"(?:mozilla public licen[cs]e|mpl),?(?: version| v)? ?1\.1", "mpl|mozilla"),
    ("mpl-2.0", r"(?:mozilla public licen[cs]e|mpl),?(?: version| v)? ?2(?:\.0)?", "mpl|mozilla"),
    ("epl-1.0", r"(?:eclipse public licen[cs]e|epl),?(?: version| v)? ?1(?:\.0)?", "epl|eclipse"),
    ("epl-2.0", r"(?:eclipse public licen[cs]e|epl),?(?: version| v)? ?2(?:\.0)?", "epl|eclipse"),
    ("cddl-1.0", r"(?:common development and distribution licen[cs]e|cddl)(?:,? version| v)? ?1?(?:\.0)?", "cddl|common development"),
    ("cpl-1.0", r"common public licen[cs]e(?:,? version)? ?1?(?:\.0)?", "common public"),
    ("isc", r"isc licen[cs]e", "isc lic"),
    ("zlib", r"zlib(?:/libpng)? licen[cs]e", "zlib"),
    ("bsl-1.0", r"boost software licen[cs]e(?:,? version| -)? ?1?(?:\.0)?", "boost"),
    ("artistic-2.0", r"artistic licen[cs]e(?:,? version)? ?2(?:\.0)?", "artistic"),
    ("artistic-1.0", r"artistic licen[cs]e(?:,? version)? ?1(?:\.0)?", "artistic"),
    ("unlicense", r"unlicense", "unlicense"),
    ("wtfpl", r"(?:do what the fuck you want to public licen[cs]e|wtfpl)", "wtfpl|do what the"),
    ("eupl-1.2", r"(?:european union public licen[cs]e|eupl),?(?: version| v)? ?1\.2", "eupl|european union"),
    ("osl-3.0", r"open software licen[cs]e(?:,? version| v)? ?3(?:\.0)?", "open software"),
    ("ofl-1.1", r"sil open font licen[cs]e(?:,? version| v)? ?1?(?:\.1)?", "open font"),
    ("psf-2.0", r"python software foundation licen[cs]e(?:,? version)? ?2?", "python software"),
    ("odbl-1.0", r"open database licen[cs]e", "open database"),
    ("gfdl-1.3", r"(?:gnu )?free documentation licen[cs]e(?:,? version)? ?(?:1\.3)?", "free documentation"),
    ("cc-by-4.0", r"creative commons attribution(?: licen[cs]e)?(?: 4\.0)?(?: international)?", "creative commons"),
    ("cc-by-sa-4.0", r"creative commons attribution[- ]share ?alike(?: licen[cs]e)?(?: 4\.0)?", "creative commons"),
    ("cc-by-nc-4.0", r"creative commons attribution[- ]non ?commercial(?: licen[cs]e)?(?: 4\.0)?", "creative commons"),
    ("cc-by-nd-4.0", r"creative commons attribution[- ]no ?deriv(?:ative)?s(?: licen[cs]e)?(?: 4\.0)?", "creative commons"),
    ("cc0-1.0", r"(?:cc0|creative commons zero)(?: ?1\.0)?(?: universal)?", "cc0|commons zero"),
]
# How notices mention a name: priority, text around the name, keyword, score.
NOTICES = [
    (5, r"(?:dual[- ])?licen[cs]ed under (?:the )?(?:terms of (?:the )?)?{name}", "under", 1.0),
    (5, r"(?:released|distributed|available|published|covered|provided) under (?:the )?(?:terms of (?:the )?)?{name}", "under", 0.95),
    (5, r"subject to (?:the )?(?:terms of (?:the )?)?{name}", "subject to", 0.9),
    (4, r"under (?:the )?(?:terms of (?:the )?)?{name}", "under", 0.8),
    (4, r"licen[cs]e ?[:=] ?[\"']?{name}", "licen", 0.9),
    (3, r"(?:see|read) (?:the )?{name}", "", 0.6),
    # A licence's heading, alone on its line or over two.
    (3, r"(?m:^)[\x20\t#*/;%!>|-]*+(?:the )?{name}(?= ?(?:\([a-z0-9\x20-]+\))?[^\S\n]*(?:,|\n|$))", "", 0.7),
    (2, r"the {name}", "the", 0.5),
]
# Rules that no template gives: label, priority, pattern, keyword, score.
SINGLE_RULES = [
    ("spdx", 6, r"spdx-license-identifier: ?[a-z0-9.+-]+(?: (?:or|and|with) [a-z0-9.+-]+)*", "spdx", 1.0),
    ("mit", 6, r"permission is hereby granted, free of charge, to any person obtaining a copy", "permission", 1.0),
    ("isc", 6, r"permission to use, copy, modify, and/or distribute this software for any purpose", "permission", 1.0),
    ("bsd", 6, r"redistribution and use in source and binary forms, with or without modification", "redistribution", 0.95),
    ("cc-by", 4, r"\bcc[- ]by(?:[- ](?:sa|nc|nd))*(?:[- ][1-4]\.0)?\b", "cc", 0.8),
    ("public-domain", 4, r"(?:released|dedicated|placed) (?:in)?to the public domain", "public", 0.9),
    ("copyright", 1, r"(?:copyright|\(c\)|©) (?:\(c\) )?(?:[0-9]{4}(?:[-,\s]+[0-9]{4})*)", "copyright|(c)|©", 0.4),
    ("reserved", 1, r"all rights reserved", "reserved", 0.4),
    ("proprietary", 3, r"(?:proprietary and confidential|unauthori[sz]ed copying of this file)", "proprietary|unauthori", 0.8),
    ("no-warranty", 1, r"provided \"as is\",? without warranty of any kind", "warranty", 0.3),
]
# Words that stand in a row, and the label they give.
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
PHRASE = re.compile("|".join(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+".join(p) for p in PHRASES))
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    pattern: re.Pattern
    keywords: tuple[str, str]
    score: float


def wrapped(pattern: str) -> re.Pattern:
    """The pattern with a gap for every space; matches do not end in one."""
    return re.compile(pattern.replace("[- ]", "(?:-| )").replace(" ", GAP) + r"(?<!\s)")


def in_full(name: str) -> str:
    """A name that could mean something else must come with the word licence."""
    return name.replace("(?:mit|expat)(?: licen[cs]e)?", "(?:mit|expat) licen[cs]e")


def holds(text: str, keyword: str) -> bool:
    """Whether a text has all words of a keyword, which may stand on different lines."""
    return all(word in text for word in keyword.split())


def signature_rules() -> list[Rule]:
    """All rules, highest priority first: each notice form for each name."""
    rules = [
        Rule(label, priority, wrapped(form.format(name=name if priority > 3 else in_full(name)) + r"(?![a-z0-9])"), (keyword, own), score)
        for label, name, own in NAMES
        for priority, form, keyword, score in NOTICES
    ]
    rules += [Rule(label, p, wrapped(pattern), ("", keyword), s) for label, p, pattern, keyword, s in SINGLE_RULES]
    return sorted(rules, key=lambda r: -r.priority)


def detections(text: str, rules: dict[str, list[Rule]]) -> list[tuple[int, int, str, float]]:
    """(start, end, label, score) of the rules' matches that no other contains."""
    found = [
        (rule.priority, *m.span(), rule.label, rule.score)
        for keyword, behind in rules.items()
        if holds(text, keyword)
        for rule in behind
        if holds(text, rule.keywords[0])
        for m in rule.pattern.finditer(text)
    ]
    found.sort(key=lambda d: (-d[0], d[1] - d[2], d[1], d[3]))
    kept: list[tuple[int, int, str, float]] = []
    # The widest kept detections, by start; their ends ascend as well.
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end, label, score in found:
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        kept.append((start, end, label, score))
        first = bisect_left(starts, start)
        last = max(first, bisect_right(ends, end))
        starts[first:last], ends[first:last] = [start], [end]
    return sorted(kept)


def phrase_places(words: list[str]) -> list[tuple[int, str]]:
    """(first word, label) of every place where a phrase's words stand in a row."""
    return [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words) - len(phrase) + 1)
        if words[i] == phrase[0] and tuple(words[i : i + len(phrase)]) == phrase
    ]


FIELDS = [
    ("doc_id", pa.int64(), "long"), ("n_words", pa.int64(), "long"),
    ("places", pa.list_(pa.int64()), "array<long>"), ("base_labels", pa.list_(pa.string()), "array<string>"),
    ("starts", pa.list_(pa.int64()), "array<long>"), ("ends", pa.list_(pa.int64()), "array<long>"),
    ("labels", pa.list_(pa.string()), "array<string>"), ("scores", pa.list_(pa.float64()), "array<double>"),
]


def scanner() -> Callable[[str], tuple]:
    by_keyword: dict[str, list[Rule]] = {}
    for rule in signature_rules():
        for keyword in rule.keywords[1].split("|"):
            by_keyword.setdefault(keyword, []).append(rule)

    def scan(text: str) -> tuple:
        n_words = len(WORD.findall(text))
        lower = text.lower()
        if len(lower) != len(text):  # a letter that is longer in lower case would move all places
            lower = text.translate(ASCII_LOWER)
        places = sorted(phrase_places(WORD.findall(lower))) if PHRASE.search(lower) else []
        found = detections(lower, by_keyword)
        return (
            n_words, [p for p, _ in places], [label for _, label in places],
            [d[0] for d in found], [d[1] for d in found], [d[2] for d in found], [d[3] for d in found],
        )

    return scan


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every row.

    Columns: doc_id, n_words, places and base_labels (where phrases stand, in
    words from 0), then starts, ends, labels and scores of the signature rules'
    detections, in characters.  A null text is empty and has no detection;
    repeated rows give repeated rows; null ids are kept; other columns are not
    used; no rows give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = scanner()
        for batch in batches:
            rows = [scan(text) for text in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id")] + [
                pa.array([r[i] for r in rows], kind) for i, (_, kind, _) in enumerate(FIELDS[1:])
            ]
            yield pa.RecordBatch.from_arrays(columns, [name for name, _, _ in FIELDS])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, ", ".join(f"{n} {t}" for n, _, t in FIELDS))
