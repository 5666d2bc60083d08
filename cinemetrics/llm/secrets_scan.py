"""Secrets in source and configuration text.

Fixed patterns find the common forms.  Beyond them, assignments are read as
name-literal pairs (``name = "literal"``, ``name: literal``, ``"name" => ...``,
``<name>literal</name>``); values that are expressions of a program are no literals;
names that stand for a literal assigned earlier are replaced by it, strings
joined by ``+`` count as one, and each literal is scored by how sensitive its
target name is.  Names that always stand for a secret take any literal but a
placeholder; for weaker names it must look random.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from cinemetrics.llm.spans import Span, Taken, find_spans

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A whole run of hexadecimal digits; runs under the minimum never match.
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

QUOTED = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
# Strings in three quotes, which may hold line breaks.
BLOCK = "|".join(rf"{q}{{3}}(?:[^{q}\\]|\\.|{q}(?!{q}{q}))*+{q}{{3}}" for q in "\"'")
NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
# What the lexer reads: an element <name>text</name>, or a name, a sign and a value.
# A value is text in quotes, perhaps joined to more, or a bare run of characters.
PAIR = re.compile(
    rf"<(?P<element>{NAME})>(?P<inner>[^<>\n]++)</(?P=element)>"
    rf"|(?P<option>--)?(?P<name>(?<![A-Za-z0-9_.]){NAME}|{QUOTED})(?P<sign>[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+)"
    rf"""(?P<value>(?s:{BLOCK})|{QUOTED}(?:[ \t]*+\+[ \t]*+(?:{QUOTED}|{NAME}))*+|[^\s"',;(){{}}\[\]<>]++(?P<more>[(\[{{]?+))"""
)
PART = re.compile(rf"(?s:{BLOCK})|{QUOTED}|{NAME}")
# Only texts that hold one of these can name a secret.
HINT = re.compile(r"(?i)pass|pwd|secret|token|key|credential|auth|bearer|signature|salt")

# How sensitive a word of a target name is.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7,
    "secret": 1.0, "token": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8, "signature": 0.5,
    "key": 0.5, "salt": 0.5,
}
PLACEHOLDER = re.compile(
    r"(?i)^(?:x+|\*+|\.+|<.*>|\$\{.*\}|\{\{.*\}\}|%\(.*\).|changeme|change_me|example|placeholder|todo|none|null|true|false|your[-_ ].*)$"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
MIN_SCORE = 0.5
MIN_LITERAL = 6


def name_weight(name: str) -> float:
    """Weight of the most sensitive word, or pair of words, of a name."""
    words = [w.lower() for w in NAME_WORD.findall(name)]
    joined = [a + b for a, b in zip(words, words[1:])]
    return max((SENSITIVE.get(w, 0.0) for w in words + joined), default=0.0)


def literal_score(name: str, literal: str) -> float:
    """How surely a literal given to a name is a secret; 0 for short ones and placeholders."""
    weight = name_weight(name)
    if not weight or len(literal) < MIN_LITERAL or PLACEHOLDER.match(literal):
        return 0.0
    return weight if weight == 1.0 else weight * randomness(literal)


def randomness(literal: str) -> float:
    """Near 1 for literals that look random, 0 for prose."""
    if " " in literal:
        return 0.0
    n = len(literal)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    kinds = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 3.5) * (1.0 if kinds > 1 else 0.6)


def unquoted(part: str) -> str:
    return part[3:-3] if part[:3] in ('"""', "'''") and len(part) > 5 else part[1:-1]


def joined(value: str, constants: dict[str, tuple[str, int, int]]) -> str:
    """The literal of a quoted value; names joined to it are replaced."""
    return "".join(unquoted(p) if p[0] in "\"'" else constants.get(p, ("",))[0] for p in PART.findall(value))


def bare_literal(m: re.Match, text: str) -> bool:
    """Whether a value without quotes is text and not an expression of a program.

    Options (``--name=value``) and settings (``NAME=value`` at the start of a line)
    take any; elsewhere calls, look-ups and plain names are expressions.
    """
    if m["more"]:
        return False
    setting = m["sign"] == "=" and m["name"].isupper() and (m.start() == 0 or text[m.start() - 1] == "\n")
    return bool(m["option"] or setting or any(c.isdigit() for c in m["value"]))


def assigned_literals(text: str) -> list[tuple[int, int, float]]:
    """(start, end, score) of the literals given to sensitive names.

    Where the value is the name of a constant, the place is that of its literal.
    """
    found: dict[tuple[int, int], float] = {}
    constants: dict[str, tuple[str, int, int]] = {}
    for m in PAIR.finditer(text):
        if m["element"]:
            name, given = m["element"], (m["inner"].strip(), *m.span("inner"))
        else:
            name, value = m["name"].strip("\"'"), m["value"]
            if value[0] in "\"'":
                given = (joined(value, constants), *m.span("value"))
            elif value in constants:
                given = constants[value]
            elif bare_literal(m, text):
                given = (value, *m.span("value"))
            else:
                constants.pop(name, None)
                continue
        literal, start, end = constants[name] = given
        score = literal_score(name, literal)
        if score >= MIN_SCORE:
            found[start, end] = max(score, found.get((start, end), 0.0))
    return [(start, end, round(score, 3)) for (start, end), score in found.items()]


def finder() -> Callable[[str], list[Span]]:
    def find(text: str) -> list[Span]:
        spans: list[Span] = []
        if "=" in text or ":" in text:
            spans += [("assign", *m.span(), True, 1.0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
        if "AKIA" in text:
            spans += [("access", *m.span(), True, 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        spans += [("hex", *m.span(), True, 1.0) for m in HEX.finditer(text)]
        if HINT.search(text):
            base = Taken(spans)
            spans += [("literal", a, b, False, s) for a, b, s in assigned_literals(text) if base.free(a, b)]
        order = (*KINDS, "literal")
        return sorted(spans, key=lambda s: (s[1], order.index(s[0])))

    return find


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row: secrets by start, then kind.

    Kinds: ``assign``, ``access`` and ``hex`` come from fixed patterns,
    ``literal`` from assignments to sensitive names and never overlaps them.
    A null text is empty and has no spans; repeated rows give repeated rows;
    null ids are kept; other columns are not used; no rows give no rows.
    """
    return find_spans(docs, finder, id_col, text_col)
