"""Source divergence against plain Python with whole numbers."""

import random
import re
from collections import Counter, defaultdict

import pytest

from cinemetrics.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, value long, term string"


def plain(rows, min_docs, top):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", a or "", s or "") for t, a, s, *_ in rows):
        terms = TERM.findall("".join(c.lower() if c.isascii() else c for c in text))
        groups.add((lang, source))
        docs[lang].update(set(terms))
        counts[lang].update(terms)
        counts[lang, source].update(terms)
    out = set()
    for lang, source in groups:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)

        def p(key):
            total = sum(counts[key][t] for t in kept)
            return {t: 1 + 10**9 * (counts[key][t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = p((lang, source)), p(lang)
        pairs = [(-sum(abs(own[t] - other[t]) for t in kept), s) for a, s in groups if a == lang and s != source for other in [p((lang, s))]]
        terms = [(whole[t] - own[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("seed", range(2))
def test_matches_plain_python(spark, monkeypatch, seed):
    monkeypatch.setattr(divergence, "TABLE_VALUES", 20)
    r = random.Random(seed)
    words = ["the", "The,", "end.", "x1y", "é", "É", "漢字", "a-b", "😀", "don't", " b", "--", "the-the", "end", "zz"]
    rows = [
        (" ".join(r.choice(words[: r.randrange(1, 16)]) for _ in range(r.randrange(12))), r.choice(["en", "de", None, "fr"]), r.choice("abc"), 1, "x")
        for _ in range(150)
    ]
    rows += [(None, "en", None, 1, ""), ("", "alone", "a", 1, ""), ("rare", "rare", "a", 1, ""), ("word", "rare", "b", 1, ""), ("the\tend\r\nthe", "en", "a", 1, "")]
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=6, top=3).collect()
    assert len(got) == len(set(got)) and {tuple(x) for x in got} == plain(rows, 6, 3)


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_blocks_reach_a_task_one_at_a_time(spark):
    blocks = divergence.chunk_blocks(spark.createDataFrame([("a b", "en", "x")], "text string, lang string, source string"))
    assert "FlatMapCoGroupsInArrow" in divergence.term_counts(blocks, 1)._jdf.queryExecution().toString()
