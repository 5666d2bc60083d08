"""Repeated passages against a plain Python version, on texts made up for the test."""

import random
import time

import pytest

from cinemetrics.llm.line_repeats import drop_repeats, selected_places

WORDS = 12


def brute_force(texts, least):
    """Every run of lines with ``least`` words is looked up in all earlier runs."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        lines = text.split("\n")
        solid = [i for i, line in enumerate(lines) if line.split()]
        runs = []
        for a in range(len(solid)):
            for b in range(a, len(solid)):
                if sum(len(lines[i].split()) for i in solid[a : b + 1]) >= least:
                    runs.append((a, b, tuple(lines[i] for i in solid[a : b + 1])))
        gone = set()
        for a, b, run in runs:
            if run in seen or any(other == run and end < a for _, end, other in runs):
                gone.update(range(solid[a], solid[b] + 1))
        seen.update(run for _, _, run in runs)
        out.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return out


def table(spark, texts):
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lines_removed int, first string")


def test_random_texts_match_brute_force(spark):
    r = random.Random(11)
    lines = [" ".join(r.choice("abcdefg") for _ in range(n)) for n in (1, 1, 2, 3, 3, 4, 5, 7, 11, 12, 15)] + ["", " \t"]
    passages = [[r.choice(lines) for _ in range(r.randint(2, 9))] for _ in range(12)]
    texts = [None, ""]
    for _ in range(250):
        parts = [r.choice(passages) if r.random() < 0.6 else [r.choice(lines)] for _ in range(r.randint(1, 5))]
        texts.append("\n".join(line for part in parts for line in part))
    got = drop_repeats(table(spark, texts), WORDS).orderBy("doc_id").collect()
    want = brute_force(texts, WORDS)
    assert [g.text for g in got] == want
    assert sum(t != w for t, w in zip(texts, want)) > 50
    assert all((g.lines_removed > 0) == (t != w) for g, t, w in zip(got, texts, want))


def test_a_text_of_equal_lines_keeps_one_occurrence(spark):
    line = "one two three four five six seven eight nine ten"
    [row] = drop_repeats(table(spark, ["\n".join([line] * 12)])).collect()
    assert row.text == "\n".join([line] * 5) and row.lines_removed == 7


def test_fewer_places_than_lines_are_selected(spark):
    r = random.Random(5)
    text = "\n".join(" ".join(str(r.random()) for _ in range(5)) for _ in range(1000))
    [row] = selected_places(table(spark, [text]), 50).collect()
    assert 100 < len(row.places) < 300
    assert len({(w.first, w.last) for p in row.places for w in p.windows}) == sum(len(p.windows) for p in row.places)


@pytest.mark.parametrize("same_text", [True, False])
def test_rows_that_repeat_an_id(spark, same_text):
    passage = "\n".join("abcdefghijkl")
    texts = [passage, passage if same_text else f"{passage}\nend"]
    rows = [(1, t) for t in texts] + [(None, passage), (2, passage)]
    got = drop_repeats(spark.createDataFrame(rows, "doc_id long, text string"), WORDS).collect()
    by_id = {i: sorted(g.text for g in got if g.doc_id == i) for i in (1, 2, None)}
    assert by_id[2] == [""] and by_id[None] == [passage]
    if same_text:
        assert by_id[1] == texts
    else:
        assert by_id[1] in (sorted([passage, "end"]), sorted(["", f"{passage}\nend"]))


def test_long_texts_take_time_in_proportion(spark):
    def seconds(n):
        text = "\n".join(f"w{i % (n // 2)} x y" for i in range(n))
        start = time.perf_counter()
        [row] = drop_repeats(table(spark, [text])).collect()
        assert row.lines_removed == n - n // 2
        return time.perf_counter() - start

    seconds(2_000)
    assert seconds(160_000) < 8 * seconds(40_000) + 2
