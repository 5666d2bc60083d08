"""Each corpus operator against a plain Python version on small rows.

All documents, people, credentials and chat turns here are made up.
"""

import hashlib
import itertools
import json
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinemetrics.llm import (
    decontamination,
    license_scan,
    line_repeats,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    reply_trees,
    secrets_scan,
    tokens,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, tokens string, stats string, kept string"


def docs_of(spark, texts, first=0):
    """Documents with columns whose names clash with those of the operators."""
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(r.randint(2, 8))) for _ in range(n))


ODD = [None, "", " \n\t ", "one", "One two, three.", "é ß 漢字 İ x", prose(1, 30_000), prose(2, 90), prose(2, 90)]


def test_token_table_round_trip(spark, scratch):
    definition = tokens.tokenizer_json()
    docs = docs_of(spark, ODD)
    for encoding in ("dictionary", "delta"):
        path = f"{scratch}/{encoding}"
        tokens.write_token_table(docs, path, definition, 1, metadata=("tokens", "kept"), encoding=encoding)
        got = {r.doc_id: r for r in tokens.read_token_table(spark, path).collect()}
        plain = tokens.WordTokenizer(definition).tokenizer
        start = 0
        for i, text in enumerate(ODD):
            want = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
            assert got[i].tokens == want and got[i].start == start and got[i].kept == "z"
            start += len(want)
        [name, *_] = [f for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
        row_group = pq.ParquetFile(f"{path}/{name}").metadata.row_group(0)
        used = {row_group.column(i).path_in_schema: row_group.column(i) for i in range(row_group.num_columns)}
        column = used["tokens.list.element"]
        assert ("DELTA_BINARY_PACKED" in column.encodings) == (encoding == "delta")
        assert used["doc_id"].has_column_index
    sums = tokens.with_checksums(tokens.read_token_table(spark, path).select("doc_id", "tokens")).collect()
    assert all(s.ids_crc32 == zlib.crc32(np.array(got[s.doc_id].tokens, "<u4").tobytes()) for s in sums)


def test_near_duplicates_match_brute_force(spark):
    base = prose(3, 200).split()
    texts = list(ODD)
    for k in range(60):
        r, copy = random.Random(k), list(base)
        for _ in range(r.randint(0, 12)):
            copy[r.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs_of(spark, texts), 85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_blocks_of_one_cluster_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    base = prose(4, 120).split()
    texts = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(40)]
    got = near_duplicates.near_duplicates(docs_of(spark, texts), 80).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_passages_keep_the_first(spark):
    passage, short = prose(5, 60), "Read more."
    texts = [f"{short}\nown a\n{passage}\nend", f"{short}\n{passage}\n\nown b", passage, None, "", f"{passage}\n{passage}x"]
    got = {r.doc_id: r.text for r in line_repeats.drop_repeats(docs_of(spark, texts)).collect()}
    assert got == {0: texts[0], 1: f"{short}\n\nown b", 2: "", 3: None, 4: "", 5: f"{passage}x"}


def test_quality_rules_separate_held_out_rows(spark):
    good = [prose(i, 60) for i in range(120)]
    bad = [" ".join(f"{w}***" for w in prose(1000 + i, 60).split()) for i in range(120)]
    docs = docs_of(spark, good + bad + ODD)
    labels = docs.where("doc_id < 240 and doc_id % 2 = 0").select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    rules = quality_rules.learn_rules(docs, labels)
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs, rules).collect()}
    unseen = [kept[i] == (i < 120) for i in range(1, 240, 2)]
    assert sum(unseen) >= 0.95 * len(unseen) and not kept[240] and kept[246]
    assert quality_rules.learn_rules(docs, labels.limit(0)) == []


def test_benchmark_passages_are_found(spark):
    item = prose(6, 40)
    edited = item.split()
    edited[20] = "other"
    texts = [f"{prose(7, 50)}\n{item}\n{prose(8, 50)}", f"{prose(9, 30)} {' '.join(edited)}", item.upper(), prose(10, 200), *ODD]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.benchmark_matches(docs_of(spark, texts), benchmark, 0.7).collect()}
    assert set(got) == {(0, 5), (1, 5), (2, 5)}
    assert (got[0, 5].start, got[0, 5].similarity) == (50, 1.0) and got[1, 5].similarity < 1


def test_best_branch_is_formatted_and_read_back(spark):
    marks = "</s>[INST] \\ <|end|> [/INST]"
    rows = [
        (1, 1, None, "user", marks, 1.0), (1, 2, 1, "assistant", "dull", 0.1), (1, 3, 1, "assistant", marks, 0.9),
        (1, 4, 3, "user", None, 0.8), (2, 1, 99, None, "alone", None),
    ]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, role string, text string, score double")
    df = reply_trees.conversations(messages).select(
        "tree", reply_trees.turns_of(F.col("formatted")).alias("turns"),
        reply_trees.masked_text(F.col("formatted"), F.col("loss")).alias("masked"),
    )
    got = {r.tree: r for r in df.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", marks), ("assistant", marks), ("user", "")]
    assert got[1].masked == marks and [tuple(t) for t in got[2].turns] == [("", "alone")]


def test_turns_without_a_conversation_id_are_kept(spark):
    # Made-up chat turns.
    rows = [(None, 1, "user", "hello"), (None, 2, "assistant", "good day"), (7, 1, "user", "hello"), (7, 2, "assistant", "good day")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r[1:] for r in reply_trees.conversation_digests(turns).collect()}
    assert set(got) == {None, 7} and got[None] == got[7] and got[7][0] == 2


def test_conversations_match_plain_python(spark):
    # Made-up chat turns: one long conversation, one with ties and repeated rows.
    rows = [(1, i, "assistant" if i % 2 else "user", f"turn {i} \\ <|end|>") for i in range(2000)]
    rows += [(2, 1, "user", "b"), (2, 1, "assistant", "a"), (2, 1, "user", "b"), (2, 2, None, None), (3, None, "assistant", "")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, tree string")
    got = {r.conv_id: r[1:5] for r in reply_trees.conversation_digests(turns).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for _, _, r, t in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))]
        masked = "".join(t for r, t in own if r == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in ("".join(f"{r}\n{t}\n" for r, t in own), masked)]
        assert got[conv] == (len(own), digests[0], len(masked), digests[1])
    assert reply_trees.conversation_digests(turns.limit(0)).count() == 0


def test_personal_data_model_on_held_out_lines():
    model = personal_data.ShapeTagger.train(personal_data.EXAMPLES)
    unseen = ["Call [phone|(415) 555-0199] now.", "Ask [email|eva.lund (at) example.net] first.", "In 1999 we had 4 cats.", "SSN [id|123-45-6789] here."]
    right = 0
    for line in unseen:
        words, gold = personal_data.read_example(line)
        right += model.decode([words])[0].tolist() == gold
    assert right >= 3


def test_personal_data_spans(spark):
    text = "é a.b@c.example.com, 10.0.0.1 and 300.1.1.1; 4111 1111 1111 1111 +1 (502) 555-0198"
    got = personal_data.find_personal_data(docs_of(spark, [text, None, ""])).orderBy("doc_id").collect()
    found = [(s.kind, text[s.start : s.end]) for s in got[0].spans if s.base]
    assert found[:2] == [("email", "a.b@c.example.com"), ("ip", "10.0.0.1")]
    assert got[1].spans == got[2].spans == []


def test_addresses_with_a_written_at_are_found(spark):
    # Made-up addresses; the lines hold no digit and no @.
    texts = ["Ask eva.lund (at) example.org first.", "Please mail info[at]example.org today.", "We met (at) noon in town."]
    got = personal_data.find_personal_data(docs_of(spark, texts)).orderBy("doc_id").collect()
    found = [[(s.kind, t[s.start : s.end]) for s in r.spans] for t, r in zip(texts, got)]
    assert found == [[("email", "eva.lund (at) example.org")], [("email", "info[at]example.org")], []]


def test_packing_is_complete_and_tight(spark):
    texts = [prose(i, random.Random(i).randint(1, 400)) for i in range(300)] + ODD
    rows = packing.pack_documents(docs_of(spark, texts).coalesce(1), tokens.tokenizer_json(), 0, 512, batch_pieces=100).collect()
    plain = tokens.WordTokenizer(tokens.tokenizer_json()).tokenizer
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(by_doc.setdefault(r.doc_id, []))
        by_doc[r.doc_id] += r.tokens
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(r.tokens)))
    assert all(by_doc[i] == [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts))
    for places in by_sequence.values():
        ends = [a + n for a, n in sorted(places)]
        assert [0, *ends[:-1]] == [a for a, _ in sorted(places)] and ends[-1] <= 512
    total = sum(map(len, by_doc.values()))
    assert len(by_sequence) <= 1.02 * total / 512 + 1


def test_lengths_apart_in_the_table_share_sequences(spark):
    long, short = ["a " * 10] * 200, ["a " * 8] * 200  # 11 and 9 ids with the end id
    docs = docs_of(spark, long).coalesce(1).union(docs_of(spark, short, 200).coalesce(1))
    rows = packing.pack_documents(docs, tokens.tokenizer_json(), 0, 20, batch_pieces=16).collect()
    places = {(r.sequence_id, i) for r in rows for i in range(r.offset, r.offset + len(r.tokens))}
    assert len(rows) == 400 and places == set(itertools.product(range(200), range(20)))


def test_packing_by_counts_holds_for_any_number_of_pieces():
    counts = np.zeros(2049, np.int64)
    counts[[1100, 900, 7]] = 10**9, 10**9, 5
    found = packing.sequence_patterns(counts, 2048)
    assert sum(found.values()) == 10**9 and max(map(sum, found)) <= 2048
    assert sum(n * p.count(7) for p, n in found.items()) == 5


def test_local_search_empties_a_sequence():
    lengths = np.array([6, 3, 5, 2, 4])  # one exchange, then one move
    bins = packing.dissolve([[0, 1], [2, 3], [4]], lengths, 10)
    assert len(bins) == 2 and sorted(p for b in bins for p in b) == list(range(5))


def test_secrets_follow_constants():
    text = 'KEY = "q8Zr7LmX2v"\nname = "Bob Smith"\ndb_passphrase = KEY\nauth_secret_value: "changeme"\n'
    found = secrets_scan.finder()(text)
    assert [text[s[1] : s[2]] for s in found if not s[3]] == ['"q8Zr7LmX2v"']


def test_license_rules_and_suppression():
    scan = license_scan.scanner()
    n, places, base, _, _, labels, _ = scan("Licensed under the GNU General Public License, version 3. All rights reserved.")
    assert (n, places, base) == (12, [4, 9], ["gpl", "reserved"]) and labels == ["gpl-3.0", "reserved"]
    assert scan("")[0] == 0 and 150 < len(license_scan.signature_rules())


def test_secret_names_take_any_literal():
    # Made-up credentials.
    text = 'db_passphrase = "correct horse battery staple"\npwd = "letmein"\nauth_note = "see the wiki"\npwd = "your password"\n'
    found = secrets_scan.finder()(text)
    assert [text[s[1] : s[2]] for s in found] == ['"correct horse battery staple"', '"letmein"']


@pytest.mark.parametrize("text, label", [
    (" * Redistribution and use in source and binary forms, with or without\n * modification, are permitted", "bsd"),
    ("# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee", "isc"),
    ("// Licensed under the Apache License,\n//\n// Version 2.0", "apache-2.0"),
    ("distributed under the GNU General\n   Public License, version 3", "gpl-3.0"),
    ("see the GPL v3", "gpl-3.0"),
    ("Copyright (c) 2001,\n2004", "copyright"),
])
def test_license_notices_wrap_over_lines(text, label):
    assert license_scan.scanner()(text)[5] == [label]


@pytest.mark.parametrize("operator", [
    lambda s, d: near_duplicates.near_duplicates(d), lambda s, d: line_repeats.drop_repeats(d),
    lambda s, d: quality_rules.judge(d, []), lambda s, d: personal_data.find_personal_data(d),
    lambda s, d: secrets_scan.find_secrets(d), lambda s, d: license_scan.find_licenses(d),
    lambda s, d: packing.pack_documents(d, json.dumps(json.loads(tokens.tokenizer_json())), 0),
    lambda s, d: decontamination.benchmark_matches(d, s.createDataFrame([(1, "a b c")], "item_id long, text string")),
])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark, docs_of(spark, [])).count() == 0
    null_id = spark.createDataFrame([(None, "a b c d e f", "", "", "")] * 2, SCHEMA)
    operator(spark, null_id).collect()


@pytest.mark.parametrize("text", [
    "pwd: string", 'pwd = os.environ["PWD_1"]', "passphrase = readPassphrase()", "self.passphrase = passphrase", "f(pwd=given_pwd)",
])
def test_expressions_are_no_secrets(text):
    assert secrets_scan.finder()(text) == []


@pytest.mark.parametrize("text, literal", [
    # Made-up credentials.
    ("run --pwd=hunter2abc now", "hunter2abc"), ("run --pwd=letmein now", "letmein"), ("a=1\nDB_PWD=letmein\n", "letmein"),
    ('pwd = """two\nlines of it"""', '"""two\nlines of it"""'), ("<pwd>letmein</pwd>", "letmein"),
    ('user = "x1"\nprivate_key = "ab" + user + "cdef"', '"ab" + user + "cdef"'), ("don't do it; pwd = 'let me in'", "'let me in'"),
])
def test_literals_are_read_in_any_syntax(text, literal):
    assert [text[s[1] : s[2]] for s in secrets_scan.finder()(text)] == [literal]


@pytest.mark.parametrize("text, labels", [
    ("MIT License\n\nCopyright", ["mit"]), ("The MIT License (MIT)\n", ["mit"]),
    ("                                 Apache License\n                           Version 2.0, January 2004", ["apache-2.0"]),
    ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["gpl-3.0"]),
    ("She studied at the MIT in Boston", []), ("The expat community grew", []), ("see MIT for more", []), ("MIT\nis a school", []),
])
def test_headings_count_and_prose_does_not(text, labels):
    assert license_scan.scanner()(text)[5] == labels


def test_long_texts_take_time_in_proportion():
    # Made-up settings and notices: about a megabyte each, with tens of thousands of spans.
    settings = "".join(f'password = "q8Zr7LmX2v{i}"\napp_pwd = "x9{i}yzw"\n' for i in range(20_000))
    notices = "".join(f"Licensed under the MIT license. Copyright (c) 2001\nnote {i}\n" for i in range(15_000))
    started = time.process_time()
    assert len(secrets_scan.finder()(settings)) == 40_000
    assert len(license_scan.scanner()(notices)[5]) == 30_000
    assert time.process_time() - started < 30


def test_overlapping_detections_keep_the_widest():
    r = random.Random(5)
    for _ in range(50):
        text = " ".join(r.choice(["licensed under the", "mit license", "the", "apache license", "version 2.0", "see", "gpl", "v3", "x,"]) for _ in range(30))
        rules = license_scan.signature_rules()
        found = [(x.priority, *m.span(), x.label, x.score) for x in rules for m in x.pattern.finditer(text)]
        found.sort(key=lambda d: (-d[0], d[1] - d[2], d[1], d[3]))
        kept = []
        for _, start, end, label, score in found:
            if not any(a <= start and end <= b for a, b, *_ in kept):
                kept.append((start, end, label, score))
        assert license_scan.detections(text, {"": [license_scan.Rule(x.label, x.priority, x.pattern, ("", ""), x.score) for x in rules]}) == sorted(kept)


def test_short_benchmark_items_are_found(spark):
    # Items under a shingle's length, inside and at the edges of longer documents.
    texts = ["one two three four five six seven", "zero one two", "two one", "a b", *ODD]
    benchmark = spark.createDataFrame([(1, "Two three"), (2, "seven"), (3, "a b"), (4, "one two three four five six")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start) for r in decontamination.benchmark_matches(docs_of(spark, texts), benchmark).collect()}
    assert got == {(0, 1, 1), (0, 2, 6), (3, 3, 0), (0, 4, 0)}
