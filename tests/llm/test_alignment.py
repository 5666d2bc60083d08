"""Token alignment against plain Python over the whole id lists."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cinemetrics.llm import alignment
from cinemetrics.llm.tokens import tokenizer_json

BYTE_LEVEL = "byte_bpe_50k.json"
TEXTS = [
    None, "", "a", "  two  spaces ", "\n\nx y\n z", "<|endoftext|> </s> <unk>", "漢字 かな 한국어", "not▁a space", "é́   x", "x\x00y",
    "😀 👩‍👩‍👧", "a" * 5000, "ab " * 3000, " lead", "trail ", "　 x", "The end. The end.\nThe antidisestablishmentarianism!", "x\r\ny", "\n", " ",
]


def plain(texts):
    """(n_a, n_b, groups, links) of each text."""
    folder = os.environ["TOKENIZER_DIR"]
    a_coder = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL))
    a_coder.encode_special_tokens = True
    b_coder = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def b_bytes(i):
        piece = b_coder.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_coder.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = a_coder.encode(f" {text}", add_special_tokens=False)
        parts = [[bytes(letters[c] for c in t) for t in a.tokens], [b_bytes(i) for i in b_coder.encode(text or "")]]
        ids = [a.ids, b_coder.encode(text or "")]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            yield 0, 0, [], Counter()
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        groups, links, at = [], Counter(), [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = [e.index(end) + 1 for e in ends]
            group = [i[x:y] for i, x, y in zip(ids, at, to)]
            groups.append("|".join(",".join(map(str, side)) for side in group))
            links.update((x, y) for x in group[0] for y in group[1])
            at = to
        yield len(ids[0]), len(ids[1]), groups, links


def test_every_column_matches_plain_python(spark):
    r = random.Random(1)
    texts = TEXTS * 2 + ["".join(r.choice("ab é.,\n1Z漢") for _ in range(r.randrange(60))) for _ in range(200)]
    want = list(plain(texts))
    held = Counter(pair for *_, links in want for pair in links)
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {x.doc_id: x for x in alignment.align_tokenizers(docs, tokenizer_json(name=BYTE_LEVEL), alignment.piece_model()).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert got[i][1:] == (
            n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == most[p[0]]),
            sum(n * held[p] for p, n in links.items()), digest,
        ), texts[i]


def test_groups_of_any_shape():
    r = random.Random(2)
    for _ in range(300):
        last = r.randrange(1, 200)
        a, b = (np.array(sorted({*r.sample(range(1, last + 1), r.randrange(last)), last})) for _ in "ab")
        if r.random() < 0.5:  # mostly one to one
            b = np.array(sorted({*a.tolist()} ^ {*r.sample(range(1, last), min(3, last - 1))}))
        both = np.intersect1d(a, b)
        ends = alignment.group_ends(a, b)
        assert ends[0].tolist() == (np.searchsorted(a, both) + 1).tolist() and ends[1].tolist() == (np.searchsorted(b, both) + 1).tolist()


def test_links_of_a_large_group_are_counted_whole():
    a, b = np.array([1, 2] * 40_000), np.array([5] * 70_000)
    one = np.array([0])
    _, pairs, times = alignment.linked_pairs(a, b, np.array([len(a)]), np.array([len(b)]), one)
    total = Counter()
    for pair, n in zip(pairs.tolist(), times.tolist()):
        total[pair] += n
        assert n < 1 << alignment.TIMES_BITS
    assert total == {1 << 32 | 5: 40_000 * 70_000, 2 << 32 | 5: 40_000 * 70_000}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, tokenizer_json(name=BYTE_LEVEL), alignment.piece_model()).count() == 0


def test_blocks_reach_a_task_one_at_a_time(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs, tokenizer_json(name=BYTE_LEVEL), alignment.piece_model())
    assert "FlatMapCoGroupsInArrow" in rows._jdf.queryExecution().toString()


def test_texts_encoded_in_a_row_keep_their_own_ids():
    coder = alignment.PairedTokenizers(tokenizer_json(name=BYTE_LEVEL), alignment.piece_model())
    spaced = [f" {text or ''}" for text in TEXTS] * 30
    lists = coder.encode_joined(spaced, np.array([len(text.encode()) for text in spaced]))
    want = [one.ids for one in coder.a.encode_batch(spaced, add_special_tokens=False)]
    assert lists.lengths.tolist() == [len(ids) for ids in want]
    assert lists.values.tolist() == [i for ids in want for i in ids]
