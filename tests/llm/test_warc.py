"""Archives are read back whole, whatever their payloads hold and however they are split."""

import hashlib
import os

import pytest

from cinemetrics.llm import warc

DATE = "2024-05-01T12:00:00Z"
NESTED = "text\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"


def write(spark, rows, path, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, value string")
    warc.write_archives(pages.coalesce(1), path, DATE, **options)


@pytest.mark.parametrize("split", ["128m", "5k"])
def test_pages_come_back_from_split_archives(spark, scratch, split):
    copy = "same page " * 20
    bodies = [copy, "é漢" * 99, None, "", NESTED, copy, NESTED + "\r\n\r\n", "\nWARC/1.", f"{NESTED}\nWARC/1.0\n", "short", "short", copy]
    bodies += [f"{i} " * i for i in range(60)]
    rows = [(i, "http://x.example/\nWARC/1.1 a" if i % 2 else None, b, "x") for i, b in enumerate(bodies)]
    write(spark, rows[::-1], f"{scratch}/a")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = {r.page_id: r[1:] for r in warc.page_records(warc.read_archives(spark, f"{scratch}/a")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        of = first.setdefault(data, i) if len(data) >= 100 else i
        kind = ("response", None) if of == i else ("revisit", of)
        assert got.pop(i) == (len(data), hashlib.sha256(data).hexdigest(), *kind)
    assert not got


def test_archives_hold_standard_records(spark, scratch):
    write(spark, [(7, "http://x.example/a b", "<p>hé</p>", "")], f"{scratch}/a")
    [name] = [f for f in os.listdir(f"{scratch}/a") if f.startswith("part")]
    with open(f"{scratch}/a/{name}", "rb") as f:
        header, http, body = f.read().removesuffix(b"\r\n\r\n").split(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and body == "<p>hé</p>".encode()
    assert int(header.rpartition(b": ")[2]) == len(http) + 4 + len(body)


def test_reading_stops_where_a_length_is_wrong(spark, scratch):
    # Deliberately broken archives, made up for the test.
    record = "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:{}>\r\nContent-Length: {}\r\n\r\nbody\r\n\r\n"
    files = {
        "good": record.format("a", 4) + record.format("b", 4), "long": record.format("c", 5) + record.format("d", 4),
        "junk": "no record", "late": "x\r\n" + record.format("e", 4), "empty": "",
    }
    os.makedirs(f"{scratch}/b")
    for name, text in files.items():
        with open(f"{scratch}/b/{name}", "w", newline="") as f:
            f.write(text)
    got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, f"{scratch}/b").collect()}
    assert {k: v for k, v in got.items() if k != "<urn:c>"} == {"<urn:a>": b"body", "<urn:b>": b"body"}


def test_no_pages_and_pages_without_an_id(spark, scratch):
    write(spark, [], f"{scratch}/a")
    assert warc.page_records(warc.read_archives(spark, f"{scratch}/a")).count() == 0
    write(spark, [(None, None, "a" * 200, ""), (None, None, "a" * 200, ""), (3, None, "a" * 200, ""), (3, None, "a" * 200, "")], f"{scratch}/b")
    got = warc.page_records(warc.read_archives(spark, f"{scratch}/b")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type) for r in got) == [(0, 200, "response")] * 2 + [(3, 200, "response")] * 2
