"""Web pages as WARC archives, written and read with Spark's text source.

An archive is plain text to Spark: a record is written as one value and ended by
the blank lines that the format asks for, and archives are split wherever a line
begins with the format's magic.  Each piece is a candidate record.  Its header
says where the next record begins, which gives a chain of offsets.  Payloads may
hold the magic as well, so only records that the chain reaches from the start of
the file are real; pointer jumping follows the chain, doubling its stride each
round.  Everything else goes back to the payload it was cut from.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetrics.llm.rows import stored

MAGIC = "WARC/1."
BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def page_of(record: Column) -> Column:
    """The page id that a record id names, or null."""
    return F.regexp_extract(record, r"<urn:page:(-?[0-9]+)>", 1).try_cast("long")


def first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, response) of pages whose payload an earlier page has, by id."""
    digests = stored(
        pages.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull())
        .select("page_id", F.sha2("payload", 256).alias("digest")),
        "digests",
    )
    first = digests.groupBy("digest").agg(F.min("page_id").alias("response"), F.max("page_id").alias("last"))
    return stored(
        digests.join(first.where("response < last"), "digest").where("page_id > response").select("page_id", "response").distinct(),
        "copies",
    )


def write_archives(
    pages: DataFrame,
    path: str,
    date: str,
    min_revisit_bytes: int = 100,
    records_per_file: int = 100_000,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> None:
    """Write a WARC record for every page into archives in the folder ``path``.

    ``date`` is the time of capture, as in 2024-05-01T12:00:00Z.  Of pages with
    equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest id is written as a response and the others as revisits, which name
    it and hold no payload.

    A null payload is empty; a null URL gives a record without one; blanks and
    control characters in URLs are left out.  A page without an id is a response.
    Rows that repeat an id are written as often as they come.  Other columns are
    not used; no rows give a folder without records.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7F]", "").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    )
    first = F.col("response").isNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload"), F.lit(BLANK_LINE)
    )
    content = F.when(first, F.concat(http, "payload")).otherwise(http)
    header = F.concat_ws(
        "\r\n",
        F.lit(MAGIC + "1"),
        F.concat(F.lit("WARC-Type: "), F.when(first, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.sha2("payload", 256)),
        F.when(~first, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), record_id(F.col("response")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("content")),
    )
    (
        rows.join(first_copies(rows, min_revisit_bytes), "page_id", "left")
        .withColumn("content", content)
        .select(F.concat(header, F.lit(BLANK_LINE), "content").alias("value"))
        .write.option("lineSep", BLANK_LINE).option("maxRecordsPerFile", records_per_file).text(path)
    )


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of the archives that begins with the magic, which is left out.

    Columns: file, block (where the task's part of the file begins), before
    (bytes of that part before the piece), value, and reach: the bytes from the
    magic to the next record, null where no header is found.
    """
    pieces = spark.read.text(path, lineSep="\n" + MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = None, 0
        for batch in batches:
            starts = []
            for file, block, size in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "size"))):
                if (file, block) != part:
                    part, before = (file, block), 0
                starts.append(before)
                before += size + len(MAGIC) + 1
            yield batch.append_column("before", pa.array(starts, pa.int64()))

    placed = pieces.withColumn("size", F.octet_length("value").cast("long")).mapInArrow(
        place, "file string, block long, value string, size long, before long"
    )
    # The first piece of a file has no line before its magic.
    start = (F.col("block") == 0) & (F.col("before") == 0)
    begun = F.when(start & F.startswith("value", F.lit(MAGIC)), F.substring("value", len(MAGIC) + 1, 1 << 30)).when(~start, F.col("value"))
    header = F.substring_index("begun", BLANK_LINE, 1)
    length = F.regexp_extract(header, r"(?i)\r\ncontent-length:[ \t]*([0-9]+)", 1).try_cast("long")
    reach = len(MAGIC) + F.octet_length(header) + 2 * len(BLANK_LINE) + length
    return placed.withColumn("begun", begun).select(
        "file", "block", "before", "size", F.coalesce("begun", "value").alias("value"),
        F.when(F.octet_length(header) < F.octet_length("begun"), reach).alias("reach"),
    )


def reached(links: DataFrame) -> DataFrame:
    """(file, offset) of the records that the chain from offset 0 reaches.

    ``links`` has file, offset and next.  A round adds the records as far ahead
    as all before have come, and doubles the stride of every link.
    """
    known = links.select("file", "offset")
    ahead = stored(links.join(known.withColumnRenamed("offset", "next"), ["file", "next"]).select("file", "offset", "next"), "links")
    found = [stored(known.where("offset = 0"), "reached")]
    while not ahead.isEmpty():
        seen = found[0] if len(found) == 1 else stored(found[0].union(found[1]), "reached")
        found = [seen, stored(seen.join(ahead, ["file", "offset"]).select("file", F.col("next").alias("offset")), "reached")]
        beyond = ahead.select("file", F.col("offset").alias("next"), F.col("next").alias("beyond"))
        ahead = stored(ahead.join(beyond, ["file", "next"]).select("file", "offset", F.col("beyond").alias("next")), "links")
    return found[0] if len(found) == 1 else found[0].union(found[1])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC archives, in any number of tasks per file.

    Returns file, type, record_id, uri, refers_to, payload_digest (as the header
    states them, null where it does not) and payload (binary): the content of the
    record, without its HTTP header if it has one.

    Records end where a header is broken or lies about its length; what follows
    in that file is not read.  A file that does not begin with a record, and an
    empty one, has none.
    """
    pieces = stored(candidates(spark, path), "pieces", compression="zstd")
    place = ["file", "block", "before"]
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(MAGIC) + 1).alias("held"))
    bases = parts.select("file", "block", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    # A piece begins after its magic, and the first of a file with it.
    offset = F.greatest(F.col("base") + F.col("before") - len(MAGIC), F.lit(0))
    marks = stored(pieces.select(*place, "reach").join(bases, ["file", "block"]).withColumn("offset", offset), "marks")
    real = reached(marks.where("reach is not null").select("file", "offset", (F.col("offset") + F.col("reach")).alias("next")))
    known = marks.join(real.withColumn("real", F.lit(True)), ["file", "offset"], "left")
    # Every other piece belongs to the last real record before it.
    last = F.last(F.when(F.col("real"), F.struct("block", "before", (F.col("offset") + F.col("reach")).alias("end"))), True)
    strays = stored(
        known.withColumn("of", last.over(Window.partitionBy("file").orderBy("offset", "block", "before")))
        .where("real is null").select(*place, "offset", "of"),
        "strays",
    )
    rest = stored(
        pieces.select(*place, "value").join(strays.where("offset < of.end"), place)
        .groupBy("file", F.col("of.block").alias("block"), F.col("of.before").alias("before"))
        .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("cut"))
        .select(*place, F.array_join(F.transform("cut", lambda c: F.concat(F.lit("\n" + MAGIC), c["value"])), "").alias("rest")),
        "cut-payloads",
    )
    whole = pieces.join(strays.select(*place), place, "left_anti").join(rest, place, "left").select(
        "file", F.concat("value", F.coalesce("rest", F.lit(""))).alias("value")
    )
    return whole.withColumn("header", F.substring_index("value", BLANK_LINE, 1)).select(
        "file", *(_field(name).alias(c) for c, name in FIELDS.items()), _payload().alias("payload")
    )


FIELDS = {
    "type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _payload() -> Column:
    length = F.regexp_extract("header", r"(?i)\r\ncontent-length:[ \t]*([0-9]+)", 1).cast("int")
    after = F.octet_length("header") + len(BLANK_LINE) + 1
    content = F.substr(F.col("value").cast("binary"), after, length)
    http = F.regexp_like("header", F.lit(r"(?i)\r\ncontent-type:[ \t]*application/http"))
    head = F.octet_length(F.substring_index(content.cast("string"), BLANK_LINE, 1)) + len(BLANK_LINE) + 1
    return F.when(http, F.substr(content, head)).otherwise(content)


def page_records(records: DataFrame) -> DataFrame:
    """What the archives say of each page, revisits with the payload they name.

    Returns page_id, payload_bytes, payload_digest (SHA-256 of the payload read),
    record_type and refers_to (a page id, null for a response).  A revisit whose
    response is missing has a null size and digest.
    """
    read = stored(
        records.select(
            page_of(F.col("record_id")).alias("page_id"), F.octet_length("payload").cast("long").alias("bytes"),
            F.sha2("payload", 256).alias("digest"), F.col("type").alias("record_type"), page_of(F.col("refers_to")).alias("refers_to"),
        ),
        "records",
    )
    named = read.where("record_type = 'response' and page_id is not null").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.first("bytes").alias("payload_bytes"), F.first("digest").alias("payload_digest")
    )
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    revisit = F.coalesce(F.col("record_type") == "revisit", F.lit(False))
    own = read.where(~revisit).withColumnsRenamed({"bytes": "payload_bytes", "digest": "payload_digest"})
    resolved = read.where(revisit).drop("bytes", "digest").join(named, "refers_to", "left")
    return own.select(*columns).union(resolved.select(*columns))
