"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.session import work_path

# The characters that separate words: space, tab, newline, vertical tab,
# form feed and carriage return.
BLANKS = "\\x20\\x09-\\x0D"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared work folder that no other run uses."""
    return work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str, **options: int | str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never repeats the steps before.  ``options`` are those of the writer.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text) of ``docs``; a null text counts as empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A to Z and leave all others as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """The runs of non-blank characters of a text, in order."""
    plain = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.filter(F.split(plain, " "), lambda word: word != "")
