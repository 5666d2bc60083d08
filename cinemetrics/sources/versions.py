"""Stored tables that are replaced as a whole, without a moment of loss.

Each write makes a new folder ``version=<n>`` beside the earlier ones.  It
counts once Spark has marked it complete, so a crash leaves the last complete
version as it was, and a reader that has begun keeps its files.  Earlier
versions stay until they are removed by whoever keeps the store.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession


def complete_versions(spark: SparkSession, path: str, last: str = "") -> list[int]:
    """Numbers of the complete versions, oldest first.

    ``last`` names the folder that is written last in each, if there are several.
    """
    marks = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "version=*", last, "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(re.search(r"version=(\d+)(?!.*version=)", f.getPath().toString())[1]) for f in found)


def version_path(path: str, number: int) -> str:
    return posixpath.join(path, f"version={number}")


def replace_table(df: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Store ``df`` as the newest version of the table at ``path``; returns it as stored."""
    spark = df.sparkSession
    target = version_path(path, max(complete_versions(spark, path), default=0) + 1)
    # An incomplete try under the same number is overwritten.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition) if partition else writer).parquet(target)
    return spark.read.schema(df.schema).parquet(target)
