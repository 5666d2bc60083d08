"""Erasing users from stored Parquet tables.

Parquet files cannot be edited.  The files that hold rows of listed users are
found first; their other rows are written to new files of the same table, and
the old files are deleted.  Files without such rows are never rewritten, so
erasing a few users from a table clustered by user touches a few buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class StoredTable:
    path: str
    schema: T.StructType
    partition: str | None = None

    def read(self, spark: SparkSession, *files: str) -> DataFrame:
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*(files or [self.path]))


def erase(spark: SparkSession, table: StoredTable, users: DataFrame, key: str = "user_id") -> tuple[int, int]:
    """Remove every row of the users listed in the first column of ``users``.

    Returns (rows removed, rows left).  The table must be one that the caller
    made in this run, since its files are deleted; no one else may write to it
    meanwhile.  After a crash make the table afresh: rows that stay may be stored
    twice.  Repeated ids count once; null and unknown ids change nothing, and rows
    without a user stay.
    """
    listed = users.select(F.col(users.columns[0]).cast("long").alias(key)).dropna().distinct()
    hits = (
        table.read(spark).select(key, F.col("_metadata.file_path").alias("file"))
        .join(listed, key, "left_semi").groupBy("file").count().collect()
    )
    if hits:
        jvm = spark._jvm
        files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["file"])) for row in hits]
        kept = table.read(spark, *(f.toString() for f in files)).join(listed, key, "left_anti").select(*table.schema.names)
        writer = kept.write.mode("append")
        (writer.partitionBy(table.partition) if table.partition else writer).parquet(table.path)
        store = files[0].getFileSystem(spark._jsc.hadoopConfiguration())
        for file in files:
            if not store.delete(file, False):
                raise OSError(f"{file} still holds erased rows")
        spark.catalog.refreshByPath(table.path)
    return sum(row["count"] for row in hits), table.read(spark).count()
