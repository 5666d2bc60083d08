"""Stored layouts clustered by a hash of a key, and lookups that prune them.

Spark has no index; the equivalent here is a Parquet table partitioned by
``bucket = pmod(xxhash64(key), n)``.  Every row of one key sits in one
bucket folder, so a lookup folds the bucket of a literal key at planning
time and the scan reads that single partition.  Inside a bucket, files are
sorted by the key, so Parquet row-group statistics skip most of the
remaining data too.  The key name, ``n`` and the schema are stored beside the data in a
``_layout`` folder (names starting with ``_`` are ignored by data readers).
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYOUT_DIR = "_layout"
BUCKET = "bucket"
# Stored bytes of input for each task, which sorts or counts its rows in memory.
TASK_BYTES = 8 << 20
MAX_TASKS = 20_000


def bucket_of(key: Column | str, n: int) -> Column:
    """Bucket number in ``0 .. n - 1`` of a BIGINT key.

    The key is cast to BIGINT first: ``xxhash64`` of an INT and of a BIGINT
    differ, and a lookup value of the wrong type would pick the wrong bucket.
    """
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k.cast("long")), F.lit(n)).cast("int")


def tasks_for(df: DataFrame) -> int:
    """Tasks among which the rows of ``df`` fit in memory; 0 if their size is unknown."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    # Spark states a huge size for rows that come from no file.
    return min(size // TASK_BYTES + 1, MAX_TASKS) if size < 1 << 50 else 0


def dealt(rows: DataFrame, source: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt out by ``columns`` to a number of tasks that grows with ``source``.

    So a task holds about as many rows of a large table as of a small one.
    """
    tasks = tasks_for(source)
    return rows.repartition(*([max(tasks, rows.sparkSession.sparkContext.defaultParallelism)] if tasks else []), *columns)


def write_clustered(
    df: DataFrame, path: str, key: str = "user_id", n: int = 64, spread: str | None = None
) -> None:
    """Write ``df`` partitioned by the hash bucket of ``key``; overwrite.

    Range partitioning on (bucket, key[, spread]) gives each writing task a
    contiguous run of keys, so files stay few and sorted; the ``spread``
    column lets Spark split a single very large key over several tasks
    (they write different files into the same bucket folder).  The number of
    tasks grows with the table, so that none has to sort more than fits in memory.
    """
    spark = df.sparkSession
    out = df.withColumn(BUCKET, bucket_of(key, n))
    range_cols = [BUCKET, key] + ([spread] if spread else [])
    tasks = tasks_for(df)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        out.repartitionByRange(*([tasks] if tasks > usual else []), *range_cols)
        .sortWithinPartitions(BUCKET, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    spark.catalog.refreshByPath(path)
    meta = spark.createDataFrame(
        [(key, n, out.select(*df.columns, BUCKET).schema.json())], "key string, buckets int, columns string"
    )
    meta.coalesce(1).write.mode("overwrite").json(posixpath.join(path, LAYOUT_DIR))
    spark.catalog.refreshByPath(path)


def description(spark: SparkSession, path: str) -> tuple[str, int, T.StructType]:
    """(key name, bucket count, schema) stored with a clustered table.

    Read on every use, since another process may have rewritten the table.  It is
    one line of text, so the driver reads it without starting a job.
    """
    parts = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, LAYOUT_DIR, "part-*"))
    store = parts.getFileSystem(spark._jsc.hadoopConfiguration())
    for part in store.globStatus(parts) or []:
        stream = store.open(part.getPath())
        try:
            line = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if line.strip():
            row = json.loads(line)
            return row["key"], int(row["buckets"]), T.StructType.fromJson(json.loads(row["columns"]))
    raise ValueError(f"{path} holds no layout description")


def layout_of(spark: SparkSession, path: str) -> tuple[str, int]:
    """(key name, bucket count) of a clustered table."""
    return description(spark, path)[:2]


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The whole table; its stored schema makes an empty one readable too."""
    return spark.read.schema(description(spark, path)[2]).parquet(path)


def lookup(spark: SparkSession, path: str, value: int) -> DataFrame:
    """Rows of one key from a clustered table, reading only its bucket.

    The bucket is worked out on the driver, so only its folder is listed.  Inside
    it, files are sorted by the key, so the pushed equality filter skips row groups
    that cannot hold it.  No rows if the key is absent.
    """
    key, n, schema = description(spark, path)
    # The same function as in bucket_of, with the seed that Spark gives it.
    bucket = spark._jvm.org.apache.spark.sql.catalyst.expressions.XXH64(42).hashLong(value) % n
    folder = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, f"{BUCKET}={bucket}"))
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).option("basePath", path).parquet(folder.toString())
    return table.where((F.col(BUCKET) == bucket) & (F.col(key) == F.lit(value).cast("long")))


def lookup_many(spark: SparkSession, path: str, values: DataFrame) -> DataFrame:
    """Rows of every key in ``values`` (one column), reading only their buckets.

    The buckets of the listed keys are at most ``n`` numbers, so they are
    brought to the driver and become a partition filter; the keys
    themselves stay distributed and are matched with a semi join.
    """
    key, n = layout_of(spark, path)
    wanted = values.select(F.col(values.columns[0]).cast("long").alias(key)).where(
        F.col(key).isNotNull()
    ).distinct()
    buckets = [r[0] for r in wanted.select(bucket_of(key, n)).distinct().collect()]
    table = read_clustered(spark, path).where(F.col(BUCKET).isin(buckets))
    return table.join(wanted.withColumn(BUCKET, bucket_of(key, n)), [BUCKET, key], "left_semi")
