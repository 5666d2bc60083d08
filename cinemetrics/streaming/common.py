"""Stream sources, run helpers and idempotent keyed sinks."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.schema import RATINGS

VERSION = "batch_id"
# Spark ignores a file dated this long before the newest one it has seen.  Its
# own default is a week; deliveries may be much later than that.
MAX_FILE_AGE = "36500d"


def ratings_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    max_file_age: str = MAX_FILE_AGE,
) -> DataFrame:
    """Ratings files in ``source_dir`` as a stream, oldest file first.

    The schema is declared, never inferred.  ``glob`` selects the files of
    the folder that belong to the stream.
    """
    reader = (
        spark.readStream.schema(RATINGS)
        .option("pathGlobFilter", glob)
        .option("latestFirst", "false")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as needed, then stop.

    Progress and state are recorded in ``checkpoint``; running again later
    resumes from there and only reads files that arrived since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def append_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the rows a batch changed, in a partition of their own.

    A batch only ever replaces its own earlier copy, so a replay after a
    failure writes the same rows again and loses none of the others.
    """
    batch.write.mode("overwrite").parquet(posixpath.join(path, f"{VERSION}={batch_id}"))


def read_newest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The columns of ``schema``, one row per key: the one its latest batch wrote.

    Empty if no batch has written yet (a stream that found no files).
    """
    spark.catalog.refreshByPath(path)
    changes = read_if_exists(spark, path, f"{schema}, {VERSION} bigint")
    if changes is None:
        return spark.createDataFrame([], schema)
    columns = [c for c in changes.columns if c != VERSION]
    values = F.struct(*(c for c in columns if c not in keys))
    newest = changes.groupBy(*keys).agg(F.max_by(values, VERSION).alias("newest"))
    return newest.select(*keys, "newest.*").select(*columns)


def stream_folder(base: str, *parts: str) -> str:
    return posixpath.join(base, *parts)
