"""Streaming jobs over the ratings stream.

Each function takes the stream source folder and a ``base`` folder (shared
by the cluster) for its checkpoint and sinks, processes every file
available now, and returns the stored result.  Calling it again resumes
from the checkpoint: files already read are skipped, new ones are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetrics.functions import columns as C
from cinemetrics.operators import arrival, users
from cinemetrics.schema import RATING_COLUMNS, RATINGS
from cinemetrics.streaming.common import (
    VERSION,
    append_changes,
    ratings_stream,
    read_if_exists,
    read_newest,
    run_until_caught_up,
    stream_folder,
)


def ingest_ratings(
    spark: SparkSession, source_dir: str, base: str, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Append every arriving ratings row, unchanged, to a stored table.

    The Parquet file sink commits each batch's files in its own metadata
    log together with the checkpoint, so a batch replayed after a restart
    is never stored twice and readers only see committed files.
    """
    table = stream_folder(base, "table")
    writer = ratings_stream(spark, source_dir, glob, max_files).writeStream.format(
        "parquet"
    ).option("path", table).outputMode("append")
    run_until_caught_up(writer, stream_folder(base, "checkpoint"))
    if read_if_exists(spark, table, RATINGS) is None:
        return spark.createDataFrame([], RATINGS)
    return spark.read.schema(RATINGS).parquet(table)


def rating_distribution(
    spark: SparkSession, source_dir: str, base: str, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """Running count per rating value, published after every batch.

    The counts live in the stream's state store; after each batch the
    updated values are upserted into a table keyed by rating.
    """
    table = stream_folder(base, "counts")
    counts = (
        ratings_stream(spark, source_dir, glob, max_files)
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, table)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, stream_folder(base, "checkpoint"))
    return read_newest(spark, table, ["rating"], "rating int, count bigint")


def hourly_ratings(
    spark: SparkSession,
    source_dir: str,
    base: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
    threshold: int = C.DEFAULT_LIKE_THRESHOLD,
) -> DataFrame:
    """Ratings and likes per UTC hour of event time, late rows included.

    No watermark: every hour's counts stay in state (one small row per hour
    of the time span), so a row counts in its own hour however late it
    arrives, and each batch upserts the hours it changed.
    """
    table = stream_folder(base, "hours")
    hourly = (
        ratings_stream(spark, source_dir, glob, max_files)
        .where(F.col("rating_timestamp").isNotNull())
        .groupBy((F.col("rating_timestamp") - F.pmod("rating_timestamp", F.lit(3600))).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.count_if(F.col("rating") >= threshold).alias("n_liked"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, table)

    writer = hourly.writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, stream_folder(base, "checkpoint"))
    return read_newest(spark, table, ["window_start"], "window_start bigint, n_ratings bigint, n_liked bigint")


def daily_top_titles(
    spark: SparkSession,
    source_dir: str,
    movies: DataFrame,
    base: str,
    k: int = 3,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Per UTC day, the ``k`` titles rated most often (ties: title, null last).

    Each batch stores its own counts per day and film; they are added up, and joined
    with the catalogue, when the table is read.  So no count of an earlier batch is
    held in memory, and a batch costs what it holds.
    """
    table = stream_folder(base, "day_film")
    columns = "day date, movie_id long, n long"

    def publish(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("rating_timestamp is not null and movie_id is not null")
        counts = dated.groupBy(C.day_start("rating_timestamp").alias("day"), "movie_id").agg(F.count("*").alias("n"))
        append_changes(counts, batch_id, table)

    stream = ratings_stream(spark, source_dir, glob, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(publish), stream_folder(base, "checkpoint"))
    spark.catalog.refreshByPath(table)
    stored = read_if_exists(spark, table, columns)
    counts = (
        (spark.createDataFrame([], columns) if stored is None else stored)
        .join(movies.select("movie_id", "title"), "movie_id")
        .groupBy("day", "title").agg(F.sum("n").alias("rating_count"))
    )
    order = Window.partitionBy("day").orderBy(F.desc("rating_count"), F.asc_nulls_last("title"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "title", "rating_count")
    )


def title_counts_upsert(
    spark: SparkSession,
    source_dir: str,
    movies: DataFrame,
    base: str,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Keyed table of ratings count, rating sum and mean per title.

    Running totals per title live in the state store; after each batch the
    touched titles are upserted.  A replayed batch carries the same totals
    and the same batch id, so nothing is counted twice.
    """
    table = stream_folder(base, "titles")
    totals = (
        ratings_stream(spark, source_dir, glob, max_files)
        .join(movies.where(F.col("title").isNotNull()).select("movie_id", "title"), "movie_id")
        .groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum(F.col("rating").cast("long")).alias("sum_rating"),
            F.count("rating").alias("n_rated"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, batch_id, table)

    writer = totals.writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, stream_folder(base, "checkpoint"))
    stored = read_newest(spark, table, ["title"], "title string, n_ratings bigint, sum_rating bigint, n_rated bigint")
    return stored.select(
        "title",
        "n_ratings",
        "sum_rating",
        F.when(F.col("n_rated") > 0, F.col("sum_rating") / F.col("n_rated")).alias("mean_rating"),
    )


def user_sessions(
    spark: SparkSession,
    source_dir: str,
    base: str,
    gap: int = 1800,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Rating sessions per user over the stream; late rows merge sessions.

    Each batch stores the ids and times of its ratings, as they come; sessions are
    derived from these when the table is read.  So a batch costs what it holds, and
    the result equals that of the batch job whatever the arrival order.
    """
    times_path = stream_folder(base, "times")
    columns = "user_id long, movie_id long, rating_timestamp long"

    def publish(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where("user_id is not null and rating_timestamp is not null")
        append_changes(timed.select("user_id", "movie_id", "rating_timestamp"), batch_id, times_path)

    stream = ratings_stream(spark, source_dir, glob, max_files)
    run_until_caught_up(stream.writeStream.foreachBatch(publish), stream_folder(base, "checkpoint"))
    spark.catalog.refreshByPath(times_path)
    stored = read_if_exists(spark, times_path, columns)
    return users.user_sessions(spark.createDataFrame([], columns) if stored is None else stored, gap)


def late_ratings_dropped(
    spark: SparkSession,
    source_dir: str,
    base: str,
    lateness: int = 3600,
    glob: str = "*.parquet",
    max_files: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Hourly counts with a lateness bound; rows past it are set apart.

    The watermark of a row is the largest event time that arrived before it,
    minus ``lateness``.  A row whose hour ended at or before its watermark
    arrives after its window closed: it is written to the table of dropped
    rows instead of being counted.  Arrival order is file order, and the
    largest time is carried from batch to batch, so the same rows are late
    however the files fall into batches.  The carried times, the per-batch
    hourly counts and the dropped rows are all stored under the batch id, so a
    replayed batch recomputes and rewrites the same rows.
    Returns (hourly counts, dropped rows).
    """
    marks_path = stream_folder(base, "watermarks")
    counts_path = stream_folder(base, "hour_counts")
    dropped_path = stream_folder(base, "dropped")

    def publish(batch: DataFrame, batch_id: int) -> None:
        marks = read_if_exists(spark, marks_path)
        previous = None
        if marks is not None:
            previous = (
                marks.where(F.col(VERSION) < batch_id).agg(F.max("max_event_time")).first()[0]
            )
        placed = arrival.with_prior_max(batch, start=previous)
        rows = placed.where(F.col("rating_timestamp").isNotNull()).withColumn(
            "window_start", F.col("rating_timestamp") - F.pmod("rating_timestamp", F.lit(3600))
        )
        closed = F.coalesce(F.col("window_start") + 3600 <= F.col("prior_max") - lateness, F.lit(False))
        tagged = rows.withColumn("late", closed).withColumn(VERSION, F.lit(batch_id).cast("long"))
        (
            tagged.where(~F.col("late"))
            .groupBy("window_start", VERSION)
            .agg(
                F.count(F.lit(1)).alias("n_ratings"),
                F.count_if(F.col("rating") >= C.DEFAULT_LIKE_THRESHOLD).alias("n_liked"),
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(counts_path)
        )
        (
            tagged.where(F.col("late"))
            .select(*RATING_COLUMNS, "window_start", VERSION)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(VERSION)
            .parquet(dropped_path)
        )
        batch_max = placed.agg(F.max("rating_timestamp")).first()[0]
        known = [v for v in (previous, batch_max) if v is not None]
        newest = max(known) if known else None
        spark.createDataFrame(
            [(newest, batch_id)], "max_event_time bigint, batch_id long"
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            VERSION
        ).parquet(marks_path)
        for p in (marks_path, counts_path, dropped_path):
            spark.catalog.refreshByPath(p)

    stream = arrival.with_arrival_position(ratings_stream(spark, source_dir, glob, max_files))
    run_until_caught_up(stream.writeStream.foreachBatch(publish), stream_folder(base, "checkpoint"))
    counts = read_if_exists(spark, counts_path)
    dropped = read_if_exists(spark, dropped_path)
    if counts is None:
        counts = spark.createDataFrame(
            [], "window_start bigint, batch_id long, n_ratings bigint, n_liked bigint"
        )
    if dropped is None:
        dropped = spark.createDataFrame([], RATINGS).withColumn(
            "window_start", F.lit(None).cast("long")
        )
    hourly = counts.groupBy("window_start").agg(
        F.sum("n_ratings").cast("long").alias("n_ratings"),
        F.sum("n_liked").cast("long").alias("n_liked"),
    )
    return hourly, dropped.select(*RATING_COLUMNS, "window_start")
