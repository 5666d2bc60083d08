"""How late ratings arrive, measured in arrival (file) order.

A rating's lateness is how far its timestamp lies behind the newest
timestamp that arrived before it.  Arrival order is file order: files by
modification time, rows by their index in the file (Spark's
``_metadata.row_index``), so the input must be a file scan.

A scan gives the rows of a file in stretches that follow its order, so every
stretch is run through where it is read, and no row is shuffled.  Its own maximum
(one row per stretch) is turned into the maximum of all earlier stretches.  Rows
that were mixed since the scan are sorted first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetrics.session import work_path

ARRIVAL_ORDER = ["file_time", "file_path", "row_index"]

# Stands for the newest time while none has arrived.
NO_TIME = np.iinfo(np.int64).min

# Lateness classes and their upper bounds in seconds (None: unbounded).
LATENESS_CLASSES = [
    ("on_time", 0),
    ("under_1_hour", 3600),
    ("1_hour_to_1_day", 86400),
    ("1_to_30_days", 30 * 86400),
    ("over_30_days", None),
]


def with_arrival_position(file_scan: DataFrame) -> DataFrame:
    """Adds the arrival position of every row of a file scan."""
    return file_scan.select(
        "*",
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def with_prior_max(
    positioned: DataFrame, time_col: str = "rating_timestamp", start: int | None = None
) -> DataFrame:
    """Every row plus ``prior_max``, the newest time that arrived before it.

    ``positioned`` has the columns of :func:`with_arrival_position`.  ``start`` is
    the newest time of everything that arrived before these rows, if anything did.
    """
    ranged, stretches = _run_through(positioned, time_col)
    if stretches is None:
        ranged, stretches = _run_through(
            positioned.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER), time_col
        )
    carry, running = [], start
    for r in stretches:
        carry.append((r["stretch"], running))
        if r["newest"] is not None:
            running = r["newest"] if running is None else max(running, r["newest"])
    before = positioned.sparkSession.createDataFrame(carry, "stretch long, before long")
    return (
        ranged.join(F.broadcast(before), "stretch")
        .withColumn("prior_max", F.greatest("earlier", "before"))
        .select(*positioned.columns, "prior_max")
    )


def _run_through(positioned: DataFrame, time_col: str) -> tuple[DataFrame, list[Row] | None]:
    """The stored rows with ``stretch`` and ``earlier``, the newest time before them in it.

    A stretch is a run of ascending rows of one file within a task.  Also returns
    all stretches in order of arrival, or None if some overlap.
    """
    spark = positioned.sparkSession
    schema = T.StructType(
        [*positioned.schema.fields, T.StructField("stretch", T.LongType()), T.StructField("earlier", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, newest, last = TaskContext.get().partitionId() << 32, NO_TIME, None
        for batch in batches:
            if not len(batch):
                continue
            times = batch.column(time_col).cast(pa.int64()).fill_null(NO_TIME).to_numpy()
            index = batch.column("row_index").to_numpy()
            files = batch.column("file_path").dictionary_encode()
            names, file = files.dictionary.to_pylist(), files.indices.to_numpy()
            breaks = np.flatnonzero((np.diff(file) != 0) | (np.diff(index) <= 0)) + 1
            stretch, earlier = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            for a, b in zip([0, *breaks.tolist()], [*breaks.tolist(), len(batch)]):
                if a or last is None or last[0] != names[file[a]] or last[1] >= index[a]:
                    number, newest = number + 1, NO_TIME
                reached = np.maximum.accumulate(np.concatenate([[newest], times[a:b]]))
                stretch[a:b], earlier[a:b], newest = number, reached[:-1], reached[-1]
                last = names[file[b - 1]], index[b - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(stretch), pa.array(earlier, mask=earlier == NO_TIME)], schema.names
            )

    path = work_path(spark, "arrival", uuid.uuid4().hex)
    positioned.mapInArrow(run, schema).write.parquet(path)
    ranged = spark.read.schema(schema).parquet(path)
    found = ranged.groupBy("stretch", "file_time", "file_path").agg(
        F.min("row_index").alias("first"), F.max("row_index").alias("last"), F.max(time_col).alias("newest")
    )
    # A mixed table may have a stretch for every few rows; these stay where they are.
    follows = Window.partitionBy("file_time", "file_path").orderBy("first")
    if not found.withColumn("end", F.lag("last").over(follows)).where("end >= first").isEmpty():
        return ranged, None
    return ranged, found.orderBy("file_time", "file_path", "first").collect()


def with_lateness(file_scan: DataFrame, time_col: str = "rating_timestamp") -> DataFrame:
    """Every row plus ``prior_max`` (newest earlier time) and ``lateness`` (seconds, 0 if none).

    Rows without a time get a null lateness and do not move the maximum.
    """
    t = F.col(time_col)
    return with_prior_max(with_arrival_position(file_scan), time_col).withColumn(
        "lateness",
        F.when(t.isNull(), F.lit(None).cast("long"))
        .when(F.col("prior_max") > t, F.col("prior_max") - t)
        .otherwise(F.lit(0).cast("long")),
    )


def lateness_class(lateness: str = "lateness"):
    late = F.col(lateness)
    expr = F.when(late.isNull(), F.lit("no_timestamp"))
    for name, bound in LATENESS_CLASSES:
        expr = expr.when(late <= bound, F.lit(name)) if bound is not None else expr.otherwise(F.lit(name))
    return expr


def arrival_lateness(file_scan: DataFrame) -> DataFrame:
    """Rows per lateness class, their share, and the largest lateness in each."""
    classed = with_lateness(file_scan).withColumn("lateness_class", lateness_class())
    counts = classed.groupBy("lateness_class").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("lateness").alias("max_lateness")
    )
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "lateness_class",
        "n_rows",
        (F.col("n_rows") / total).alias("share"),
        "max_lateness",
    )
