"""A parallel SQLite reader as a Python data source.

SQLite is one file, so it is read as an ingest step: every task opens the
file read-only and selects one ``rowid`` range; tables without a rowid are
read by a single task.  Values are converted strictly to the declared
types, since SQLite stores any value in any column: a value that does not
convert fails the read rather than becoming null.

Usage::

    register(spark)
    spark.read.format("sqlite").schema(MOVIES) \\
        .option("path", "/shared/catalog.db").option("table", "movies") \\
        .option("partitions", 8).load()

The file must be readable at the same path by the driver and every executor.
"""

from __future__ import annotations

import sqlite3

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "sqlite"


def _open(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


class RowidRange(InputPartition):
    def __init__(self, lo: int | None, hi: int | None):
        super().__init__((lo, hi))
        self.lo = lo
        self.hi = hi


def _to_long(value, column: str):
    if value is None or (isinstance(value, int) and not isinstance(value, bool)):
        return value
    if isinstance(value, float) and value.is_integer():
        return int(value)
    if isinstance(value, str):
        text = value.strip()
        if text and (text.lstrip("+-").isdigit()):
            return int(text)
    raise ValueError(f"column {column}: cannot cast {value!r} to bigint")


def _to_int(value, column: str):
    out = _to_long(value, column)
    if out is not None and not -(2**31) <= out < 2**31:
        raise ValueError(f"column {column}: {value!r} overflows int")
    return out


def _to_string(value, column: str):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bytes):
        return value.decode("utf-8")
    if isinstance(value, (int, float)):
        return str(value)
    raise ValueError(f"column {column}: cannot cast {value!r} to string")


def _to_double(value, column: str):
    if value is None or isinstance(value, float):
        return value
    if isinstance(value, int):
        return float(value)
    if isinstance(value, str):
        return float(value)
    raise ValueError(f"column {column}: cannot cast {value!r} to double")


# Rows fetched and handed to Spark per Arrow batch.
BATCH_ROWS = 10000


def _arrow_long():
    import pyarrow as pa

    return pa.int64()


def _arrow_int():
    import pyarrow as pa

    return pa.int32()


def _arrow_string():
    import pyarrow as pa

    return pa.string()


def _arrow_double():
    import pyarrow as pa

    return pa.float64()


_ARROW_TYPES = {
    T.LongType: _arrow_long,
    T.IntegerType: _arrow_int,
    T.StringType: _arrow_string,
    T.DoubleType: _arrow_double,
}

_CONVERTERS = {
    T.LongType: _to_long,
    T.IntegerType: _to_int,
    T.StringType: _to_string,
    T.DoubleType: _to_double,
}


class SQLiteReader(DataSourceReader):
    def __init__(self, schema: T.StructType, options: dict):
        self.schema = schema
        self.path = options["path"]
        self.table = options["table"]
        self.partitions_wanted = max(1, int(options.get("partitions", 4)))

    def partitions(self):
        con = _open(self.path)
        try:
            try:
                lo, hi = con.execute(
                    f"SELECT min(rowid), max(rowid) FROM {_quote(self.table)}"
                ).fetchone()
            except sqlite3.OperationalError:
                return [RowidRange(None, None)]
        finally:
            con.close()
        if lo is None:
            return [RowidRange(0, -1)]
        n = self.partitions_wanted
        span = hi - lo + 1
        step = -(-span // n)
        return [
            RowidRange(start, min(start + step - 1, hi)) for start in range(lo, hi + 1, step)
        ]

    def read(self, partition: RowidRange):
        import pyarrow as pa

        names = [f.name for f in self.schema.fields]
        converters = []
        arrow_types = []
        for field in self.schema.fields:
            conv = _CONVERTERS.get(type(field.dataType))
            if conv is None:
                raise ValueError(f"unsupported declared type {field.dataType}")
            converters.append((field.name, conv))
            arrow_types.append(_ARROW_TYPES[type(field.dataType)]())
        cols = ", ".join(_quote(n) for n in names)
        sql = f"SELECT {cols} FROM {_quote(self.table)}"
        args: tuple = ()
        if partition.lo is not None:
            sql += " WHERE rowid BETWEEN ? AND ?"
            args = (partition.lo, partition.hi)
        con = _open(self.path)
        try:
            cursor = con.execute(sql, args)
            while True:
                chunk = cursor.fetchmany(BATCH_ROWS)
                if not chunk:
                    break
                columns = list(zip(*chunk))
                arrays = [
                    pa.array([conv(v, name) for v in values], type=kind)
                    for values, (name, conv), kind in zip(columns, converters, arrow_types)
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=names)
        finally:
            con.close()


class SQLiteDataSource(DataSource):
    """``spark.read.format("sqlite")``: options ``path``, ``table``, ``partitions``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        raise ValueError("the sqlite source needs a declared schema: .schema(...)")

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return SQLiteReader(schema, self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SQLiteDataSource)


def read_sqlite(
    spark: SparkSession, path: str, table: str, schema: T.StructType, partitions: int = 4
) -> DataFrame:
    """Read one SQLite table in ``partitions`` parallel rowid ranges."""
    register(spark)
    return (
        spark.read.format(FORMAT)
        .schema(schema)
        .option("path", path)
        .option("table", table)
        .option("partitions", str(partitions))
        .load()
    )
