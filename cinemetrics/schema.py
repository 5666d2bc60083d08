"""Declared schemas of the source tables and a strict conforming cast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genre", T.StringType(), True),
    ]
)

RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("rating", T.IntegerType(), True),
        T.StructField("rating_timestamp", T.LongType(), True),
    ]
)

RATERS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("twitter_id", T.LongType(), True),
    ]
)

# The live feed: ratings in the order in which they arrived.
LIVE_RATINGS = T.StructType([T.StructField("arrival_no", T.LongType(), True), *RATINGS.fields])

SCHEMAS = {"movies": MOVIES, "ratings": RATINGS, "raters": RATERS, "live_ratings": LIVE_RATINGS}

RATING_COLUMNS = [f.name for f in RATINGS.fields]
MOVIE_COLUMNS = [f.name for f in MOVIES.fields]


def strict_cast(column: str, data_type: T.DataType):
    """Cast that fails the job on a value that does not fit, whatever the
    ``spark.sql.ansi.enabled`` setting: a non-null value whose cast is null
    raises an error naming the column and the value."""
    source = F.col(column)
    cast = source.try_cast(data_type)
    message = F.concat(
        F.lit(f"cannot cast column {column} value '"),
        source.cast("string"),
        F.lit(f"' to {data_type.simpleString()}"),
    )
    return F.when(source.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    A value that does not fit its declared type fails the job instead of
    turning into a null.  Columns already of the right type are passed
    through untouched.
    """
    by_name = {f.name: f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in by_name:
            raise ValueError(f"missing column {field.name!r}; have {sorted(by_name)}")
        if by_name[field.name].dataType == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(strict_cast(field.name, field.dataType).alias(field.name))
    return df.select(*cols)
