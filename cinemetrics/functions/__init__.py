"""Column expressions shared by the operators (all JVM-side built-ins)."""

from cinemetrics.functions.columns import (
    DEFAULT_LIKE_THRESHOLD,
    day_start,
    genre_tokens,
    liked,
    local_date,
    local_time,
    local_year,
    month_start,
    release_year,
    utc_time,
    year_bounds,
)

__all__ = [
    "DEFAULT_LIKE_THRESHOLD",
    "day_start",
    "genre_tokens",
    "liked",
    "local_date",
    "local_time",
    "local_year",
    "month_start",
    "release_year",
    "utc_time",
    "year_bounds",
]
