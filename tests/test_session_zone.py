"""Calendar answers must not depend on spark.sql.session.timeZone."""

import pytest

from cinemetrics.plans import activity, exercise, titles
from tests.oracle import spark_rows

JOBS = [
    exercise.rating_years,
    exercise.rating_dates,
    exercise.most_rated_in_year,
    activity.ratings_per_year,
    activity.ratings_per_month,
    activity.ratings_by_weekday_hour,
    activity.user_cohort_retention,
    titles.title_daily_cumulative,
    titles.most_rated_per_year,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_answer_in_any_session_zone(spark, small_dir, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(job(spark, small_dir))
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        far = spark_rows(job(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == far
