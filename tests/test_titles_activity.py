import pytest

from cinemetrics.plans import activity, titles
from tests.oracle import assert_matches

JOBS = [
    (titles, "title_stats"),
    (titles, "title_median_rating"),
    (titles, "release_decade_stats"),
    (titles, "title_daily_cumulative"),
    (titles, "genre_rating_summary"),
    (titles, "movies_per_genre"),
    (titles, "genre_cooccurrence"),
    (titles, "most_rated_per_year"),
    (titles, "top_liked_genres_per_year"),
    (titles, "top_rated_titles_per_genre"),
    (titles, "top_liked_share_titles"),
    (titles, "genre_popularity_trend"),
    (activity, "ratings_per_year"),
    (activity, "ratings_per_month"),
    (activity, "rating_distribution_per_year"),
    (activity, "ratings_by_weekday_hour"),
    (activity, "user_stats"),
    (activity, "user_activity_distribution"),
    (activity, "user_genre_profile"),
    (activity, "user_cohort_retention"),
    (activity, "user_sessions"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, module, name):
    data_dir = f"{data_root}/{folder}"
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_matches(job(spark, data_dir), sql, data_dir)
