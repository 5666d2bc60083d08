import pytest

from cinemetrics.plans import exercise as ex
from tests.oracle import assert_matches

JOBS = [
    ("preview_movies", ["movie_id", "title", "genre"]),
    ("preview_ratings", ["user_id", "movie_id", "rating", "rating_timestamp"]),
    ("distinct_titles", ["n_movies"]),
    ("distinct_users", ["n_users"]),
    ("rating_distribution", ["rating", "count"]),
    ("rating_histogram", ["bin", "bin_lo", "bin_hi", "count"]),
    ("rating_frequencies", ["rating", "percentage"]),
    ("liked_flag", ["user_id", "movie_id", "rating", "rating_timestamp", "liked"]),
    ("top_liked_genres", ["genre", "sum_liked"]),
    ("top_rated_titles", ["title", "mean_rating"]),
    ("most_rated_in_year", ["title", "rating_count"]),
    ("user_ratings", ["user_id", "movie_id", "rating", "rating_timestamp", "liked"]),
    ("rated_movies", ["movie_id", "user_id", "rating", "rating_timestamp", "title", "genre"]),
    ("genre_rows", ["movie_id", "genre"]),
    ("rating_years", ["user_id", "movie_id", "rating", "rating_timestamp", "rating_year"]),
    (
        "rating_dates",
        ["user_id", "movie_id", "rating", "rating_timestamp", "rating_time", "rating_date"],
    ),
]


@pytest.mark.parametrize("name,columns", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, columns):
    data_dir = f"{data_root}/{folder}"
    job = getattr(ex, name)
    sql = getattr(ex, name.upper() + "_SQL")
    assert_matches(job(spark, data_dir), sql, data_dir, columns=columns)
