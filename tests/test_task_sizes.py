"""Jobs over large ratings tables use more tasks, not larger ones."""

import re

import pytest
from pyspark.sql import functions as F

from cinemetrics.operators import layout
from cinemetrics.operators.research_extract import research_extract
from cinemetrics.operators.titles import title_daily_cumulative
from cinemetrics.plans.storage import write_enriched
from cinemetrics.sources.tables import read_movies, read_ratings


@pytest.fixture()
def tables(spark, small_dir, monkeypatch):
    # As if a task could hold very little: 40 tasks or more for the smallest table.
    ratings = read_ratings(spark, small_dir)
    monkeypatch.setattr(layout, "TASK_BYTES", layout.tasks_for(ratings) * 1000)
    return read_movies(spark, small_dir), ratings


def test_daily_totals(tables):
    assert title_daily_cumulative(*tables).rdd.getNumPartitions() >= 40


def test_enriched_table(spark, tables, scratch):
    movies, ratings = tables
    write_enriched(ratings, movies, f"{scratch}/enriched")
    names = {f.rsplit("/", 1)[1][:10] for f in spark.read.parquet(f"{scratch}/enriched").inputFiles()}
    assert len(names) >= 40


def test_research_extract(tables):
    extract = research_extract(tables[1], F.lit("made up for this test"))
    plan = extract._jdf.queryExecution().executedPlan().toString()
    tasks = [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)]
    assert len(tasks) == 3 and min(tasks) >= 40
    # One sort for each of them: a task holds its rows once.
    assert len(re.findall(r"\bSort \[", plan)) == 3
