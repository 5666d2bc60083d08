import os

from cinemetrics.cli import main


def test_run_stores_the_result(spark, small_dir, scratch):
    out = os.path.join(scratch, "genres")
    assert main(["run", "top_liked_genres", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere"]) == 2
