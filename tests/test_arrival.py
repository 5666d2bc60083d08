import duckdb

from cinemetrics.operators.arrival import LATENESS_CLASSES, arrival_lateness, with_lateness, with_prior_max
from cinemetrics.sources.tables import read_ratings


def _file_order(path):
    return duckdb.sql(
        f"SELECT rating_timestamp FROM read_parquet('{path}', file_row_number = true) "
        "ORDER BY file_row_number"
    ).fetchall()


def _brute_force(times):
    out, newest = [], None
    for (t,) in times:
        if t is None:
            out.append(None)
            continue
        out.append(newest - t if newest is not None and newest > t else 0)
        newest = t if newest is None else max(newest, t)
    return out


def _classify(late):
    if late is None:
        return "no_timestamp"
    for name, bound in LATENESS_CLASSES:
        if bound is None or late <= bound:
            return name


def test_lateness_equals_a_sequential_scan(spark, data_root):
    data_dir = f"{data_root}/odd"
    want = _brute_force(_file_order(f"{data_dir}/ratings.parquet"))
    rows = with_lateness(read_ratings(spark, data_dir)).select("row_index", "lateness").collect()
    got = [late for _, late in sorted((r.row_index, r.lateness) for r in rows)]
    assert got == want
    summary = {r.lateness_class: r.n_rows for r in arrival_lateness(read_ratings(spark, data_dir)).collect()}
    expected = {}
    for late in want:
        expected[_classify(late)] = expected.get(_classify(late), 0) + 1
    assert summary == expected


def test_prior_max_takes_one_run_over_the_ordered_rows(spark):
    times = [None, 5, 3, None, 9, 2, 12, 1, None, 12, 40, 7]
    rows = [(t, 0, f"file{i // 4}", i % 4) for i, t in enumerate(times)]
    arrived = spark.createDataFrame(rows[::-1], "rating_timestamp long, file_time long, file_path string, row_index long")
    for start in (None, 4):
        found = with_prior_max(arrived.repartition(3), start=start)
        assert "Window" not in found._jdf.queryExecution().toString()
        got = {(r.file_path, r.row_index): r.prior_max for r in found.collect()}
        newest = start
        for t, _, path, index in rows:
            assert got.pop((path, index)) == newest
            newest = max((v for v in (newest, t) if v is not None), default=None)
        assert not got


def test_rows_of_a_scan_are_not_shuffled(spark, scratch, monkeypatch):
    times = [(5, 1), (9, 2), (None, 3), (2, 4), (12, 5), (7, 6)]
    spark.createDataFrame(times, "rating_timestamp long, n int").coalesce(1).write.parquet(f"{scratch}/rows")
    monkeypatch.setattr(type(spark.range(1)), "repartitionByRange", None)
    rows = with_lateness(spark.read.parquet(f"{scratch}/rows")).orderBy("n").collect()
    assert [(r.prior_max, r.lateness) for r in rows] == [(None, 0), (5, 0), (9, None), (9, 7), (9, 0), (12, 5)]
