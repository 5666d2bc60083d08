"""Command line: run one job over a data folder and show or store its result.

    python -m cinemetrics list
    python -m cinemetrics run top_liked_genres /warehouse/films --show 10
    python -m cinemetrics run title_stats /warehouse/films --out /warehouse/out/title_stats

``--master`` picks the Spark master (default: whatever spark-submit or the
environment gives); ``--conf key=value`` may be repeated.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from cinemetrics.plans import activity, approx, exercise, models, quality, storage, streams, titles

_MODULES = (exercise, titles, activity, quality, storage, approx, streams, models)


def available_jobs() -> dict[str, Callable]:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    jobs: dict[str, Callable] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if (
                [p.name for p in params[:2]] == ["spark", "data_dir"]
                and rest_optional
                and fn.__annotations__.get("return") == "DataFrame"
            ):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinemetrics", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding movies/ratings/raters.parquet")
    run.add_argument("--out", help="store the result here instead of showing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when not storing")
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try: python -m cinemetrics list", file=sys.stderr)
        return 2

    from cinemetrics.session import build_session

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
