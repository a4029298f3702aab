"""Run a named job from the command line and write its result as Parquet.

    spark-submit spindle/cli.py roles_per_kind_after_year /data/tables /out/roles
    python -m spindle --list

Jobs are the public functions of the ``spindle.plans`` modules that take
``(spark, data_dir)``; the session comes from ``SparkSession.builder``, so
cluster settings are whatever ``spark-submit`` or the environment provides.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spindle.plans import books, catalog, facts, feeds, graphs, learning, pageviews, people, reports

PLAN_MODULES = (catalog, books, pageviews, feeds, learning, graphs, reports, people, facts)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public plan function whose first two parameters are (spark, data_dir)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spindle", description="Run a spindle job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="new folder for the result, written as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"spindle-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
