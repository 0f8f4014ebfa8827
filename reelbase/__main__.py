"""Command line: list the jobs, or run one over a data folder.

    python -m reelbase list
    python -m reelbase run highest_roi /path/to/tables --show 10
    python -m reelbase run build_kpi /path/to/tables --out /shared/kpi

Jobs are the public functions of ``reelbase.plans`` modules taking
``(spark, data_dir)``. ``--out`` stores the result as Parquet; otherwise up
to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

PLAN_MODULES = ["silver", "gold", "ingest", "history", "persons", "streams"]


def jobs() -> dict[str, Callable]:
    """Job name -> function, for every public ``(spark, data_dir, ...)`` function."""
    found = {}
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"reelbase.plans.{mod_name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelbase")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32} {doc}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; see 'python -m reelbase list'", file=sys.stderr)
        return 2
    from reelbase.session import local_session
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession() or local_session()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
