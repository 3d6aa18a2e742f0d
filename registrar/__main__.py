"""Run one job over a data folder: ``python -m registrar <job> <folder> [--options FILE] [--out PATH]``.

Jobs are the functions of :mod:`registrar.plans` (``load_users``,
``room_utilization``, ``load_consistent_dataset``, ...).  With ``--out`` the
result is written as Parquet to a new folder; otherwise rows are shown.  A
JSON file given with ``--options`` holds the job's keyword arguments, such as a
load's target, so that passwords stay off the command line.
"""

from __future__ import annotations

import argparse
import json
from pathlib import Path

from pyspark.sql import SparkSession

from registrar.plans import analytics, consistent, integrity, loading, streams, warehouse
from registrar.runtime import build_session

MODULES = (loading, integrity, consistent, analytics, warehouse, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="registrar")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet; for loads also CSV files")
    parser.add_argument("--options", help="JSON file of the job's keyword arguments")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master; by default the one given to spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job or missing folder; known jobs: {', '.join(sorted(registry))}")
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master)
    options = json.loads(Path(args.options).read_text()) if args.options else {}
    result = registry[args.job](spark, args.folder, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if started_here:
        spark.stop()


if __name__ == "__main__":
    main()
