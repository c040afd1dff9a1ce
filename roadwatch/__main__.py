"""Run one job over a folder of landed tables and write its result as parquet.

    python -m roadwatch JOB TABLES_DIR OUT_PATH [--mode errorifexists|append]
    python -m roadwatch --list

Batch jobs come from ``roadwatch.jobs`` and streaming replays from
``roadwatch.streaming.jobs``. The session is the one ``spark-submit`` or the
environment configures; streaming jobs keep their checkpoints under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from roadwatch import jobs
from roadwatch.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name to function of (spark, tables_dir), batch jobs first."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = inspect.signature(fn).parameters.values()
            if [p.name for p in params if p.default is p.empty] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadwatch", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.tables_dir or not args.out_path:
        parser.error("give a job from --list, the tables folder and the output path")
    spark = SparkSession.builder.appName(f"roadwatch-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir).write.mode(args.mode).parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
