"""Run one job from the command line and write its result as Parquet.

    python -m brickyard <job> <data_dir> <output_path> [--master local[*]]
    python -m brickyard --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from brickyard.plans import catalog_jobs, graph_jobs, ledger_jobs, snapshot_jobs, stream_jobs
from brickyard.session import apply_recommended_conf

MODULES = [catalog_jobs, graph_jobs, ledger_jobs, snapshot_jobs, stream_jobs]


def jobs() -> dict:
    """Every public plan function taking (spark, data_dir) whose other parameters have defaults."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_have_defaults:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m brickyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data_dir or not args.output:
        parser.error("give a known job, an input folder and an output path")
    builder = SparkSession.builder.appName(f"brickyard-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
