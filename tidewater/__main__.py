"""Run one job from the command line.

    spark-submit tidewater/__main__.py JOB FOLDER [--output PATH] [--format parquet]
    python -m tidewater --list

``FOLDER`` holds the input tables as ``<table>.parquet``.  Without
``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys
from pathlib import Path

from pyspark.sql import SparkSession


if not __package__:  # started as a file, by spark-submit: the package lies beside it
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def jobs() -> dict:
    """Every public ``job(spark, folder)`` function of the plans modules, by name."""
    from tidewater.plans import changes, drift, history, holidays, members, order_tables, orders, queues

    modules = (orders, order_tables, queues, members, holidays, drift, changes, history)
    return {name: getattr(module, name) for module in modules for name in module.JOBS}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.folder)
    if args.output:
        df.write.mode("overwrite").format(args.format).save(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
