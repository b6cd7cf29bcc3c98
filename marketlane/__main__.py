"""Run one job from the command line.

    python -m marketlane list
    python -m marketlane run JOB TABLES_DIR [--out PATH] [--format parquet|json|avro] [--show N]

The job reads the Parquet tables in TABLES_DIR; its result is written to
``--out`` (a new path unless ``--mode append`` or ``ignore``) or shown.  Spark settings come from the usual
places (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marketlane.plans import jobs
from marketlane.session import AVRO_FORMAT


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit code."""
    parser = argparse.ArgumentParser(prog="marketlane")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "avro"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "ignore"])
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m marketlane list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"marketlane-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.tables_dir)
    if args.out:
        fmt = AVRO_FORMAT if args.format == "avro" else args.format
        result.write.mode(args.mode).format(fmt).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
