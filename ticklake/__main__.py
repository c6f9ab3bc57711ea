"""Command line: run a layer refresh, e.g. from spark-submit.

    spark-submit --conf spark.checkpoint.dir=/shared/checkpoints \\
        -m ticklake refresh --landing /shared/landing --state /shared/ticklake-state --database markets

``--full`` rebuilds every table from all landed files.  The rule counts of the
run are printed when it ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ticklake.plans import layers


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticklake")
    commands = parser.add_subparsers(dest="command", required=True)
    refresh = commands.add_parser("refresh", help="bring the five layer tables up to date")
    refresh.add_argument("--landing", required=True, help="folder where JSON-lines tick files land")
    refresh.add_argument("--state", required=True, help="shared folder for streaming tables and checkpoints")
    refresh.add_argument("--database", default="ticklake", help="database of the layer tables, created if absent")
    refresh.add_argument("--full", action="store_true", help="rebuild everything from all landed files")
    refresh.add_argument(
        "--max-files-per-trigger", type=int, default=None, help="bound on landed files per micro-batch (default: all pending)"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("ticklake-refresh").getOrCreate()
    result = layers.refresh(
        spark, args.landing, args.state, args.database, full=args.full, max_files_per_trigger=args.max_files_per_trigger
    )
    result.quality(spark).show(truncate=False)
    print(f"run {result.run_id}: rebuilt {len(result.days)} day(s)")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
