"""Command line: run the layered build or any job over a folder of landed tables.

    python -m aforo build --input /data/landed --warehouse /data/warehouse
    python -m aforo job aforo.plans.climate:daily_lines_zscores --input /data/landed --output /data/out/z

``job`` takes the import path of a function of (spark, folder) and writes its
result as Parquet. Spark settings come from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from aforo.plans.layers import run_all_layers


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m aforo")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="land, build and store bronze, silver and gold")
    build.add_argument("--input", required=True)
    build.add_argument("--warehouse", required=True)
    job = sub.add_parser("job", help="run one job and write its result")
    job.add_argument("target", help="module:function taking (spark, folder)")
    job.add_argument("--input", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("aforo").getOrCreate()
    if args.command == "build":
        gold = run_all_layers(spark, args.input, warehouse=args.warehouse)
        print(f"gold rows: {gold.count()}")
    else:
        module, _, name = args.target.partition(":")
        fn = getattr(importlib.import_module(module), name)
        fn(spark, args.input).write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.output}")


if __name__ == "__main__":
    main()
