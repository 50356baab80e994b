"""Run one job or report from the command line and write its result as Parquet.

    spark-submit --py-files platewise.zip platewise/__main__.py NAME TABLES_DIR OUT_DIR

or, with PySpark installed, ``python -m platewise NAME TABLES_DIR OUT_DIR``. NAME is any
public function of ``platewise.plans`` that takes ``(spark, tables_dir)``. Some take more:
``search_foods --query "bean soup" --limit 20``, ``top_foods --metric protein --limit 10``. Written tables and
checkpoints go under ``spark.checkpoint.dir``, which must be set for the session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from platewise.operators.catalog import NUTRIENTS
from platewise.plans import catalog_reports, log_reports, meal_reports, stream_reports

PLAN_MODULES = (catalog_reports, meal_reports, log_reports, stream_reports)


def find_job(name: str):
    """The plan function called ``name``."""
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number")
    return int(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job or report name, e.g. history_stats")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", help="where to write the result as Parquet")
    options = [
        parser.add_argument("--query", help="text to search the catalog for"),
        parser.add_argument("--metric", choices=NUTRIENTS, help="nutrient to rank foods by"),
        parser.add_argument("--limit", type=_count, help="most rows to return"),
    ]
    args = parser.parse_args(argv)
    job = find_job(args.job)
    given = {o.dest: getattr(args, o.dest) for o in options if getattr(args, o.dest) is not None}
    for name in given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    spark = SparkSession.builder.appName(f"platewise-{args.job}").getOrCreate()
    job(spark, args.tables_dir, **given).write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main(sys.argv[1:])
