"""Run one job over a data folder: ``python -m portfolio_metrics <module.job> <data_dir> [--show N] [--as-of D] [--date D] [--customer C]``.

``<module.job>`` names a job function inside the package, for example
``plans.snapshot.customer_snapshot_job``.  The session comes from the usual
Spark configuration (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="portfolio_metrics")
    parser.add_argument("job", help="dotted path of a job inside the package, e.g. plans.snapshot.customer_snapshot_job")
    parser.add_argument("data_dir", help="folder holding the feeds as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None,
                        help="reporting date (yyyy-MM-dd) for jobs that take one")
    parser.add_argument("--date", type=dt.date.fromisoformat, action="append", dest="dates",
                        help="audit date (yyyy-MM-dd), once for each date, for jobs that take some")
    parser.add_argument("--customer", action="append", dest="customers",
                        help="customer key, once for each customer, for jobs that take some")
    args = parser.parse_args()
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"portfolio_metrics.{module_name}"), func_name)
    kwargs = {}
    for name, meaning in {"as_of": "reporting date", "dates": "audit dates", "customers": "customers"}.items():
        if getattr(args, name) is not None:
            if name not in inspect.signature(job).parameters:
                parser.error(f"{args.job} takes no {meaning}")
            kwargs[name] = getattr(args, name)
    spark = SparkSession.builder.appName(f"portfolio_metrics {args.job}").getOrCreate()
    job(spark, args.data_dir, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
