"""Run a job from the command line: ``python -m civicflow JOB LANDED_DIR [--show N] [--tables-dir DIR]``.

``JOB`` is the name of any job in ``civicflow.plans`` or ``civicflow.streaming.speed_layer`` that takes
``(spark, landed_dir)``, for example ``batch_layer_build``, ``yearly_counts`` or ``latest_reports_stream``.
The job runs on the session ``spark-submit`` provides (or a local one) and its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from civicflow.plans import analytics, batch, catalog, requests, serving
from civicflow.sources.tables import TABLES_DIR_SETTING
from civicflow.streaming import speed_layer


def available_jobs() -> dict:
    """Public functions of the job modules whose only required parameters are (spark, landed_dir)."""
    jobs = {}
    for module in (batch, serving, analytics, requests, catalog, speed_layer):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty] == ["spark", "landed_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="civicflow", description="Run one service-request job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("landed_dir", help="folder holding the landed tables")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--tables-dir", help="folder for written tables (default: session setting or warehouse)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"civicflow-{args.job}").getOrCreate()
    if args.tables_dir:
        spark.conf.set(TABLES_DIR_SETTING, args.tables_dir)
    result = jobs[args.job](spark, args.landed_dir)
    result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
