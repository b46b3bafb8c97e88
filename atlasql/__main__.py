"""Command line: run one named job over a catalog and store its result.

    python -m atlasql JOB CATALOG OUTPUT [--format parquet|csv|json]

JOB is the name of a job function in one of the ``atlasql.plans`` modules
(for example ``daily_counts_box_period`` or ``area_counts``); CATALOG is the
folder holding the input tables; the result is written to OUTPUT.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ("feature_counts", "shapes", "regions", "sketches", "ingest", "layout", "analytics", "anomalies", "upkeep")


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"atlasql.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="atlasql", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("catalog")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"atlasql-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.catalog)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
