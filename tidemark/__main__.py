"""Run one job over a folder of recorded tables and write its result.

    python -m tidemark admissions.sessions_watermarked /data/tables /data/out/sessions

The job is ``<module>.<function>`` from ``tidemark.plans``; the result is
written as Parquet (``--format json`` for JSON Lines).  Output and progress of
delivery jobs go below ``spark.checkpoint.dir``, which must name a folder
every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function named ``<module>.<function>`` in ``tidemark.plans``."""
    module_name, _, function = job.partition(".")
    if not function or module_name.startswith("_") or function.startswith("_"):
        raise SystemExit(f"name a job as <module>.<function>, not {job!r}")
    module = importlib.import_module(f"tidemark.plans.{module_name}")
    fn = getattr(module, function, None)
    if not callable(fn):
        raise SystemExit(f"no job {function!r} in tidemark.plans.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in tidemark.plans, e.g. admissions.sessions_watermarked")
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
