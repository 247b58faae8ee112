"""Run one job from the command line and write its result as Parquet.

    python -m sanitas <module>.<job> <warehouse root> <output folder>

For example `python -m sanitas questions.savings_at_state_average /data/warehouse /data/out/savings`.
`<module>` is one of the modules under `sanitas.plans` or `sanitas.streaming.jobs` (as
`streaming.jobs`). The session comes from the environment (`spark-submit` or a local master).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="sanitas", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.job, e.g. reports.rolling_municipal_spend")
    parser.add_argument("root", help="warehouse folder holding one <table>.parquet per table")
    parser.add_argument("output", help="folder the result is written to (overwritten)")
    args = parser.parse_args()
    module_name, _, job_name = args.job.rpartition(".")
    package = "sanitas.streaming" if module_name == "streaming.jobs" else "sanitas.plans"
    module = importlib.import_module(f"{package}.{module_name.split('.')[-1]}")
    job = getattr(module, job_name)
    spark = SparkSession.builder.appName(f"sanitas {args.job}").getOrCreate()
    job(spark, args.root).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
