"""Run one job and write its result as Parquet.

    spark-submit --py-files tickflow.zip -m tickflow JOB BASE_DIR OUTPUT [--param name=value ...]
    python -m tickflow minute_ohlcv_bars /data/market /data/out/bars

JOB is the name of a job function in ``tickflow.plans`` or
``tickflow.streaming.jobs``; BASE_DIR holds the input datasets.  Parameters
are passed to the job as keyword arguments (integers and floats are
converted).
"""

import argparse
import sys

from pyspark.sql import SparkSession

from tickflow.plans import feed, symbols, tables, ticks, topics
from tickflow.streaming import jobs

MODULES = (feed, ticks, topics, symbols, tables, jobs)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickflow", description="Run one tickflow job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("output")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (SparkSession.builder.appName(f"tickflow-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = find_job(args.job)(spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
