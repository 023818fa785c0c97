"""Run one job from the command line.

    python -m sparecast JOB FOLDER [--model MODULE:FUNCTION] [--out PATH] [--format parquet|csv] [--show N]

JOB is a function name from ``sparecast.jobs`` and FOLDER holds the backtest
tables.  ``--model`` names a forecasting function of your own for jobs that
take one; its module must be importable on every executor.  With ``--out``
the result is written there (the folder must not exist yet); otherwise the
first rows are printed.  ``spark.checkpoint.dir`` must be set (for example
with ``spark-submit --conf``) for jobs that write.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from sparecast import jobs
from sparecast.session import tune


def _parameters(job: str) -> list[str]:
    return list(inspect.signature(getattr(jobs, job)).parameters)


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and _parameters(name) in (["spark", "base"], ["spark", "base", "model"])
    )


def load_model(name: str) -> Callable:
    """The function that ``module:function`` names."""
    module, _, function = name.partition(":")
    if not module or not function:
        raise argparse.ArgumentTypeError(f"{name!r} is not of the form module:function")
    try:
        return getattr(importlib.import_module(module), function)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sparecast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--model", type=load_model)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.model and "model" not in _parameters(args.job):
        parser.error(f"{args.job} takes no model")

    spark = tune(SparkSession.builder.appName(f"sparecast-{args.job}").getOrCreate())
    options = {"model": args.model} if args.model else {}
    result = getattr(jobs, args.job)(spark, args.folder, **options)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
