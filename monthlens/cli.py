"""Run a job by name from the command line.

    python -m monthlens.cli yearly_metrics /data/outlook --out /data/out/yearly_metrics

Without ``--out`` the first rows are printed. The session is the one
``spark-submit`` provides, or a local one when run directly; jobs that store
tables write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from monthlens.plans import jobs
from monthlens.streaming import alarms, updates

#: Options that some jobs take beside the data folder, and how their text is read.
OPTIONS: dict[str, Callable[[str], object]] = {
    "metrics": lambda text: text.split(","),
    "factor": float,
    "lags": lambda text: [int(k) for k in text.split(",")],
    "start_year": int,
    "rows": int,
    "reach": int,
}


def jobs_of(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Public functions of a module that take a session, a data folder and at most options."""
    found = {}
    for name, function in vars(module).items():
        if name.startswith("_") or not isfunction(function) or function.__module__ != module.__name__:
            continue
        parameters = list(signature(function).parameters.values())
        if [p.name for p in parameters[:2]] == ["spark", "data_dir"] and all(p.name in OPTIONS for p in parameters[2:]):
            found[name] = function
    return found


JOBS = jobs_of(jobs) | jobs_of(updates) | jobs_of(alarms)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with the raw tables as Parquet")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    for name, read in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=read, help="for the jobs that take it")
    args = parser.parse_args(argv)
    options = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = options.keys() - signature(JOBS[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"monthlens-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
