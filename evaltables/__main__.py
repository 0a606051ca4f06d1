"""Run one job from the command line.

    python -m evaltables <job> <folder> [--set OPTION=VALUE ...] [--out PATH] [--show N]

``folder`` holds the input tables as ``<table>.parquet``. With ``--out`` the result is written as
Parquet to PATH; otherwise the first N rows (default 20) are shown. ``--set`` gives an option of the
job, such as ``--set seed=7``; options are the job's further arguments.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import jobs
from .session import configure


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def job_options(job: str, given: list[str]) -> dict[str, object]:
    """Options written as ``name=value``, converted to the type of the job's default."""
    defaults = {n: p.default for n, p in list(inspect.signature(getattr(jobs, job)).parameters.items())[2:]}
    out = {}
    for option in given:
        name, _, value = option.partition("=")
        if name not in defaults:
            raise ValueError(f"{job} has no option {name!r}; it has: {', '.join(defaults) or 'none'}")
        kind = type(defaults[name])
        out[name] = value.lower() in ("true", "1", "yes") if kind is bool else kind(value)
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m evaltables", description="Run one evaltables job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE", help="an option of the job")
    args = parser.parse_args(argv)
    options = job_options(args.job, args.set)
    spark = configure(SparkSession.builder.appName(f"evaltables-{args.job}").getOrCreate())
    df = getattr(jobs, args.job)(spark, args.folder, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
