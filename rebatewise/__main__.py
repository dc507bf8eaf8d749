"""Command line: list the jobs, or run one and write its result.

    python -m rebatewise list
    python -m rebatewise run product_catalog_upload --tables /data/tables --out /data/out/upload \\
        --format csv --set brand=norvik
    python -m rebatewise run analyst_productivity_mtd --tables /data/tables --out /data/out/mtd --set as_of=2025-10-20

``--set`` gives a job's run values by name.  A date that is not given is today.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from rebatewise.jobs import JOBS
from rebatewise.session import configure


def run_values(job, settings: list[str]) -> dict:
    """The keyword arguments of ``job`` from ``name=value`` texts, typed like the job's parameters."""
    given = {name: p for name, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    values = {name: dt.date.today() for name in given if name == "as_of"}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in given:
            raise SystemExit(f"the job has no run value {name!r}; it has: {', '.join(given) or 'none'}")
        kind = str(given[name].annotation)  # such as "dt.date | None"
        if "date" in kind:
            values[name] = dt.date.fromisoformat(text)
        else:
            values[name] = int(text) if "int" in kind else float(text) if "float" in kind else text
    return values


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="rebatewise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", required=True, help="a new folder for the result; existing paths are refused")
    run.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet", help="files in a job's order")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a run value, such as brand=norvik")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    values = run_values(JOBS[args.job], args.set)
    spark = configure(SparkSession.builder.appName(f"rebatewise-{args.job}").getOrCreate())
    writer = JOBS[args.job](spark, args.tables, **values).write.mode("errorifexists").format(args.format)
    (writer.option("header", True) if args.format == "csv" else writer).save(args.out)


if __name__ == "__main__":
    main()
