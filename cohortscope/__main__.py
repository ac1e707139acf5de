"""Command line: list the jobs, or run one and write or show its result.

    python -m cohortscope list
    python -m cohortscope run cohort_profile /data/raw --param day=20260317 \
        --param 'keys=["4102","4200"]' --out /data/out/cohort_profile

Parameter values are read as JSON when they parse (numbers, lists), else as
text.  Without ``--out`` the first rows are printed.  The session comes from
``spark-submit`` / the environment; nothing here sets cluster resources.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv=None) -> int:
    from cohortscope.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="cohortscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding the raw tables as <name>.parquet")
    run.add_argument("--param", action="append", default=[], help="name=value (value as JSON or text)")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            params = [p for p in inspect.signature(JOBS[name]).parameters if p not in ("spark", "tables_dir")]
            doc = (inspect.getdoc(JOBS[name]) or "").split("\n")[0]
            print(f"{name}({', '.join(params)})  {doc}")
        return 0

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"cohortscope-{args.job}").getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = JOBS[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
