"""Command line: run one job over a data folder and write or show its result.

    python -m routelake list
    python -m routelake run region_weekly_avg /data/trips --output /out/avg --format parquet
    python -m routelake run top_regions /data/trips --show 20
    python -m routelake daily /landing /lake --landing-root /

Jobs write their own layers under the session's checkpoint folder; pass
``--conf spark.checkpoint.dir=<shared folder>`` when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from routelake.plans import jobs


def available_jobs() -> dict:
    """Public job functions of :mod:`routelake.plans.jobs`, by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m routelake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    run.add_argument("--output", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    daily = sub.add_parser("daily", help="run the dataflow from a CSV landing zone (safe to rerun)")
    daily.add_argument("landing", help="folder of delivered CSV files (dated subfolders allowed)")
    daily.add_argument("root", help="lake folder for bronze, silver and gold")
    daily.add_argument("--landing-root", help="strip this prefix from file paths to name the files")
    daily.add_argument("--master")
    daily.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    from routelake.session import build_session
    extra = dict(item.split("=", 1) for item in args.conf)
    if args.command == "daily":
        from routelake.plans.dataflow import run_daily_load
        from routelake.sources.landing import read_landing_csv
        spark = build_session("routelake-daily", master=args.master, extra=extra)
        routes = run_daily_load(spark, read_landing_csv(spark, args.landing, root=args.landing_root), args.root)
        print(f"typed route table: {routes.count()} rows in {args.root}/gold/routes")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = build_session(f"routelake-{args.job}", master=args.master, extra=extra)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
