"""Command line: list the jobs, or run one over a data folder.

    python -m storelens list
    python -m storelens run top_products /data/retail --show 10
    python -m storelens run purchase_history_ingest /data/retail --out /shared/clean
"""

from __future__ import annotations

import argparse
import inspect
import sys

from storelens.plans import purchases, regression, rentals, sales, shoppers, students
from storelens.session import build_session
from storelens.sources import catalog
from storelens.streaming import feeds as feed_stream
from storelens.streaming import purchases as purchase_stream

MODULES = [purchases, sales, rentals, shoppers, students, regression, catalog, purchase_stream, feed_stream]


def jobs() -> dict:
    """Every public job function taking (spark, data_dir, ...) in the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="output folder, for jobs that write tables")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m storelens list`", file=sys.stderr)
        return 2
    fn = available[args.job]
    spark = build_session(args.master)
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
