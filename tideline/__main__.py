"""Command line: run one named query over a folder of Parquet tables.

    python -m tideline list
    python -m tideline run hot_products --tables /data/tables --show 20
    python -m tideline run window_top_n --tables /data/tables --output /data/out/top
"""

from __future__ import annotations

import argparse

from tideline.plans.catalog import QUERIES
from tideline.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="tideline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    spark = build_session(master=args.master)
    df = QUERIES[args.query](spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
