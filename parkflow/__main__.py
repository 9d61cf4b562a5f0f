"""Run one job over a folder of tables: ``python -m parkflow <job> <tables_dir> [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as Parquet.
``python -m parkflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parkflow.plans import exports, history, messages, pages, sites, views

MODULES = (pages, messages, views, exports, history, sites)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m parkflow", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from parkflow.session import build_session
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
