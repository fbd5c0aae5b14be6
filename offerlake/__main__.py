"""Run one named query on a folder of stored tables.

    python -m offerlake full_run /data/crawl --out /data/results/catalog
    python -m offerlake reject_report /data/crawl --show 20

Without ``--out`` the first rows are printed.  ``--master`` picks the Spark
master when the command starts its own session (default ``local[*]``).
"""

from __future__ import annotations

import argparse
import inspect

from offerlake import queries
from offerlake.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv=None) -> None:
    known = available()
    parser = argparse.ArgumentParser(prog="python -m offerlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=sorted(known))
    parser.add_argument("folder", help="folder holding payloads.parquet, sources.parquet, ...")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = known[args.query](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
