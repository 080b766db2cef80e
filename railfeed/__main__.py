"""Run a named job over a folder of feed tables and write its result.

    python -m railfeed NAME FOLDER OUT [--format parquet|json|csv] [--master URL] [--job DIR]
    python -m railfeed --list

NAME is one of the jobs in ``railfeed.plans.catalog``; FOLDER holds the
Parquet tables; OUT, a new folder, receives the result.  DIR keeps the target and
progress of a job that writes: a job started again with the same DIR goes on from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    from railfeed.plans import catalog

    out = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m railfeed", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--job", default=None, help="folder of the job's target and progress")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.name and args.folder and args.out) or args.name not in available:
        parser.print_usage()
        return 2
    run = available[args.name]
    if args.job and "job" not in inspect.signature(run).parameters:
        parser.error(f"{args.name} keeps no target or progress")
    from railfeed.session import builder

    b = builder(args.master) if args.master else builder()
    spark = b.getOrCreate()
    df = run(spark, args.folder, job=args.job) if args.job else run(spark, args.folder)
    df.write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
