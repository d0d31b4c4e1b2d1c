"""Run one job from the command line.

    python -m lakegate <job> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet to a folder that must not exist yet. ``python -m
lakegate --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from lakegate.plans import access, audits, catalog, erasure, history, records, streams

MODULES = (access, catalog, records, audits, history, erasure, streams)


def jobs() -> dict:
    """Every public job function ``(spark, tables_dir, ...)`` of the plan modules."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [q.name for q in params[:2]] != ["spark", "tables_dir"]:
                continue
            rest = params[2:]
            if all(q.default is not inspect.Parameter.empty for q in rest):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m lakegate", description="Run a lakegate job over a folder of tables.")
    p.add_argument("job", nargs="?")
    p.add_argument("tables_dir", nargs="?")
    p.add_argument("--out", help="write the result as Parquet to this new folder")
    p.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    available = jobs()
    if a.list or not a.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if a.job not in available or not a.tables_dir:
        p.error(f"unknown job {a.job!r} or missing tables_dir; see --list")
    from lakegate.session import build_session

    spark = build_session(a.master)
    df = available[a.job](spark, a.tables_dir)
    if a.out:
        df.write.mode("errorifexists").parquet(a.out)
        print(f"wrote {a.out}")
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
