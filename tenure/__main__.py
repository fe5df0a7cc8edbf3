"""Run one job from the command line.

    python -m tenure build_contributor_dataset /data/prs --master local[8] --show 20

The job's result is shown, or written as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from tenure.plans import collection, contributors, dataset_profile, incremental, modelling, raw, streams

MODULES = (contributors, raw, collection, dataset_profile, modelling, incremental, streams)


def jobs() -> dict:
    """Public job functions of the plan modules: those taking (spark, folder) and returning a DataFrame."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    ap = argparse.ArgumentParser(prog="python -m tenure", description="Run one retention-analytics job.")
    ap.add_argument("job", choices=sorted(available))
    ap.add_argument("folder", help="folder with one Parquet dataset per input table")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the launcher")
    ap.add_argument("--output-dir", default=None, help="shared folder for written tables (spark.tenure.output.dir)")
    ap.add_argument("--show", type=int, default=20, help="rows to print")
    ap.add_argument("--write", default=None, help="write the result as Parquet to this new path instead of printing")
    args = ap.parse_args(argv)

    from tenure.session import OUTPUT_CONF, builder

    b = builder(f"tenure-{args.job}", master=args.master)
    if args.output_dir:
        b = b.config(OUTPUT_CONF, args.output_dir)
    spark = b.getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
