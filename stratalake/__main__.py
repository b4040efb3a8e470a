"""Run one job from the command line.

    python -m stratalake plans.retail.top_state_tv_buyers_from_raw /data/raw --show
    python -m stratalake plans.sales_reports.client_purchase_gaps_from_raw /data/raw \\
        --out /data/reports/client_gaps

The job is any function of (spark, folder) returning a DataFrame, named by its path
below the package. Its result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from stratalake.session import build_session


def resolve(path: str):
    module, _, name = path.rpartition(".")
    if not module:
        raise SystemExit(f"expected <module>.<function>, got {path!r}")
    return getattr(importlib.import_module(f"stratalake.{module}"), name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stratalake")
    parser.add_argument("job", help="function below the package, e.g. plans.retail.gold_from_raw")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", action="store_true", help="print the first rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = resolve(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
