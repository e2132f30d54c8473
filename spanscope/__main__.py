"""Command line: run one job over a data folder and print its rows.

    python -m spanscope recent_operation_counts /data/tracing --as-of 1749945600000
    python -m spanscope text_total_length /data/tracing
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from spanscope.plans import requests, spans, text, topic, traces
from spanscope.streaming import jobs

MODULES = (spans, topic, traces, requests, text, jobs)


def find_job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == m.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    ap = argparse.ArgumentParser(prog="spanscope")
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--as-of", type=int, default=None, help="epoch ms; default now")
    ap.add_argument("--rows", type=int, default=20, help="rows to print")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName(f"spanscope-{args.job}").getOrCreate()
    fn = find_job(args.job)
    kwargs = {"as_of": args.as_of} if args.as_of is not None and "as_of" in fn.__code__.co_varnames else {}
    fn(spark, args.data_dir, **kwargs).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
