"""Command line: run one job over a folder of landing tables.

    python -m eventide JOB --input DIR --output DIR [--checkpoint DIR] [--param NAME=VALUE ...]

``JOB`` is a query name.  Jobs with their own writer (``run_JOB``) write their
tables under the output folder; any other query writes its result there as
Parquet.  Continuous jobs take ``--checkpoint`` for their saved progress.
Parameter values are read as Python literals when they parse as one.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from eventide.plans import codes, eventtime, feeds, streams, words, write_table
from eventide.session import configure, input_bytes, size_shuffles
from eventide.streaming import jobs, sinks

PLAN_MODULES = [words, eventtime, codes, feeds, streams]
STREAM_MODULES = [jobs, sinks]


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def find_job(name: str):
    for m in STREAM_MODULES:
        fn = getattr(m, f"run_{name}", None)
        if fn is not None:
            return "stream", fn
    for m in PLAN_MODULES:
        fn = getattr(m, f"run_{name}", None)
        if fn is not None:
            return "writer", fn
    for m in PLAN_MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return "query", fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="eventide")
    ap.add_argument("job")
    ap.add_argument("--input", required=True)
    ap.add_argument("--output", required=True)
    ap.add_argument("--checkpoint")
    ap.add_argument("--param", action="append", default=[])
    args = ap.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(v) for k, v in params.items()}
    spark = configure(SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate())
    size_shuffles(spark, input_bytes(spark, args.input))
    kind, fn = find_job(args.job)
    if kind == "stream":
        if not args.checkpoint:
            raise SystemExit("continuous jobs need --checkpoint")
        fn(spark, args.input, args.output, args.checkpoint, **params)
    elif kind == "writer":
        fn(spark, args.input, args.output, **params)
    else:
        write_table(fn(spark, args.input, **params), args.output)


if __name__ == "__main__":
    main()
