"""Command line: run one job over a landing folder and write its result.

    python -m shoptide list
    python -m shoptide run province_order_summary --tables /data/landing --out /data/serving/province
    python -m shoptide show traffic_summary --tables /data/landing --rows 20

Results with a ``cur_date`` column are written as serving tables partitioned by
it (dynamic overwrite); others are written whole.  ``--format`` picks the file
format (Parquet by default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoptide.plans import (conversions, dimensions, promotions, reviews, sales, search, streams, trade,
                            traffic)
from shoptide.sinks import serving

MODULES = [dimensions, trade, sales, traffic, search, reviews, streams, conversions, promotions]


def jobs() -> dict:
    """Every job function ``(spark, tables_dir) -> DataFrame`` in the plans modules."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and fn.__doc__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoptide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet")
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("--tables", required=True)
    show.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(f"{name}: {registry[name].__doc__.strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"shoptide-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.tables)
    if args.command == "show":
        df.show(args.rows, truncate=False)
        return
    if "cur_date" in df.columns:
        serving.write_serving(df, args.out, fmt=args.format)
    else:
        df.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
