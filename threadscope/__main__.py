"""Command line: run a query over a folder of tables, or a job over raw dumps.

    python -m threadscope list
    python -m threadscope run hourly_mean_score_posts --tables /data/forum --out /results/hourly
    spark-submit --py-files threadscope.zip threadscope/__main__.py run keyword_reply_distance \\
        --tables hdfs:///data/forum --out hdfs:///results/keyword --format json
    python -m threadscope dumps keyword_depth --out /results/depth --set comments=/dumps/comments \\
        --set words=cat,dog --set max_depth=20

The session comes from `SparkSession.builder.getOrCreate()`, so master,
checkpoint folder and tuning come from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from threadscope.plans import dump_jobs, queries
from threadscope.sources import sinks
from threadscope.streaming import queries as streaming_queries


#: Parameters holding whole numbers, lists, and yes or no; all others are texts.
NUMBERS, LISTS = ("n", "k", "max_depth", "cutoff", "years", "factors", "gap"), ("words", "years")
FLAGS, ANSWERS = ("refresh",), {"yes": True, "true": True, "no": False, "false": False}


def available(*modules) -> dict:
    """Name to function for the public functions of the modules (default: all queries over tables)."""
    out = {}
    for module in modules or (queries, streaming_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                out[name] = fn
    return out


def options(pairs: list[str]) -> dict:
    """Parameters from NAME=VALUE texts."""
    found = {}
    for name, _, text in (pair.partition("=") for pair in pairs):
        kind = int if name in NUMBERS else ANSWERS.__getitem__ if name in FLAGS else str
        found[name] = [kind(part) for part in text.split(",")] if name in LISTS else kind(text)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="threadscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries and the jobs over raw dumps")
    run = sub.add_parser("run", help="run a query and write its result")
    raw = sub.add_parser("dumps", help="run a job over JSON Lines dumps; it writes its results itself")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding the forum tables")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    raw.add_argument("query", metavar="job")
    for command in (run, raw):
        command.add_argument("--out", required=True, help="where to write the result")
        command.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options",
                             help="a parameter, such as state=/folder, k=5, years=2006,2007 or words=a,b")
    args = parser.parse_args(argv)
    over_tables, over_dumps = available(), available(dump_jobs)
    if args.command == "list":
        for title, found in (("run", over_tables), ("dumps", over_dumps)):
            for name, fn in sorted(found.items()):
                print(f"{title} {name}: {fn.__doc__.strip().splitlines()[0]}")
        return 0
    found = over_tables if args.command == "run" else over_dumps
    if args.query not in found:
        parser.error(f"unknown name {args.query!r}; see `list`")
    try:
        parameters = options(args.options)
        inspect.signature(found[args.query]).bind(None, None, **parameters)
    except (TypeError, ValueError, KeyError) as e:
        parser.error(f"{args.query}: {e}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"threadscope-{args.query}").getOrCreate()
    if args.command == "run":
        sinks.write_result(found[args.query](spark, args.tables, **parameters), args.out, args.format)
    else:
        found[args.query](spark, args.out, **parameters)
    return 0


if __name__ == "__main__":
    sys.exit(main())
