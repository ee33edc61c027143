"""Run one query over a data folder and write its result.

    python -m orderlens.run --data /path/to/tables --query sales_commissions --out /path/to/result

The data folder holds the feeds as Parquet tables (crate_orders,
invoice_docs, deliveries). Queries are the functions of the modules in
``orderlens.plans`` that take (spark, data_dir); ``--list`` prints them with
the first line of their description.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from orderlens import plans
from orderlens.session import build_session
from orderlens.sources.sinks import CSV_OPTIONS


def available_queries() -> dict:
    """Query name -> function, found by looking at the plan modules."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        mod = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_") or name in ("load_clean_orders", "load_invoices"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", help="folder holding the feed tables")
    parser.add_argument("--query", help="query name")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available_queries()
    if args.list:
        width = max(len(n) for n in queries)
        for name in sorted(queries):
            summary = (queries[name].__doc__ or "").strip().splitlines()[0] if queries[name].__doc__ else ""
            print(f"{name:<{width}}  {summary}")
        return
    if not (args.data and args.query and args.out):
        parser.error("--data, --query and --out are required")
    spark = build_session("orderlens-" + args.query, args.master)
    df = queries[args.query](spark, args.data)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.options(**CSV_OPTIONS).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
