"""Command line: run a named query over an export folder and store or show its result.

    python -m clickpath list
    python -m clickpath run journey --data /data/export --out /warehouse/journey
    python -m clickpath run funnel_summary --data /data/export --show 20
"""

from __future__ import annotations

import argparse
import inspect

from clickpath.plans import queries as Q
from clickpath.session import get_session
from clickpath.sources.tables import replace_table

_SKIP = {"table_path", "all_events", "events_in_range", "products", "promotions", "refresh_journey",
         "stage_table", "stream_checkpoint_root", "read_event_shards", "read_products",
         "read_promotions", "restrict_shard_dates", "read_table", "replace_table", "table_location",
         "dedupe", "merge_intraday"}


def named_queries() -> dict:
    """Public query functions of `clickpath.plans.queries` by name."""
    out = {}
    for name, fn in vars(Q).items():
        if name.startswith("_") or name in _SKIP or not inspect.isfunction(fn):
            continue
        if fn.__module__ != Q.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name.removesuffix("_query")] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickpath", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder with web_events.parquet and the catalogs")
    run.add_argument("--out", help="store the result here (atomic replace)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = get_session()
    df = queries[args.query](spark, args.data)
    if args.out:
        replace_table(df, args.out, {"query": args.query, "data": args.data})
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
