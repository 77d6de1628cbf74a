"""Command line: ``python -m larder <command> ...`` (or the same under spark-submit).

    refresh SOURCE_DIR            rebuild the nine dw tables and the dw_mart views
    refresh-csv SURVEY ORDERS CLICKS REVIEWS LEXICON
                                  the same from the original CSV exports
    report NAME SOURCE_DIR [-n N] print the first N rows of a report
    list                          list the report names
"""

from __future__ import annotations

import argparse
import inspect

from larder import queries
from larder.plans import loads
from larder.session import build_session


def _reports() -> dict:
    found = {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__ and name != "built_tables"
    }
    for name in ("customer_survey_load", "orders_load", "clickstream_load", "reviews_load",
                 "warehouse_refresh", "staging_exports", "fact_orders_layout"):
        found[name] = getattr(loads, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("source_dir")
    refresh_csv = sub.add_parser("refresh-csv")
    for arg in ("survey", "orders", "clicks", "reviews", "lexicon"):
        refresh_csv.add_argument(arg)
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("source_dir")
    report.add_argument("-n", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_reports())))
        return
    spark = build_session()
    if args.command == "refresh":
        loads.warehouse_refresh(spark, args.source_dir).show(truncate=False)
    elif args.command == "refresh-csv":
        loads.warehouse_refresh_from_csv(
            spark, args.survey, args.orders, args.clicks, args.reviews, args.lexicon
        ).show(truncate=False)
    else:
        _reports()[args.name](spark, args.source_dir).show(args.n, truncate=False)


if __name__ == "__main__":
    main()
