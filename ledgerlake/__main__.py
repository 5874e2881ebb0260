"""Command line: run a named query over a folder of tables.

    python -m ledgerlake list
    python -m ledgerlake run clean_transactions --tables /data/tables --show 20
    python -m ledgerlake run daily_summary --tables /data/tables --output /data/out/daily --format parquet
    python -m ledgerlake ingest --kafka-servers host:9092 --topic transactions \
        --lakehouse /lake
    python -m ledgerlake load --lakehouse /lake

``ingest`` streams the topic into the lakehouse's bronze table and ``load``
promotes new bronze rows to silver.  Both go on where the last run stopped.

Queries are the functions of ``(spark, folder)`` in :mod:`ledgerlake.plans`.
Session settings (master, catalog, checkpoint folder) come from the usual
Spark configuration, for example ``spark-submit --conf`` or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerlake.plans import lakehouse_queries, reports, stream_jobs, table_jobs

MODULES = (reports, table_jobs, stream_jobs, lakehouse_queries)


def available() -> dict:
    """Query functions of ``(spark, folder)`` by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--output", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ingest = sub.add_parser("ingest", help="stream the transaction topic into bronze")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka-servers")
    source.add_argument("--source-folder", help="folder of recorded message files")
    ingest.add_argument("--topic", help="Kafka topic (with --kafka-servers)")
    ingest.add_argument("--lakehouse", required=True, help="folder of the lakehouse's tables")
    ingest.add_argument("--every", help="trigger interval such as '1 minute'; default: "
                                        "process what is available and stop")
    ingest.add_argument("--min-partitions", type=int,
                        help="split large topic partitions into at least this many tasks")
    load = sub.add_parser("load", help="promote new bronze rows to silver")
    load.add_argument("--lakehouse", required=True, help="folder of the lakehouse's tables")
    args = parser.parse_args(argv)
    if args.command == "ingest":
        return _ingest(args)
    if args.command == "load":
        from ledgerlake.plans.lakehouse import load_silver
        from ledgerlake.session import build_session
        from ledgerlake.sources.tables import Lakehouse
        load_silver(Lakehouse(build_session(app_name="ledgerlake-load"), args.lakehouse))
        return 0

    queries = available()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see 'python -m ledgerlake list'", file=sys.stderr)
        return 2
    from ledgerlake.session import build_session
    spark = build_session(app_name=f"ledgerlake-{args.query}")
    result = queries[args.query](spark, args.tables)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _ingest(args) -> int:
    from ledgerlake.session import build_session
    from ledgerlake.sources.messages import file_source, kafka_source
    from ledgerlake.plans.lakehouse import ingest_topic
    from ledgerlake.sources.tables import Lakehouse
    spark = build_session(app_name="ledgerlake-ingest")
    if args.kafka_servers:
        if not args.topic:
            print("--topic is required with --kafka-servers", file=sys.stderr)
            return 2
        records = kafka_source(spark, args.kafka_servers, args.topic,
                               min_partitions=args.min_partitions)
    else:
        records = file_source(spark, args.source_folder)
    ingest_topic(Lakehouse(spark, args.lakehouse), records, every=args.every)
    return 0


if __name__ == "__main__":
    sys.exit(main())
