"""Command line: ``python -m rsvpflow <command> ...``."""

from __future__ import annotations

import argparse

from rsvpflow.session import build_session
from rsvpflow.streaming.sinks import run_to_end


def _run_reports(args: argparse.Namespace) -> None:
    from rsvpflow.plans.report_jobs import store_reports
    spark = build_session("rsvpflow-reports")
    archive = spark.read.parquet(args.archive) if args.format == "parquet" else None
    if archive is None:
        from rsvpflow.sources.archive_csv import read_archive_csv
        archive = read_archive_csv(spark, args.archive)
    store_reports(archive, args.output, args.as_of)


def _stream_archive(args: argparse.Namespace) -> None:
    from rsvpflow.sources.log import read_log_stream
    from rsvpflow.streaming.archive import start_archive_stream
    spark = build_session("rsvpflow-archive")
    source = read_log_stream(spark, args.log, fmt=args.log_format, starting="earliest",
                             options=dict(args.option))
    base = args.archive.rstrip("/")
    query = start_archive_stream(source, args.archive, base + "_rejects", args.checkpoint,
                                 processing_time=None if args.once else args.every,
                                 metrics_path=base + "_metrics")
    run_to_end(query)


def _stream_tables(args: argparse.Namespace) -> None:
    from rsvpflow.sources.log import read_log_stream
    from rsvpflow.streaming.tables import ServingTables, prior_tables, start_tables_stream
    spark = build_session("rsvpflow-tables")
    tables = ServingTables(spark, args.tables, prior_tables(spark, args.prior))
    source = read_log_stream(spark, args.log, fmt=args.log_format, starting=args.starting,
                             options=dict(args.option))
    checkpoint = args.checkpoint.rstrip("/")
    if args.starting == "latest" and args.log_format != "kafka":
        from rsvpflow.sources.log import after_positions, fixed_start_positions
        landed = spark.read.format(args.log_format).load(args.log)
        positions = fixed_start_positions(landed, checkpoint + "_start_positions")
        source = after_positions(source, positions)
    run_to_end(start_tables_stream(source, tables, checkpoint, rejects_path=args.tables.rstrip("/") + "_rejects",
                                   processing_time=None if args.once else args.every))


def _lookup(args: argparse.Namespace) -> None:
    from rsvpflow.plans.lookups import rows_of_lookup
    from rsvpflow.streaming.tables import ServingTables
    spark = build_session("rsvpflow-lookup")
    for row in rows_of_lookup(ServingTables(spark, args.tables, {}).table, args.question, args.key).toJSON().toLocalIterator():
        print(row)


def _publish_feed(args: argparse.Namespace) -> None:
    from rsvpflow.sources.feed import read_feed_stream
    from rsvpflow.streaming.publish import start_feed_publisher
    spark = build_session("rsvpflow-publish")
    run_to_end(start_feed_publisher(read_feed_stream(spark, args.feed), args.log, args.checkpoint,
                                    fmt=args.log_format, options=dict(args.option),
                                    quarantine=args.quarantine,
                                    processing_time=None if args.once else args.every))


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not (key and equals):
        raise argparse.ArgumentTypeError(f"expected key=value, not {text!r}")
    return key, value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rsvpflow")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("run-reports", help="compute and store the three window reports")
    p.add_argument("archive", help="archive path (Parquet, or headerless CSV with --format csv)")
    p.add_argument("output", help="folder receiving query1/, query2/ and query3/")
    p.add_argument("--as-of", required=True, help="run time, ISO 8601 (UTC when no offset)")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p.set_defaults(run=_run_reports)

    p = sub.add_parser("lookup", help="answer a lookup from the tables that stream-tables keeps, one JSON row a line")
    p.add_argument("tables", help="folder of the maintained tables")
    p.add_argument("question", choices=["countries", "cities", "event", "groups", "events"],
                   help="all countries; a country's cities; an event; a city's groups; a group's events")
    p.add_argument("key", nargs="?", help="country code, event id, city or group id")
    p.set_defaults(run=_lookup)

    for name, fn, help_text in [("stream-archive", _stream_archive, "log -> flattened archive"),
                                ("stream-tables", _stream_tables, "log -> serving tables"),
                                ("publish-feed", _publish_feed, "landed feed files -> log")]:
        p = sub.add_parser(name, help=help_text)
        if name == "publish-feed":
            p.add_argument("feed", help="folder of landed feed files")
            p.add_argument("--quarantine", help="folder for lines that are not one JSON object")
        p.add_argument("log", help="Kafka topic, or landed log path")
        if name == "stream-tables":
            p.add_argument("prior", help="folder with prior_events, prior_groups, prior_cities")
            p.add_argument("tables", help="folder receiving the maintained tables")
            p.add_argument("--starting", choices=["earliest", "latest"], default="latest")
        elif name == "stream-archive":
            p.add_argument("archive", help="archive folder")
        p.add_argument("checkpoint", help="checkpoint folder (shared storage)")
        p.add_argument("--log-format", default="parquet", help="kafka, parquet, ...")
        p.add_argument("--option", action="append", type=_setting, default=[], metavar="KEY=VALUE",
                       help="setting of the log's source or sink, such as "
                            "kafka.bootstrap.servers=host:9092; may be repeated")
        p.add_argument("--every", default="30 seconds", help="micro-batch interval")
        p.add_argument("--once", action="store_true",
                       help="process what the log holds now, then stop (for schedulers)")
        p.set_defaults(run=fn)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
