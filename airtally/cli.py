"""Run the top-up log jobs and queries from the command line."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from airtally.catalog import (
    Query,
    discover_queries,
    get_required_arguments,
    discover_stream_jobs,
)
from airtally.jobs.batch_report import run_batch_report, write_to_database
from airtally.jobs.file_load import IncrementalFileLoader
from airtally.jobs.ingest import split_by_stage
from airtally.jobs.publishing import LOG_TOPIC, publish_logs
from airtally.jobs.retention import apply_retention
from airtally.operators.provinces import build_province_lookup
from airtally.session import build_session
from airtally.sinks.counters import RedisCounters
from airtally.sinks.jdbc import Database
from airtally.sources.brokers import (
    BATCH_CAP,
    BATCH_SECONDS,
    Broker,
    FolderBroker,
    KafkaBroker,
)
from airtally.sources.files import read_province_file
from airtally.streaming.dashboards import DashboardFeed
from airtally.streaming.report import start_live_report

_LOCATION_OPTIONS = {
    "--logs": "a log file, a pattern, or a folder of log files",
    "--provinces": "the province file: a code and a name on each line",
    "--data": "the folder that holds the archive's Parquet tables",
    "--output": "the folder for the job's tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(args)


def _batch_report(args: argparse.Namespace) -> None:
    """Write the daily and per-minute request report from log files."""
    report = run_batch_report(
        build_session("batch-report"), args.logs, args.provinces, args.output
    )
    if database := _create_database(args):
        write_to_database(report, database)


def _stream_report(args: argparse.Namespace) -> None:
    """Update the live counters and province tables from the log topics."""
    spark = build_session("stream-report")
    start_live_report(
        spark,
        _create_broker(args, args.topics),
        args.provinces,
        args.output,
        interval_seconds=args.interval,
        batch_cap=args.batch_cap,
        group=args.group,
        stored_offsets=(
            spark.read.parquet(args.offset_store) if args.offset_store else None
        ),
        positions=args.start_offsets,
        redis=RedisCounters.from_url(args.redis_url) if args.redis_url else None,
        database=_create_database(args),
    ).awaitTermination()


def _stream(args: argparse.Namespace) -> None:
    """Run a named streaming job on the log topics."""
    job_class = discover_stream_jobs()[args.job]
    needs_provinces = "provinces" in get_required_arguments(job_class)
    if needs_provinces and not args.provinces:
        raise SystemExit(f"{args.job} needs --provinces.")
    spark = build_session(args.job)
    inputs = (
        [build_province_lookup(read_province_file(spark, args.provinces))]
        if needs_provinces
        else []
    )
    job = job_class(spark, *inputs, folder=args.output)
    messages = job.subscribe(_create_broker(args, args.topics), args.batch_cap)
    job.start(messages, args.interval, args.state_partitions).awaitTermination()


def _stream_dashboards(args: argparse.Namespace) -> None:
    """Append the live totals to the three dashboard tables, with no other output."""
    spark = build_session("stream-dashboards")
    provinces = build_province_lookup(read_province_file(spark, args.provinces))
    job = DashboardFeed(spark, provinces, args.output, _create_database(args))
    messages = job.subscribe(_create_broker(args, args.topics), args.batch_cap)
    job.start(messages, args.interval).awaitTermination()


def _retain(args: argparse.Namespace) -> None:
    """Rewrite the archive, replacing records loaded before the cutoff with aggregates."""
    apply_retention(build_session("retain"), args.data, args.cutoff, args.output)


def _publish(args: argparse.Namespace) -> None:
    """Publish every line of the log files to a topic."""
    publish_logs(build_session("publish"), args.logs, args.topic, _create_broker(args))


def _load_files(args: argparse.Namespace) -> None:
    """Load log files incrementally, skipping those already loaded."""
    IncrementalFileLoader(build_session("load-files"), args.output).load(args.logs)


def _split(args: argparse.Namespace) -> None:
    """Write the log records partitioned by stage and day."""
    split_by_stage(build_session("split"), args.logs, args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on the archive."""
    query = discover_queries()[args.name]
    options = _parse_query_options(query, args.set)
    result = query(build_session(args.name), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _list(_: argparse.Namespace) -> None:
    """List the available queries and streaming jobs."""
    for heading, entries in (
        ("Queries", discover_queries()),
        ("Streaming jobs", discover_stream_jobs()),
    ):
        print(heading)
        for name, entry in sorted(entries.items()):
            print(f"  {name:28} {inspect.getdoc(entry).splitlines()[0]}")


def _parse_query_options(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into the query's optional arguments."""
    optional_params = list(inspect.signature(query).parameters.values())[2:]
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    options = {}
    for assignment in assignments:
        name, _, value = assignment.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{query.__name__} has no option {name!r}; it has {list(defaults)}."
            )
        options[name] = (
            json.loads(value) if isinstance(defaults[name], int | float) else value
        )
    return options


def _create_broker(args: argparse.Namespace, topics: Sequence[str] = ()) -> Broker:
    if args.kafka:
        return KafkaBroker(args.kafka, topics, args.kafka_options)
    return FolderBroker(args.folder, args.file_messages)


def _create_database(args: argparse.Namespace) -> Database | None:
    return Database(args.jdbc_url, args.jdbc_options) if args.jdbc_url else None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, help=_LOCATION_OPTIONS[flag])
        return subparser

    _add_database_args(
        add_command("batch-report", _batch_report, "--logs", "--provinces", "--output")
    )

    report = add_command("stream-report", _stream_report, "--provinces", "--output")
    _add_subscription_args(report)
    _add_database_args(report)
    report.add_argument(
        "--start-offsets", **_options_file_kwargs("next offsets by TOPIC-PARTITION")
    )
    report.add_argument(
        "--group", help="take over from this consumer group, history included"
    )
    report.add_argument(
        "--offset-store", help="the Parquet table that holds the group's offsets"
    )
    report.add_argument("--redis-url", help="also keep the counters in this Redis")

    stream = add_command("stream", _stream, "--output")
    _add_subscription_args(stream)
    stream.add_argument(
        "job", choices=sorted(discover_stream_jobs()), metavar="JOB", help="see 'list'"
    )
    stream.add_argument("--provinces", help=_LOCATION_OPTIONS["--provinces"])
    stream.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )

    dashboards = add_command(
        "stream-dashboards", _stream_dashboards, "--provinces", "--output"
    )
    _add_subscription_args(dashboards)
    _add_database_args(dashboards)

    publish = add_command("publish", _publish, "--logs")
    _add_broker_args(publish)
    publish.add_argument("--topic", default=LOG_TOPIC, help="default: %(default)s")

    add_command("load-files", _load_files, "--logs", "--output")
    add_command("split", _split, "--logs", "--output")

    retain = add_command("retain", _retain, "--data", "--output")
    retain.add_argument(
        "--cutoff", required=True, help="a time such as '2024-03-02 00:00'"
    )

    query = add_command("query", _query, "--data")
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="see 'list'"
    )
    query.add_argument(
        "--set", nargs="+", default=(), metavar="NAME=VALUE", help="its options"
    )
    query.add_argument(
        "--save", help="a new Parquet folder for the result (default: a preview)"
    )

    add_command("list", _list)
    return parser


def _add_subscription_args(parser: argparse.ArgumentParser) -> None:
    _add_broker_args(parser)
    parser.add_argument(
        "--topics", nargs="+", default=(), help="Kafka topics (default: all)"
    )
    parser.add_argument(
        "--batch-cap",
        type=int,
        default=BATCH_CAP,
        help="per partition and batch; 0 for no cap",
    )
    parser.add_argument(
        "--interval", type=int, default=BATCH_SECONDS, help="seconds per batch"
    )
    parser.add_argument(
        "--drain",
        dest="interval",
        action="store_const",
        const=None,
        help="stop when caught up",
    )


def _add_broker_args(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--folder", help="a folder of message files, in place of Kafka"
    )
    parser.add_argument(
        "--kafka-options", **_options_file_kwargs("Kafka connector options")
    )
    parser.add_argument(
        "--file-messages",
        type=int,
        default=BATCH_CAP,
        help="most messages in a folder's file",
    )


def _add_database_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", help="also write the dashboard tables to this database"
    )
    parser.add_argument(
        "--jdbc-options", **_options_file_kwargs("JDBC options, such as credentials")
    )


def _options_file_kwargs(description: str) -> dict:
    """Return argparse kwargs for a JSON options file, which keeps secrets off the command line."""
    return {
        "type": lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        "default": {},
        "metavar": "FILE",
        "help": f"a JSON file of {description}",
    }
