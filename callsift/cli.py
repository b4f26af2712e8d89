"""Answer, audit and summarise the recorded traffic of HTTP functions."""

from __future__ import annotations

import inspect
import json
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from callsift.catalog import QUERIES, STREAMS
from callsift.operators.objects import decode_triggers
from callsift.plans.answers import captures, invocations, requests, upkeep
from callsift.plans.logs import lines
from callsift.plans.models import abuse
from callsift.plans.triggers import objects
from callsift.session import get_session
from callsift.sources import schemas
from callsift.sources.files import RETENTION
from callsift.sources.tables import FORMATS, load, read_table, write_table
from callsift.streaming import sinks
from callsift.streaming.runtime import StreamSettings

# The options of the answering jobs that name a table of settings, and the other ones.
_TABLE_OPTION_SCHEMAS = {
    "routes": "route_rules",
    "policy": "cors_policies",
    "deployments": "deployments",
}
_SCALAR_OPTIONS = ("handler", "context", "debug", "log_errors")


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a data folder, and write its rows to OUTPUT/QUERY."""
    query = QUERIES[args.query]
    stores_more = "output" in inspect.signature(query).parameters
    result = query(spark, args.data, **({"output": args.output} if stores_more else {}))
    write_table(result, f"{args.output}/{args.query}", args.format)


def answer_requests(spark: SparkSession, args: Namespace) -> None:
    """Resolve recorded requests to the router's responses, and store them with the access log."""
    formats = {"source_format": args.source_format, "output_format": args.format}
    requests.answer_requests(
        spark,
        args.source,
        args.output,
        **formats,
        **_build_response_options(spark, args),
    )


def answer_invocations(spark: SparkSession, args: Namespace) -> None:
    """Acknowledge or reject direct JSON calls, and store the envelopes with the function log."""
    options = _build_response_options(spark, args) | {
        "source_format": args.source_format
    }
    invocations.answer_invocations(
        spark, args.source, args.output, output_format=args.format, **options
    )


def answer_captures(spark: SparkSession, args: Namespace) -> None:
    """Answer a folder of raw JSON Lines recordings, and report its invalid lines."""
    captures.answer_capture_files(spark, args.source, args.output, args.format)
    report = f"{args.output}/invalid_lines"
    for reason, count in read_table(
        spark, report, captures.INVALID_LINES_SCHEMA, args.format
    ).collect():
        print(f"{reason}: {count} invalid lines")


def merge_recordings(spark: SparkSession, args: Namespace) -> None:
    """Merge the responses to a table of capture lines into a table of latest responses."""
    captures.upsert_recordings(
        read_table(spark, args.source, schemas.CAPTURE_LINES), args.table
    )


def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of invocations into a table of application objects."""
    calls = read_table(spark, args.source, schemas.INVOCATIONS)
    objects.merge_changes(decode_triggers(calls), args.table)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Add a data folder's requests, their responses and its invocations to an archive."""
    upkeep.archive_responses(load(spark, args.data, "requests"), args.archive)
    for name in "requests", "invocations":
        upkeep.archive_calls(load(spark, args.data, name), args.archive, name)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace an archive's responses from before a time by daily totals, and compact the rest."""
    upkeep.expire_responses(spark, args.archive, datetime.fromisoformat(args.cutoff))


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete from an archive the calls of the users in a text file, one per line."""
    subjects = spark.read.text(args.subjects).toDF("subject").filter("subject != ''")
    for table, count in upkeep.erase(subjects, args.archive, args.ticket).items():
        print(f"{table}: {count} rows erased")


def search_logs(spark: SparkSession, args: Namespace) -> None:
    """Write the log lines that contain a text, with their context, to OUTPUT/hits."""
    found = lines.search_logs(
        spark, args.data, args.text, args.context, args.function, args.since, args.until
    )
    write_table(found, f"{args.output}/hits", args.format)


def score_peers(spark: SparkSession, args: Namespace) -> None:
    """Score the addresses in recorded requests with a saved model, into OUTPUT/peer_scores."""
    scores = abuse.score_traffic(
        read_table(spark, args.source, schemas.REQUESTS), args.model
    )
    write_table(scores, f"{args.output}/peer_scores", args.format)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from its saved progress: once over what has arrived, or continuously."""
    settings = StreamSettings(
        args.source,
        args.output,
        args.progress,
        interval=args.interval,
        batch_bytes=args.batch_bytes,
        retention=args.retention,
        file_bytes=args.file_bytes,
    )
    start = STREAMS[args.job]
    options = _build_response_options(spark, args)
    if unknown := options.keys() - inspect.signature(start).parameters.keys():
        raise SystemExit(
            f"the stream {args.job} does not take {', '.join(sorted(unknown))}"
        )
    start(spark, settings, **options).awaitTermination()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Combine the small files of a stream's responses or log, and list those that can go."""
    for path in sinks.compact(
        spark, args.output, args.table, args.file_bytes, args.retention
    ):
        print(path)


def _build_response_options(spark: SparkSession, args: Namespace) -> dict[str, Any]:
    """The answering options that were given, as keyword arguments."""
    given = {name: value for name, value in vars(args).items() if value is not None}
    options = {name: given[name] for name in _SCALAR_OPTIONS if name in given}
    if "route_handler" in given:
        options["handler"] = {
            name: pkgutil.resolve_name(code) for name, code in args.route_handler
        }
    for name in _TABLE_OPTION_SCHEMAS.keys() & given.keys():
        options[name] = read_table(
            spark, given[name], schemas.TABLES[_TABLE_OPTION_SCHEMAS[name]]
        )
    return options


def _add_response_options(sub: ArgumentParser, *, routed: bool, direct: bool) -> None:
    switch = {"action": "store_true", "default": None}
    handlers = sub.add_mutually_exclusive_group()
    handlers.add_argument(
        "--handler", type=pkgutil.resolve_name, metavar="MODULE:FUNCTION"
    )
    sub.add_argument(
        "--context", type=json.loads, help="JSON that the handler gets first"
    )
    sub.add_argument("--debug", **switch, help="put a failure's stack in the response")
    if routed:
        handlers.add_argument(
            "--route-handler",
            nargs=2,
            action="append",
            metavar=("ROUTE", "MODULE:FUNCTION"),
        )
        sub.add_argument(
            "--routes", help="a route_rules table with each function's own routes"
        )
        sub.add_argument(
            "--policies", dest="policy", help="a cors_policies table, likewise"
        )
    if direct:
        sub.add_argument(
            "--log-errors", **switch, help="also log rejected direct calls"
        )


def _add_maintenance_options(sub: ArgumentParser, file_bytes: int | None) -> None:
    sub.add_argument(
        "--file-bytes", type=int, default=file_bytes, help="combine smaller files"
    )
    sub.add_argument(
        "--retention",
        type=_seconds,
        default=RETENTION,
        help="seconds that replaced files stay",
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="callsift", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="Describe all queries and streams.").set_defaults(
        action=None
    )

    def command(
        action: Callable, *positionals: str, formats: bool = True
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        about = action.__doc__
        sub = commands.add_parser(name, help=about, description=about)
        sub.set_defaults(action=action)
        for positional in positionals:
            choices = {"query": QUERIES, "job": STREAMS}.get(positional)
            sub.add_argument(positional, choices=choices, metavar=positional.upper())
        if formats:
            sub.add_argument(
                "--format", choices=FORMATS, default="parquet", help="of the output"
            )
        return sub

    command(run, "query", "data", "output")

    sub = command(answer_requests, "source", "output")
    sub.add_argument("--source-format", choices=FORMATS, default="parquet")
    _add_response_options(sub, routed=True, direct=False)

    sub = command(answer_invocations, "source", "output")
    sub.add_argument("--source-format", choices=FORMATS, default="parquet")
    _add_response_options(sub, routed=False, direct=True)

    command(answer_captures, "source", "output").set_defaults(format="json")
    command(merge_recordings, "source", "table", formats=False)
    command(merge_changes, "source", "table", formats=False)
    command(archive, "data", "archive", formats=False)
    command(expire, "archive", "cutoff", formats=False)
    command(erase, "archive", "subjects", "ticket", formats=False)
    _add_maintenance_options(
        command(compact, "output", "table", formats=False), sinks.TARGET_FILE_BYTES
    )
    command(score_peers, "source", "model", "output")

    sub = command(search_logs, "text", "data", "output")
    sub.add_argument(
        "--context", type=int, default=2, help="lines on each side of a hit"
    )
    sub.add_argument("--function")
    sub.add_argument("--since", type=datetime.fromisoformat)
    sub.add_argument("--until", type=datetime.fromisoformat)

    sub = command(stream, "job", "source", "output", "progress", formats=False)
    sub.add_argument(
        "--interval", type=_seconds, help="seconds between batches; keeps it running"
    )
    sub.add_argument("--batch-bytes", type=int)
    _add_maintenance_options(sub, file_bytes=None)
    sub.add_argument(
        "--deployments", help="a deployments table that says which builds are debug"
    )
    _add_response_options(sub, routed=True, direct=True)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Carry out one command, on ``spark`` or on a session of its own."""
    args = _build_parser().parse_args(argv)
    if args.action is not None:
        args.action(spark or get_session(args.master), args)
        return
    described = [
        f"{command} {name}: {job.__doc__.splitlines()[0]}\n"
        for command, jobs in (("run", QUERIES), ("stream", STREAMS))
        for name, job in jobs.items()
    ]
    print("".join(described), end="")
