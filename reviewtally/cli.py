"""Leaderboards and analytics over product reviews."""

import argparse
import re
import signal
import socket
import sys
import threading
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewtally import catalog
from reviewtally.operators.tallies import COUNT_SPECS
from reviewtally.plans.collection.transfer import import_dump
from reviewtally.session import build_session
from reviewtally.sinks.json_lines import export_reviews
from reviewtally.sinks.tables import save
from reviewtally.sources.streams import open_feed
from reviewtally.sources.tables import read_collection
from reviewtally.streaming.alerts.board_changes import start_board_changes
from reviewtally.streaming.alerts.first_seen import (
    start_first_comments,
    start_new_products,
)
from reviewtally.streaming.alerts.repeats import start_repeat_alerts
from reviewtally.streaming.leaderboards.live import start_micro_batches
from reviewtally.streaming.leaderboards.publishing import (
    BAD_LINE_POLICIES,
    FAIL,
    BadLineError,
    start_leaderboard,
)
from reviewtally.streaming.leaderboards.time_stamps import start_stamp_sort
from reviewtally.streaming.leaderboards.viewer import start_viewer_feed
from reviewtally.streaming.runner import (
    EVERY_SECOND,
    AVAILABLE_NOW,
    FolderInUseError,
    stop_gracefully,
)
from reviewtally.streaming.serving.archive import start_archive
from reviewtally.streaming.serving.product_changelog import start_product_changelog
from reviewtally.streaming.serving.product_totals import start_product_totals
from reviewtally.streaming.serving.review_store import start_review_store
from reviewtally.streaming.trends.brands import start_brand_lifts, start_running_totals
from reviewtally.streaming.trends.event_time import start_event_time_counts
from reviewtally.streaming.trends.products import (
    start_decayed_scores,
    start_heavy_products,
    start_sliding_top,
)

_COUNT_SPECS_BY_NAME = {spec.name: spec for spec in COUNT_SPECS}
_STREAMS = {
    "archive": start_archive,
    "board-changes": start_board_changes,
    "decayed-scores": start_decayed_scores,
    "event-time-counts": start_event_time_counts,
    "first-comments": start_first_comments,
    "heavy-products": start_heavy_products,
    "micro-batches": start_micro_batches,
    "product-totals": start_product_totals,
    "repeat-alerts": start_repeat_alerts,
    "running-totals": start_running_totals,
    "sliding-top": start_sliding_top,
    "stamp-sort": start_stamp_sort,
}
_STREAMS_WITH_HISTORY = {
    "brand-lifts": start_brand_lifts,
    "new-products": start_new_products,
    "product-changelog": start_product_changelog,
    "review-store": start_review_store,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name}: {catalog.get_job_summary(job)}")
        return
    if (
        args.command == "stream"
        and args.job in _STREAMS_WITH_HISTORY
        and not args.history
    ):
        parser.error(f"{args.job} needs --history")
    try:
        args.action(build_session(args.master), args)
    except FolderInUseError as error:
        parser.error(str(error))
    except StreamingQueryException as error:
        # Spark reports errors raised in a micro-batch as text, between a traceback and the query plan.
        if match := re.search(rf"\.{BadLineError.__name__}: (.*)", str(error)):
            parser.exit(
                1,
                f"stopped at a bad line; --on-bad-line quarantine sets such lines aside\n{match[1]}\n",
            )
        raise


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result = catalog.discover_jobs()[args.job](spark, args.data)
    if args.output:
        save(result, args.output, args.job)
    else:
        result.show(truncate=60)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    print(
        export_reviews(
            read_collection(spark, args.source, args.format, dict(args.option)),
            args.output,
        )
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    print(f"{import_dump(spark, args.source, args.output).count()} reviews")


def _leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    feed = _open_feed_from_args(spark, args)
    spec = _COUNT_SPECS_BY_NAME[args.by]
    _await_termination(
        start_leaderboard(
            feed,
            args.output,
            spec,
            args.batch_seconds,
            args.on_bad_line,
            interval=args.interval,
        )
    )


def _viewer(spark: SparkSession, args: argparse.Namespace) -> None:
    with ExitStack() as stack:
        writer = sys.stdout
        if args.send_to:
            host, _, port = args.send_to.rpartition(":")
            connection = stack.enter_context(
                socket.create_connection((host, int(port)))
            )
            writer = stack.enter_context(
                connection.makefile("w", encoding="utf-8", newline="")
            )
        _await_termination(
            start_viewer_feed(
                _open_feed_from_args(spark, args),
                args.output,
                writer,
                interval=args.interval,
            )
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job_kwargs = (
        {"history": read_collection(spark, args.history)}
        if args.job in _STREAMS_WITH_HISTORY
        else {}
    )
    start_query = (_STREAMS | _STREAMS_WITH_HISTORY)[args.job]
    _await_termination(
        start_query(
            _open_feed_from_args(spark, args),
            args.output,
            interval=args.interval,
            **job_kwargs,
        )
    )


def _open_feed_from_args(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return open_feed(spark, args.source, args.format, dict(args.option))


def _await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, stopping it gracefully on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_requested.set()) for signum in signals
    ]
    try:
        while not query.awaitTermination(1):
            if stop_requested.is_set():
                stop_gracefully(query)
    finally:
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)


def _option(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )

    input_options = argparse.ArgumentParser(add_help=False)
    input_options.add_argument(
        "--format", default="parquet", help="Spark data source (default: parquet)"
    )
    input_options.add_argument(
        "--option", type=_option, action="append", default=[], metavar="NAME=VALUE"
    )

    stream_options = argparse.ArgumentParser(
        add_help=False, parents=[input_options, output_options]
    )
    stream_options.add_argument(
        "--source",
        required=True,
        help="file or folder, or HOST:PORT for the format socket",
    )
    stream_options.add_argument(
        "--interval",
        default=EVERY_SECOND,
        help="time between triggers (default: %(default)s)",
    )
    stream_options.add_argument(
        "--drain",
        dest="interval",
        action="store_const",
        const=AVAILABLE_NOW,
        help="stop when nothing is left",
    )

    parser = argparse.ArgumentParser(prog="reviewtally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the jobs that `run` knows")

    run_cmd = commands.add_parser(
        "run", help="run one job on the tables of a data folder"
    )
    run_cmd.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder that holds the tables")
    run_cmd.add_argument(
        "--output",
        help="folder to write the result into, instead of showing its first rows",
    )
    run_cmd.set_defaults(action=_run)

    leaderboard_cmd = commands.add_parser(
        "leaderboard", parents=[stream_options], help="count a feed batch by batch"
    )
    leaderboard_cmd.add_argument("by", choices=_COUNT_SPECS_BY_NAME)
    leaderboard_cmd.add_argument(
        "--batch-seconds", type=int, default=1, help="width of a batch (default: 1)"
    )
    leaderboard_cmd.add_argument(
        "--on-bad-line", choices=BAD_LINE_POLICIES, default=FAIL
    )
    leaderboard_cmd.set_defaults(action=_leaderboard)

    viewer_cmd = commands.add_parser(
        "viewer",
        parents=[stream_options],
        help="send each second's brand ranking to a viewer",
    )
    viewer_cmd.add_argument(
        "--send-to",
        metavar="HOST:PORT",
        help="TCP listener to send to, instead of printing",
    )
    viewer_cmd.set_defaults(action=_viewer)

    stream_cmd = commands.add_parser(
        "stream", parents=[stream_options], help="run any other streaming job on a feed"
    )
    stream_cmd.add_argument("job", choices=sorted(_STREAMS | _STREAMS_WITH_HISTORY))
    stream_cmd.add_argument(
        "--history",
        help=f"stored reviews as Parquet, for {', '.join(_STREAMS_WITH_HISTORY)}",
    )
    stream_cmd.set_defaults(action=_stream)

    export_cmd = commands.add_parser(
        "export",
        parents=[input_options, output_options],
        help="write a collection as JSON lines",
    )
    export_cmd.add_argument(
        "--source", help="path of the collection, unless the options locate it"
    )
    export_cmd.set_defaults(action=_export)

    import_cmd = commands.add_parser(
        "import", parents=[output_options], help="load JSON lines into a data folder"
    )
    import_cmd.add_argument(
        "--source", required=True, help="file or folder of JSON lines"
    )
    import_cmd.set_defaults(action=_import)
    return parser
