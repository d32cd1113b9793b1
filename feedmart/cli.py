"""Run a job or a report. Jobs print their counts, and reports their rows, as one JSON object per line."""

import argparse
import json
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmart import schemas
from feedmart.detectors.inference import Detector
from feedmart.detectors.neural import OnnxDetector
from feedmart.detectors.tiles import make_colour_tile_loader
from feedmart.functions import paths
from feedmart.functions.payloads import to_json_object
from feedmart.functions.times import DateRange
from feedmart.jobs import build, deliver, enrich, land, load, maintain, merge, refresh
from feedmart.jobs.catch_up import catch_up
from feedmart.jobs.index import WORD_INDEX_TABLE, build_index, search_index
from feedmart.jobs.outcome import Outcome
from feedmart.jobs.refresh import RefreshOptions
from feedmart.operators import reports
from feedmart.session import build_session
from feedmart.sources.files import read_files
from feedmart.sources.lake import FolderLake
from feedmart.sources.star import StoredMarts
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming.loads import load_file_streams
from feedmart.streaming.runner import stream_image_listing, stream_message_files

# Read database credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {"user": "FEEDMART_DB_USER", "password": "FEEDMART_DB_PASSWORD"}


class Commands:
    """CLI subcommand handlers. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.lake = FolderLake(spark, args.lake, args.messages_at, args.images_at)
        self.warehouse = Warehouse(spark, args.warehouse)
        self.key = (
            schemas.CHANNEL_MESSAGE_KEY if args.channel_key else schemas.MESSAGE_KEY
        )

    def daily(self) -> list[Outcome]:
        """Land the feed, load the lake, detect objects and rebuild the marts."""
        return [*self.land(), *self.refresh()]

    def refresh(self) -> list[Outcome]:
        """Load the lake, detect objects and rebuild the marts."""
        return refresh.refresh_warehouse(
            self.lake,
            self.warehouse,
            self._model(),
            self.args.run_time,
            self._options(),
        )

    def catch_up(self) -> list[Outcome | DataFrame]:
        """Backfill all feed runs, landing and loading each as if it had run on schedule."""
        result = catch_up(
            *self._feed(),
            self.lake,
            self.warehouse,
            self._model(),
            self.args.limit,
            self.key,
        )
        return [result.rows.orderBy("run_at"), result]

    def land(self) -> list[Outcome]:
        """Write the feed's documents, photos and run summaries to the lake."""
        return [land.land_feed(*self._feed(), self.lake, self.args.limit)]

    def load(self) -> list[Outcome]:
        """Add the lake's new messages and images to the raw tables."""
        files = self.lake.message_files(self._dates(), self.args.landed_since)
        load_files = (
            load.upsert_messages if self.args.take_edits else load.load_messages
        )
        message_result = load_files(files, self.warehouse, self.args.run_time, self.key)
        return [
            message_result,
            load.load_images(
                self.lake.image_listing(), self.warehouse, self.key, self.lake.images_at
            ),
        ]

    def follow(self) -> list[Outcome]:
        """Run a streaming load of the files landed since the last streaming run."""
        streams = stream_message_files(self.lake), stream_image_listing(self.lake)
        load_file_streams(
            *streams, self.warehouse, self.args.run_time, self.key, self.lake.images_at
        )
        return []

    def detect(self) -> list[Outcome]:
        """Score the images that have no detection yet."""
        run_time = self.args.run_time
        skip_empty = self.args.skip_empty
        return [
            enrich.enrich_images(
                self.lake,
                self.warehouse,
                self._model(),
                run_time,
                skip_empty=skip_empty,
            )
        ]

    def build(self) -> list[Outcome]:
        """Rebuild or incrementally update the four marts."""
        build_marts = (
            merge.update_star_schema
            if self.args.incremental
            else build.build_star_schema
        )
        return [
            build_marts(
                self.warehouse,
                self.args.run_time,
                build.StarSettings(self.key, widen_calendar=True),
            )
        ]

    def compact(self) -> list[Outcome]:
        """Compact a table after many appends or merges."""
        return [
            Outcome(
                "compact", {"rows": self.warehouse[self.args.table].compact().row_count}
            )
        ]

    def pack(self) -> list[Outcome]:
        """Copy the message files into a table of a few large files."""
        return [land.pack_messages(self.lake, self.warehouse["packed_messages"])]

    def index(self) -> list[Outcome]:
        """Rebuild the word index from the marts."""
        return [
            build_index(
                StoredMarts(self.warehouse).messages(), self.warehouse[WORD_INDEX_TABLE]
            )
        ]

    def check(self) -> list[Outcome | DataFrame]:
        """Run the data quality checks, list the failures, and exit with status 1 if there are any."""
        result = deliver.check_warehouse(self.warehouse, self.key)
        return [result.rows.filter("not passed"), result]

    def release(self) -> list[Outcome]:
        """Copy the marts to another warehouse, quarantining the facts that fail a check."""
        return [
            deliver.release_marts(
                self.warehouse, Warehouse(self.spark, self.args.location), self.key
            )
        ]

    def answer(self) -> list[DataFrame]:
        """Run a table of report requests against the marts."""
        requests_df = self._read(self.args.requests, schemas.REPORT_REQUESTS)
        return [
            deliver.serve_reports(self.warehouse, requests_df).orderBy(
                "request_id", "row_no"
            )
        ]

    def relocate(self) -> list[Outcome]:
        """Copy the images to another lake folder, update the stored paths and resume detection there."""
        source = self.lake
        target = replace(self.lake, images_at=self.args.folder)
        images_df = read_files(
            source.image_listing(), source.image_folder, col("file_path")
        )
        job_args = (
            source.images_at,
            target,
            self.warehouse,
            self._model(),
            self.args.run_time,
        )
        return [maintain.relocate_images(images_df, *job_args)]

    def publish(self) -> list[Outcome]:
        """Copy the marts to a folder or a JDBC database."""
        options = {
            option: os.environ[env_var]
            for option, env_var in _CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        deliver.publish_marts(self.warehouse, self.args.location, options)
        return []

    def top_products(self) -> list[DataFrame]:
        """Report the object classes that appear in the most images."""
        return [reports.top_products(self._marts().detections(), self.args.limit)]

    def channel_activity(self) -> list[DataFrame]:
        """Report the daily activity of the channels that match a pattern."""
        return [
            reports.channel_activity(
                self._marts().channel_messages(self.args.pattern), self.args.pattern
            )
        ]

    def search(self) -> list[DataFrame]:
        """Report the newest messages that contain a query."""
        return [
            reports.search_messages(
                self._marts().messages(),
                self.args.query,
                self.args.limit,
                self.args.literal,
            )
        ]

    def best_matches(self) -> list[DataFrame]:
        """Search the word index for the messages most relevant to the query terms."""
        return [
            search_index(
                self.warehouse[WORD_INDEX_TABLE], self.args.query, self.args.limit
            )
        ]

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _feed(self) -> tuple[DataFrame, DataFrame]:
        return self._read(self.args.feed, schemas.FEED_POSTS), self._read(
            self.args.channels, schemas.TRACKED_CHANNELS
        )

    def _options(self) -> RefreshOptions:
        return RefreshOptions(
            self.key,
            self.args.landed_since,
            self.args.skip_empty,
            self.args.incremental,
        )

    def _dates(self) -> DateRange | None:
        return DateRange(*self.args.dates) if self.args.dates else None

    def _marts(self) -> StoredMarts:
        return StoredMarts(self.warehouse, self._dates())

    def _model(self) -> Callable[[], Detector]:
        if self.args.colour_model:
            return make_colour_tile_loader(
                self._read(self.args.colour_model, schemas.OBJECT_CLASSES)
            )
        model_uri, class_names_path = self.args.onnx_model
        with open(class_names_path, encoding="utf-8") as class_names_file:
            return partial(
                OnnxDetector, model_uri, class_names_file.read().splitlines()
            )


def _build_option_parser(
    *name_or_flags: str, **kwargs: object
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*name_or_flags, **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmart", description=__doc__)
    parser.add_argument("--lake", default="lake", help="root folder of the file lake")
    parser.add_argument(
        "--messages-at",
        default=paths.MESSAGE_FOLDER,
        help="the message folder, below the lake",
    )
    parser.add_argument(
        "--images-at",
        default=paths.IMAGE_FOLDER,
        help="the image folder, below the lake",
    )
    parser.add_argument(
        "--warehouse", default="warehouse", help="root folder of the tables"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO time",
    )
    parser.add_argument(
        "--channel-key",
        action="store_true",
        help="identify a message by channel and id",
    )

    feed = _build_option_parser(
        "--feed", required=True, help="Parquet table of fetched posts"
    )
    feed.add_argument(
        "--limit",
        type=int,
        help="land only so many of the newest posts of each run and channel",
    )
    channels = _build_option_parser(
        "--channels", required=True, help="Parquet table of the channel names to land"
    )
    since = _build_option_parser(
        "--landed-since",
        type=datetime.fromisoformat,
        help="open no message file older than this",
    )
    skip_empty = _build_option_parser(
        "--skip-empty",
        action="store_true",
        help="skip images that showed nothing before",
    )
    incremental = _build_option_parser(
        "--incremental",
        action="store_true",
        help="merge into the marts instead of rebuilding",
    )
    dates = _build_option_parser(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )
    query = _build_option_parser("query")
    query.add_argument("--limit", type=int, default=reports.SEARCH_LIMIT.default)
    model = argparse.ArgumentParser(add_help=False)
    model_group = model.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--onnx-model",
        nargs=2,
        metavar=("URI", "NAMES"),
        help="a network and its file of class names",
    )
    model_group.add_argument(
        "--colour-model",
        metavar="TABLE",
        help="Parquet table of classes and their colours",
    )

    parents_by_command = {
        Commands.daily: [feed, channels, model, since, skip_empty, incremental],
        Commands.refresh: [model, since, skip_empty, incremental],
        Commands.catch_up: [feed, channels, model],
        Commands.land: [feed, channels],
        Commands.load: [
            dates,
            since,
            _build_option_parser(
                "--take-edits", action="store_true", help="replace edited messages"
            ),
        ],
        Commands.follow: [],
        Commands.detect: [model, skip_empty],
        Commands.build: [incremental],
        Commands.compact: [_build_option_parser("table")],
        Commands.pack: [],
        Commands.index: [],
        Commands.check: [],
        Commands.release: [
            _build_option_parser("location", help="root folder of the released tables")
        ],
        Commands.answer: [
            _build_option_parser("requests", help="Parquet table of report requests")
        ],
        Commands.relocate: [
            model,
            _build_option_parser("folder", help="the new image folder, below the lake"),
        ],
        Commands.publish: [
            _build_option_parser("location", help="a folder or a jdbc: address")
        ],
        Commands.top_products: [
            dates,
            _build_option_parser(
                "--limit", type=int, default=reports.PRODUCT_LIMIT.default
            ),
        ],
        Commands.channel_activity: [dates, _build_option_parser("pattern")],
        Commands.search: [
            dates,
            query,
            _build_option_parser(
                "--literal", action="store_true", help="match wildcards as they are"
            ),
        ],
        Commands.best_matches: [query],
    }
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, parents in parents_by_command.items():
        name = command.__name__.replace("_", "-")
        subparsers.add_parser(name, parents=parents, help=command.__doc__).set_defaults(
            command=command
        )
    return parser


def _format_output_lines(result: Outcome | DataFrame) -> Iterable[str]:
    if isinstance(result, Outcome):
        return [json.dumps({"job": result.job, **result.counts})]
    return (line for (line,) in result.select(to_json_object("*")).toLocalIterator())


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        results = args.command(Commands(spark or build_session(), args))
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"feedmart: {error}\n")
    for result in results:
        for line in _format_output_lines(result):
            print(line)
    return int(
        any(
            isinstance(result, Outcome) and result.counts.get("passed") is False
            for result in results
        )
    )
