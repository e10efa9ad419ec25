"""The command line: keep a warehouse, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quadrangle.catalog import Job, jobs
from quadrangle.plans.dashboard.labels import with_display_labels
from quadrangle.plans.dashboard.publish import export_year, publish_dashboard
from quadrangle.plans.intake.staging import stage_inbox
from quadrangle.plans.loads.compaction import compact_tables
from quadrangle.plans.loads.files import load_files, refresh_from_inbox
from quadrangle.plans.loads.maintenance import create_warehouse, delete_institutions
from quadrangle.plans.loads.recovery import replay_open_rejects
from quadrangle.plans.loads.relational import copy_from_database, copy_to_database
from quadrangle.schema import FEEDS, FeedSpec
from quadrangle.session import session_builder
from quadrangle.sources.database import Database
from quadrangle.sources.warehouse import Warehouse
from quadrangle.streaming.landing import read_landing
from quadrangle.streaming.upserts import start_load

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


class UsageError(Exception):
    """A mistake in the command line."""


def _feed(args: argparse.Namespace) -> FeedSpec:
    return FEEDS_BY_NAME[args.feed].also_missing(*args.also_missing)


def create(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Create the five tables, empty or filled from Parquet exports."""
    if args.exports:
        return create_warehouse(
            spark, args.exports, args.warehouse, args.replace, args.buckets
        )
    return Warehouse(spark, args.warehouse).create(args.replace, args.buckets)


def load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load CSV files of one feed, in the order given."""
    return load_files(spark, _feed(args), args.files, args.warehouse)


def refresh(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load every file of an inbox and publish the reports."""
    return refresh_from_inbox(spark, args.inbox, args.warehouse)


def stage(spark: SparkSession, args: argparse.Namespace) -> object:
    """Stage a CSV file or a whole inbox for the jobs that check and preview deliveries."""
    return stage_inbox(spark, args.inbox, args.folder)


def replay(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recover the scorecard rows that were rejected only for the given words."""
    outcomes = replay_open_rejects(Warehouse(spark, args.warehouse), args.markers)
    return (
        outcomes.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> object:
    """Combine small files, and list the paths that no retained state needs any more."""
    return compact_tables(Warehouse(spark, args.warehouse), args.retain)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream staged rows from a landing folder into the warehouse."""
    stream = read_landing(spark, _feed(args), args.landing, args.batch_bytes)
    warehouse = Warehouse(spark, args.warehouse)
    query = start_load(
        warehouse, _feed(args), stream, args.checkpoint, args.every, args.retain
    )
    query.awaitTermination()


def publish(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write the eight dashboard reports."""
    return list(publish_dashboard(spark, args.warehouse, args.output))


def export(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write one year's tables as CSV, under their display labels."""
    return export_year(spark, args.warehouse, args.output, args.year)


def delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove institutions together with all their facts."""
    ids = spark.createDataFrame([(unitid,) for unitid in args.unitids], "unitid bigint")
    return delete_institutions(Warehouse(spark, args.warehouse), ids)


def to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the five tables into the database named by spark.quadrangle.jdbc.url."""
    copy_to_database(spark, args.warehouse, Database.from_session(spark))


def from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the warehouse from the database named by spark.quadrangle.jdbc.url."""
    copy_from_database(
        Database.from_session(spark), Warehouse(spark, args.warehouse), args.replace
    )


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a job by name and show or save its result."""
    job = jobs()[args.job]
    options = dict(_parse_option(job, option) for option in args.options)
    result = job(spark, args.folder, **options)
    result = with_display_labels(result) if args.labels else result
    return result.write.parquet(args.save) if args.save else result


def _parse_option(job: Job, option: str) -> tuple[str, object]:
    """Read ``name=value``. Text parameters are taken as written, and all others as JSON."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    kinds = {parameter.name: parameter.annotation for parameter in parameters}
    name, _, text = option.partition("=")
    if name not in kinds:
        raise UsageError(
            f"{job.__name__} has no option {name!r}; its options are {list(kinds)}"
        )
    try:
        return name, text if kinds[name].startswith("str") else json.loads(text)
    except json.JSONDecodeError:
        raise UsageError(
            f"{name} takes {kinds[name]}, written as JSON, not {text!r}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrangle", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("jobs", help="List the jobs that can be run.").set_defaults(
        action=None
    )

    def command(action, *arguments: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(action=action)
        for argument in arguments:
            sub.add_argument(
                argument, choices=FEEDS_BY_NAME if argument == "feed" else None
            )
        if "feed" in arguments:
            sub.add_argument(
                "--also-missing", action="append", default=[], metavar="TEXT"
            )
        return sub

    creating = command(create, "warehouse")
    creating.add_argument("--from", dest="exports", metavar="FOLDER")
    creating.add_argument(
        "--buckets", type=int, help="store all tables in as many buckets of ids"
    )
    for sub in (creating, command(from_database, "warehouse")):
        sub.add_argument(
            "--replace", action="store_true", help="start existing tables afresh"
        )
    command(load, "feed", "warehouse").add_argument("files", nargs="+")
    command(refresh, "warehouse", "inbox")
    command(stage, "folder", "inbox")
    command(replay, "warehouse").add_argument("markers", nargs="+", metavar="word")
    retention = {"type": int, "help": "how many earlier states stay readable"}
    command(compact, "warehouse").add_argument("--retain", default=0, **retention)
    following = command(follow, "feed", "warehouse", "landing", "checkpoint")
    following.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    following.add_argument(
        "--batch-bytes", type=int, help="how much to read in one batch"
    )
    following.add_argument("--retain", **retention)
    command(publish, "warehouse", "output")
    command(export, "warehouse", "output").add_argument("year", type=int)
    command(delete, "warehouse").add_argument("unitids", nargs="+", type=int)
    command(to_database, "warehouse")
    running = command(run)
    running.add_argument("job", choices=sorted(jobs()), metavar="job")
    running.add_argument("folder")
    running.add_argument("options", nargs="*", metavar="name=value")
    running.add_argument("--save", metavar="FOLDER", help="write the result as Parquet")
    running.add_argument(
        "--labels", action="store_true", help="use the headings that readers see"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    if args.action is None:
        for name, job in sorted(jobs().items()):
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        result = args.action(session_builder().getOrCreate(), args)
    except (UsageError, OSError, AnalysisException) as error:
        sys.exit(f"quadrangle: {error}")
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(json.dumps(result, default=asdict, indent=2))
