"""Command-line interface with one subcommand per job, for scheduled or manual runs.

All dates are passed as arguments, so runs are reproducible. Spark settings, such as the master and
file system credentials, come from ``spark-submit``.
"""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.jobs import backfill, daily, incremental, ingest, maintenance
from adrank.jobs.publish import RankingDelivery
from adrank.models import HISTORY_DAYS, LIST_LENGTH, TOP_CTR, TOP_VIEWS
from adrank.operators import lookups, stats
from adrank.operators.responses import JSON_OPTIONS
from adrank.plans import get_all_plans
from adrank.schemas import ADS_VIEWS, LOG_SCHEMAS, LOGS, PRODUCT_VIEWS
from adrank.session import build_session
from adrank.sources.deliveries import read_delivery
from adrank.sources.event_store import EventStore
from adrank.sources.inputs import InputSources, read_input
from adrank.sources.jdbc import DatabaseTables
from adrank.sources.serving import (
    AtomicServingTables,
    FileServingTables,
    RankingStore,
    ServingTables,
)
from adrank.streaming.closing import DailyTotalsJob
from adrank.streaming.landings import ClickLandingJob
from adrank.streaming.rankings import StreamingRankingJob
from adrank.streaming.runner import read_parquet_stream
from adrank.streaming.windows import ClickBurstJob, SlidingCtrJob

logger = logging.getLogger(__name__)

EXIT_BAD_INPUT = 2
EXIT_NOT_FOUND = 3

_DATE_ARG_KWARGS = {
    "type": date.fromisoformat,
    "required": True,
    "metavar": "YYYY-MM-DD",
}
_OPTIONS = {
    "ads-views": {
        "required": True,
        "help": "the ad log: CSV, *.parquet or an event store",
    },
    "product-views": {
        "required": True,
        "help": "the view log: CSV, *.parquet or an event store",
    },
    "advertisers": {
        "required": True,
        "help": "the active advertisers: CSV or *.parquet",
    },
    "multiline": {
        "action": "store_true",
        "help": "allow line breaks in quoted CSV fields",
    },
    "quarantine": {
        "help": "folder for CSV records with surplus fields; else they fail the job"
    },
    "tables": {
        "required": True,
        "help": "folder of the serving tables, or a jdbc: URL",
    },
    "atomic": {
        "action": "store_true",
        "help": "let a new folder commit both tables together",
    },
    "login": {
        "type": Path,
        "help": "JSON file of JDBC properties, such as user and password",
    },
    "files": {"required": True, "help": "folder for the dated CSV files of each run"},
    "run-date": {**_DATE_ARG_KWARGS, "help": "the day after the one to rank"},
    "first-run": {**_DATE_ARG_KWARGS, "help": "the first run date"},
    "last-run": {**_DATE_ARG_KWARGS, "help": "the last run date"},
    "as-of": {**_DATE_ARG_KWARGS, "help": "the day that counts as today"},
    "list-length": {"type": int, "default": LIST_LENGTH, "help": "products per list"},
    "days": {
        "type": int,
        "default": HISTORY_DAYS,
        "help": "how many days to reach back",
    },
    "append": {
        "action": "store_true",
        "help": "add to the stored days instead of replacing them",
    },
    "progress": {
        "help": "folder in which to record finished days, so that a restart skips them"
    },
    "name": {
        "required": True,
        "help": "a name for this run; a retry must use the same one",
    },
    "delivery": {"required": True, "help": "folder of delivered CSV files"},
    "rejects": {"required": True, "help": "folder of the table of rejected lines"},
    "log": {"required": True, "choices": LOGS},
    "source": {"required": True, "help": "the raw log: CSV or *.parquet"},
    "events": {"required": True, "help": "folder of the event store"},
    "inbox": {
        "required": True,
        "help": "folder with one subfolder of Parquet files per log",
    },
    "state": {
        "required": True,
        "help": "folder for the streams' results and checkpoints",
    },
    "journal": {
        "required": True,
        "help": "folder in which the job records its changes",
    },
    "archive": {"required": True, "help": "folder for the removed rows"},
    "advertiser": {"required": True, "help": "an advertiser id"},
    "model": {"required": True, "help": "topctr or topviews, in any case"},
    "data": {"required": True, "help": "folder of the Parquet tables"},
    "output": {"help": "folder for the result and all that the query writes"},
}
_INPUT_OPTIONS = (
    "ads-views",
    "product-views",
    "advertisers",
    "multiline",
    "quarantine",
    "list-length",
)
_STORE_OPTIONS = ("tables", "login")
_TARGET_OPTIONS = (*_STORE_OPTIONS, "atomic")
_DATE_RANGE_OPTIONS = ("first-run", "last-run")

# Maps each streaming job name to its factory and input logs.
_STREAMING_JOBS = {
    "top-ctr": (partial(StreamingRankingJob, TOP_CTR), [ADS_VIEWS]),
    "top-views": (
        partial(StreamingRankingJob, TOP_VIEWS, log_changes=True),
        [PRODUCT_VIEWS],
    ),
    "close-days": (DailyTotalsJob, [ADS_VIEWS]),
    "sliding-ctr": (SlidingCtrJob, [ADS_VIEWS]),
    "bursts": (ClickBurstJob, [ADS_VIEWS]),
    "landings": (ClickLandingJob, [ADS_VIEWS, PRODUCT_VIEWS]),
}


class NotFoundError(LookupError):
    """Raised when a lookup matches no stored rows."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adrank").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except NotFoundError as error:
        logger.error("%s", error)
        return EXIT_NOT_FOUND
    except ValueError as error:
        logger.error("%s", error)
        return EXIT_BAD_INPUT
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="adrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, atomic=False)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command(
        "daily",
        _daily,
        *_INPUT_OPTIONS,
        *_TARGET_OPTIONS,
        "files",
        "run-date",
        "append",
    )
    add_command(
        "backfill",
        _backfill,
        *_INPUT_OPTIONS,
        *_TARGET_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        "progress",
    )
    add_command(
        "catch-up", _catch_up, *_INPUT_OPTIONS, *_TARGET_OPTIONS, *_DATE_RANGE_OPTIONS
    )
    add_command(
        "restate",
        _restate,
        *_INPUT_OPTIONS,
        "tables",
        *_DATE_RANGE_OPTIONS,
        "journal",
        "name",
    )
    add_command(
        "publish", _publish, *_TARGET_OPTIONS, "delivery", "name", "rejects", "append"
    )
    add_command("ingest", _ingest, "log", "delivery", "events", "journal")
    add_command("archive", _archive, "log", "source", "multiline", "events", "name")
    add_command("stream", _stream, "inbox", "advertisers", "state").add_argument(
        "job", choices=_STREAMING_JOBS
    )
    add_command("purge", _purge, "tables", "advertisers", "archive", "as-of", "days")
    add_command("repair", _repair, "tables", "archive", "name", "list-length")
    add_command(
        "recommend", _recommend, *_STORE_OPTIONS, "advertiser", "model", "as-of"
    )
    add_command("history", _history, *_STORE_OPTIONS, "advertiser", "as-of", "days")
    add_command("stats", _stats, *_STORE_OPTIONS)
    query_parser = add_command("query", _query, "data", "output")
    query_parser.add_argument("plan", choices=get_all_plans(), metavar="NAME")
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {plan.__doc__.splitlines()[0]}"
        for name, plan in get_all_plans().items()
    )
    return parser


def _daily(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish both models' rankings for the day before the run date."""
    files = daily.DailyFiles(spark, args.files)
    tables = _open_store(spark, args)
    daily.run_daily(
        _build_inputs(args), files, tables, args.run_date, args.list_length, args.append
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Compute and publish rankings for a range of run dates."""
    logs = _build_inputs(args).read(spark)
    tables = _open_store(spark, args)
    run_range = (args.first_run, args.last_run)
    if args.progress:
        checkpoint = backfill.BackfillCheckpoint(spark, args.progress)
        backfill.resume_backfill(
            logs, tables, checkpoint, *run_range, k=args.list_length
        )
    else:
        backfill.backfill(logs, tables, *run_range, args.list_length)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill only the dates in a range that are missing from a serving table."""
    logs = _build_inputs(args).read(spark)
    tables = _open_store(spark, args)
    backfill.catch_up(logs, tables, args.first_run, args.last_run, args.list_length)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Restate published rankings for a range of run dates to include late-arriving events."""
    logs = _build_inputs(args).read(spark)
    tables = _open_folder_store(spark, args)
    run_range = (args.first_run, args.last_run)
    incremental.restate(
        logs, tables, args.journal, args.name, *run_range, args.list_length
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish delivered files named top_ctr_<day>.csv and top_views_<day>.csv."""
    delivery = RankingDelivery(
        args.name, read_delivery(spark, args.delivery), args.rejects
    )
    publish = delivery.append_to if args.append else delivery.replace_in
    publish(_open_store(spark, args))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new event files from a delivery and quarantine invalid lines."""
    files_df = read_delivery(spark, args.delivery)
    ingest.ingest_new_files(
        args.log, files_df, EventStore(spark, args.events), args.journal
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a raw log in an event store so later runs can prune partitions by date."""
    events_df = read_input(spark, args.source, args.multiline)
    ingest.archive_log(args.log, events_df, EventStore(spark, args.events), args.name)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    job_factory, log_names = _STREAMING_JOBS[args.job]
    job = job_factory(read_input(spark, args.advertisers), f"{args.state}/{args.job}")
    job.consume(
        *(
            read_parquet_stream(spark, f"{args.inbox}/{log}", LOG_SCHEMAS[log])
            for log in log_names
        )
    )


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Archive rows that are past the retention period or belong to inactive advertisers."""
    advertisers_df = read_input(spark, args.advertisers)
    archive = maintenance.RankingArchive(spark, args.archive)
    maintenance.purge(
        _open_folder_store(spark, args), advertisers_df, archive, args.as_of, args.days
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Archive ranking rows that are duplicated, invalid or beyond the list length."""
    archive = maintenance.RankingArchive(spark, args.archive)
    maintenance.repair(
        _open_folder_store(spark, args), archive, args.name, args.list_length
    )


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Print an advertiser's recommendations from the previous day as JSON lines, in rank order."""
    rankings_df = _open_store(spark, args).read()
    _print_rankings(
        lookups.recommendations(rankings_df, args.advertiser, args.model, args.as_of)
    )


def _history(spark: SparkSession, args: Namespace) -> None:
    """Print an advertiser's recent rankings from both models as JSON lines, latest date first."""
    rankings_df = _open_store(spark, args).read()
    _print_rankings(
        lookups.history(rankings_df, args.advertiser, args.as_of, args.days)
    )


def _stats(spark: SparkSession, args: Namespace) -> None:
    """Print summary statistics for all published rankings as one JSON document."""
    _print_json(
        stats.build_stats_document(
            stats.compute_stat_entries(_open_store(spark, args).read())
        )
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query. Write the result under --output if set, otherwise preview it."""
    plan = get_all_plans()[args.plan]
    output_path = f"{args.output}/{args.plan}" if args.output else None
    writes_tables = "output" in inspect.signature(plan).parameters
    result_df = (
        plan(spark, args.data, output=output_path)
        if writes_tables
        else plan(spark, args.data)
    )
    if output_path:
        result_df.write.mode("overwrite").parquet(f"{output_path}/result")
    else:
        result_df.show()


def _build_inputs(args: Namespace) -> InputSources:
    paths = (args.ads_views, args.product_views, args.advertisers)
    return InputSources(*paths, args.multiline, args.quarantine)


def _open_store(spark: SparkSession, args: Namespace) -> RankingStore:
    if args.tables.startswith("jdbc:"):
        jdbc_properties = json.loads(args.login.read_text()) if args.login else {}
        return DatabaseTables(spark, args.tables, jdbc_properties)
    return _open_folder_store(spark, args)


def _open_folder_store(spark: SparkSession, args: Namespace) -> FileServingTables:
    if args.tables.startswith("jdbc:"):
        raise ValueError(
            "this job works on a folder of serving tables, not on a database"
        )
    atomic_tables = AtomicServingTables(spark, args.tables)
    return (
        atomic_tables
        if args.atomic or atomic_tables.exists()
        else ServingTables(spark, args.tables)
    )


def _print_rankings(df: DataFrame) -> None:
    if df.isEmpty():
        raise NotFoundError("nothing is published for this advertiser and date")
    sorted_df = df.orderBy(F.desc("date"), F.desc("ctr"), F.desc("views"), "product_id")
    _print_json(sorted_df.withColumnRenamed(TOP_CTR.metric, TOP_CTR.metric_header))


def _print_json(df: DataFrame) -> None:
    for (line,) in df.select(F.to_json(F.struct("*"), JSON_OPTIONS)).toLocalIterator():
        print(line)
