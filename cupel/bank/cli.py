"""Command-line interface for the bank's daily load, streaming loads, audits, reports and models."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Sequence

from cupel.bank.catalog import get_all_jobs
from cupel.bank.feeds import ACCOUNTS, read_table
from cupel.bank.loads import streams
from cupel.bank.loads.landing import land_branch_slips
from cupel.bank.loads.medallion import (
    build_daily_config,
    erase_former_customers,
    load_all_feeds,
)
from cupel.cli import CommandLine, print_report, print_summaries
from cupel.errors import ConfigError
from cupel.quality.quarantine import QuarantineSink
from cupel.session import start_session
from cupel.sources.files import write_parquet
from cupel.sources.workspace import Workspace
from cupel.streaming.pace import Pace

STREAMS = {
    "land_postings": streams.land_postings,
    "refine_postings": streams.refine_postings,
    "upsert_accounts": streams.upsert_accounts,
    "monitor_settlements": streams.monitor_settlements,
    "check_postings": streams.check_postings,
}


def jobs(_: Namespace) -> None:
    """List the available jobs and streams."""
    print_summaries(get_all_jobs())
    print()
    print_summaries(STREAMS)


def job(arguments: Namespace) -> None:
    """Run one job over the Parquet exports, and save its result or show the first rows."""
    job_fn = get_all_jobs()[arguments.name]
    spark = start_session(arguments.name)
    options = {
        "workspace": arguments.workspace and Workspace(spark, *arguments.workspace),
        "silver": arguments.silver,
    }
    job_kwargs = {name: value for name, value in options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job_fn).parameters.keys():
        raise ConfigError(
            f"{arguments.name} takes no {' and no '.join(sorted(unsupported))}"
        )
    result_df = job_fn(spark, arguments.data, **job_kwargs)
    if arguments.output:
        write_parquet(result_df, arguments.output, "error")
    else:
        result_df.show()


def daily(arguments: Namespace) -> None:
    """Load the four CSV feeds into bronze and silver, and report what was written."""
    spark = start_session("daily")
    config = build_daily_config(
        arguments.landing,
        Workspace(spark, *arguments.workspace),
        incremental=arguments.incremental,
    )
    print_report(load_all_feeds(spark, config, arguments.journal).orderBy("run_order"))


def erase(arguments: Namespace) -> None:
    """Erase former customers from the daily load's bronze and silver layers, and report what remains."""
    report_df = erase_former_customers(
        Workspace(start_session("erase"), *arguments.workspace), arguments.journal
    )
    print_report(report_df.orderBy("layer", "dataset"))


def slips(arguments: Namespace) -> None:
    """Ingest the branches' cash slip CSV files into bronze."""
    land_branch_slips(start_session("slips"), arguments.source, arguments.target)


def stream(arguments: Namespace) -> None:
    """Run a streaming load, resuming from its checkpoint."""
    if arguments.name == "check_postings" and not arguments.data:
        raise ConfigError("check_postings needs --data, to know the accounts")
    spark = start_session(arguments.name)
    start_stream = STREAMS[arguments.name]
    options = Pace(arguments.progress, arguments.interval, arguments.files_per_batch)
    if start_stream is streams.check_postings:
        accounts_df = read_table(spark, arguments.data, ACCOUNTS.table)
        query = start_stream(
            accounts_df, arguments.source, QuarantineSink(arguments.target), options
        )
    else:
        query = start_stream(spark, arguments.source, arguments.target, options)
    query.awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the ``cupel-bank`` CLI and return its exit code."""
    cli = CommandLine("cupel-bank", __doc__)
    data_help = "the folder that holds the bank's Parquet exports"
    workspace_kwargs = {
        "nargs": 2,
        "metavar": ("DATABASE", "FOLDER"),
        "help": "where tables and files are kept",
    }
    cli.add(jobs)

    command = cli.add(job)
    command.add_argument("name", choices=get_all_jobs(), metavar="name")
    command.add_argument("--data", required=True, help=data_help)
    command.add_argument("--workspace", **workspace_kwargs)
    command.add_argument(
        "--silver",
        metavar="DATABASE",
        help="read the daily load's tables instead of refining again",
    )
    command.add_argument("--output", help="a new Parquet folder for the result")

    command = cli.add(daily)
    command.add_argument(
        "--landing", required=True, help="holds a folder of CSV files for each feed"
    )
    command.add_argument("--workspace", required=True, **workspace_kwargs)
    command.add_argument(
        "--incremental",
        action="store_true",
        help="merge only new files instead of rebuilding",
    )
    command.add_argument(
        "--journal",
        help="a folder of this run's own; a restart with it skips finished assets",
    )

    command = cli.add(erase)
    command.add_argument("--workspace", required=True, **workspace_kwargs)
    command.add_argument(
        "--journal",
        required=True,
        help="a folder of this erasure's own; a restart with it resumes",
    )

    command = cli.add(slips)
    command.add_argument("--source", required=True, help="the folder of CSV files")
    command.add_argument(
        "--target", required=True, help="the bronze folder, which is overwritten"
    )

    command = cli.add(stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    command.add_argument(
        "--target", required=True, help="the table or folder to keep current"
    )
    command.add_argument(
        "--progress", required=True, help="a shared folder of this stream's own"
    )
    command.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream ends when it has caught up",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument("--data", help=data_help)
    return cli.execute(argv)
