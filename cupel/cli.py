"""The command line: run, check or preview a pipeline, list the rules, and profile a new source."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cupel.errors import AssetError, ConfigError
from cupel.plans.config import load_config
from cupel.plans.pipeline import read_stages, run_pipeline
from cupel.plans.preview import preview_rules
from cupel.plans.report import measure_outputs
from cupel.plans.rules import RULES
from cupel.quality.profile import profile_columns, suggest_types
from cupel.session import start_session
from cupel.sources.files import FILE_FORMATS, FileSource

LOAD_FAILED, BAD_CONFIG = 1, 2
# Reports have one row per asset or column, so this limit is enough to show them in full.
_MAX_REPORT_ROWS = 10_000


class CommandLine:
    """An argparse wrapper whose subcommands take their name and help text from their handler functions."""

    def __init__(self, program: str, description: str | None) -> None:
        self._parser = ArgumentParser(prog=program, description=description)
        self._commands = self._parser.add_subparsers(required=True, metavar="command")

    def add(self, action: Callable[[Namespace], None]) -> ArgumentParser:
        """Register ``action`` as a subcommand and return its argument parser."""
        subparser = self._commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    def execute(self, argv: Sequence[str] | None) -> int:
        """Parse ``argv``, run the selected subcommand and return the exit code."""
        arguments = self._parser.parse_args(argv)
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("cupel").setLevel(logging.INFO)
        try:
            arguments.action(arguments)
        except (ConfigError, AssetError) as error:
            print(f"{self._parser.prog}: {error}", file=sys.stderr)
            return LOAD_FAILED if isinstance(error, AssetError) else BAD_CONFIG
        return 0


def print_summaries(functions: Mapping[str, Callable[..., object]]) -> None:
    """Print each name with the first line of its function's docstring."""
    width = max(map(len, functions))
    for name, function in functions.items():
        print(
            name.ljust(width),
            (inspect.getdoc(function) or "").partition("\n")[0].replace("``", ""),
        )


def print_report(report_df: DataFrame) -> None:
    """Print a small DataFrame without truncating its values."""
    report_df.show(_MAX_REPORT_ROWS, truncate=False)


def run(arguments: Namespace) -> None:
    """Run the assets of a pipeline in order."""
    config = load_config(arguments.config, dict(arguments.set))
    spark = start_session()
    run_pipeline(spark, config, arguments.journal)
    if arguments.report:
        print_report(measure_outputs(spark, config).orderBy("run_order"))


def check(arguments: Namespace) -> None:
    """Check a pipeline and list its assets, without starting Spark."""
    for stage in read_stages(load_config(arguments.config, dict(arguments.set))):
        print(
            f"{stage.position}. {stage.layer} {stage.asset.name}: {stage.asset.write_mode} {stage.asset.target}"
        )


def preview(arguments: Namespace) -> None:
    """Show what the rules of each silver asset would do to its source, writing nothing."""
    stages = read_stages(load_config(arguments.config, dict(arguments.set)))
    spark = start_session()
    for asset in (stage.asset for stage in stages if stage.layer == "silver"):
        print(asset.name)
        print_report(
            preview_rules(spark.read.parquet(asset.source), asset.rules).orderBy(
                "rule_order", "column_name"
            )
        )


def rules(_: Namespace) -> None:
    """List the cleansing rules available to a pipeline."""
    print_summaries(RULES)


def profile(arguments: Namespace) -> None:
    """Profile the columns of a new source and suggest their types."""
    source = FileSource(arguments.path, arguments.format, infer_schema=False)
    tables = {arguments.path: source.read(start_session())}
    types_df = suggest_types(tables).select("column_name", "suggested_type")
    print_report(
        profile_columns(tables)
        .drop("table_name")
        .join(types_df, "column_name")
        .orderBy("column_name")
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the ``cupel`` CLI and return its exit code."""
    cli = CommandLine("cupel", __doc__)
    run_parser = cli.add(run)
    for subparser in (run_parser, cli.add(check), cli.add(preview)):
        subparser.add_argument("config", help="a YAML or JSON pipeline")
        subparser.add_argument(
            "--set",
            type=_variable,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="the value of ${NAME}",
        )
    run_parser.add_argument(
        "--journal",
        help="a folder of this run's own; a restart with it skips finished assets",
    )
    run_parser.add_argument(
        "--report",
        action="store_true",
        help="count the rows and ids of every output afterwards",
    )
    cli.add(rules)
    profile_parser = cli.add(profile)
    profile_parser.add_argument("path", help="a file, folder or glob")
    profile_parser.add_argument("--format", choices=FILE_FORMATS, default="csv")
    return cli.execute(argv)


def _variable(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
