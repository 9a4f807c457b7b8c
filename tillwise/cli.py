"""Run a job or a report from the command line."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from dataclasses import fields, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import SparkSession

from tillwise.commands import COMMANDS
from tillwise.config import Rules
from tillwise.measures.catalog import MEASURES
from tillwise.session import build_session
from tillwise.sources.csv_files import write_csv
from tillwise.sources.raw import IncompleteDelivery
from tillwise.sources.rule_files import ConflictingRulesError, load_rules
from tillwise.sources.warehouse import UnfinishedTable
from tillwise.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in `argv`, then save its result or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    command = COMMANDS[options["command"]]
    spark = build_session(options.get("master"))
    try:
        result_df = command(
            spark,
            **_build_arguments(spark, inspect.signature(command).parameters, options),
        )
    except (ConflictingRulesError, IncompleteDelivery, UnfinishedTable) as exc:
        raise SystemExit(str(exc)) from exc

    if "save" not in options:
        result_df.show(options["rows"], truncate=False)
    elif options["save"].endswith(".csv"):
        write_csv(result_df, options["save"], mode="errorifexists")
    else:
        result_df.write.parquet(options["save"])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, inspect.signature(function).parameters)
    return parser


def _add_options(
    parser: argparse.ArgumentParser, parameters: Mapping[str, inspect.Parameter]
) -> None:
    parser.add_argument(
        "folder", help="the raw delivery, or the processed folder of an earlier load"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="a new folder for the result: Parquet, or CSV if named *.csv",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show when the result is not saved"
    )
    parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    if "output" in parameters:
        parser.add_argument(
            "--output",
            metavar="FOLDER",
            help="the processed folder that the job writes to",
        )
    if "rules" in parameters:
        parser.add_argument(
            "--anchor", type=date.fromisoformat, help="the date of day number 1"
        )
        parser.add_argument(
            "--cutoff", type=date.fromisoformat, help="the last date to keep"
        )
        parser.add_argument(
            "--fuel-keywords",
            nargs="*",
            metavar="WORD",
            help="words that mark a commodity as fuel",
        )
        parser.add_argument(
            "--min-unit-price", type=Decimal, help="the lowest unit price of real goods"
        )
        parser.add_argument(
            "--quantity-cap", type=int, help="the largest believable quantity"
        )
    if "updates" in parameters:
        parser.add_argument(
            "--updates",
            metavar="FOLDER",
            help="where transaction_updates lies, if not in the folder",
        )
    if "pace" in parameters:
        parser.add_argument(
            "--files-per-batch", type=int, help="the most files in one micro-batch"
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for new files this often, such as '1 minute'",
        )
    if "measures" in parameters:
        parser.add_argument(
            "--measures",
            nargs="+",
            choices=list(MEASURES),
            metavar="MEASURE",
            help="%(choices)s",
        )
    if "by" in parameters:
        parser.add_argument(
            "--by", nargs="*", metavar="ATTRIBUTE", help="the attributes to group by"
        )
    if "where" in parameters:
        parser.add_argument(
            "--where",
            nargs="*",
            metavar="ATTRIBUTE=VALUE",
            help="repeat one to allow several values",
        )
    if "holdout_days" in parameters:
        parser.add_argument(
            "--holdout-days",
            type=int,
            help="the last days to leave unseen; 0 learns from all",
        )


def _build_arguments(
    spark: SparkSession, parameters: Mapping[str, inspect.Parameter], options: Mapping
) -> dict:
    def get_overrides(config_class: type) -> dict:
        return {
            field.name: options[field.name]
            for field in fields(config_class)
            if field.name in options
        }

    arguments = {name: options[name] for name in parameters if name in options}
    if rule_overrides := get_overrides(Rules):
        arguments["rules"] = replace(
            load_rules(spark, options["folder"]), **rule_overrides
        )
    if trigger_overrides := get_overrides(Pace):
        arguments["pace"] = Pace(**trigger_overrides)
    if "where" in options:
        arguments["where"] = {}
        for condition in options["where"]:
            attribute, _, value = condition.partition("=")
            arguments["where"].setdefault(attribute, []).append(value)
    return arguments
