"""Command-line interface. Each command is a function whose parameters become CLI arguments."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, DateTimeException
from pyspark.sql import DataFrame, SparkSession

from footfall import jobs
from footfall.catalog import QUERIES
from footfall.operators.networks import NetworkDataError
from footfall.session import build_session
from footfall.sources import filesystem
from footfall.sources.outputs import publish
from footfall.streaming import watch
from footfall.streaming.archive import LogArchive
from footfall.streaming.bots import BlockList, ClosedBotMinutes
from footfall.streaming.counts import (
    AddressCounts,
    BotAlerts,
    CountryTraffic,
    WordCounts,
)
from footfall.streaming.job import StreamJob
from footfall.streaming.sessions import AddressSessions

FILE_JOBS = {
    "count-addresses": jobs.count_addresses,
    "count-addresses-in-text": jobs.count_addresses_in_text,
    "detect-bots": jobs.detect_bots,
    "count-countries": jobs.count_countries,
    "count-countries-by-partition": jobs.count_countries_by_partition,
    "count-words": jobs.count_words,
    "copy-lines": jobs.copy_lines,
    "audit-json-files": jobs.audit_json_files,
    "profile-json-lines": jobs.profile_json_lines,
    "load-json-lines": jobs.load_json_lines,
    "load-json-files": jobs.load_json_files,
    "load-text-log": jobs.load_text_log,
    "daily-reports": jobs.write_daily_reports,
}
# Maps each streaming job to its runner function and the class that reads its output.
STREAMS = {
    "address-counts": (watch.address_counts, AddressCounts),
    "word-counts": (watch.word_counts, WordCounts),
    "bot-alerts": (watch.bot_alerts, BotAlerts),
    "closed-bot-minutes": (watch.closed_bot_minutes, ClosedBotMinutes),
    "block-list": (watch.block_list, BlockList),
    "country-traffic": (watch.country_traffic, CountryTraffic),
    "archive": (watch.archive, LogArchive),
    "sessions": (watch.sessions, AddressSessions),
}

# An invalid path, time zone or network table is reported in one line, without a traceback.
_INPUT_ERRORS = (
    AnalysisException,
    DateTimeException,
    FileExistsError,
    FileNotFoundError,
    NetworkDataError,
)

_HELP = {
    "before": "leave this UTC date (YYYY-MM-DD) and later ones for a run when they are complete",
    "data_dir": "folder that holds the input tables",
    "final": "the log has ended for good, so close the minutes that are still open",
    "inbox": "folder into which complete files are moved",
    "interval": "time between batches, such as '1 minute'; without it, catch up and stop",
    "key_file": "file that holds the secret key of the tokens",
    "limit": "rows to print",
    "log": "file, folder or glob of the log",
    "login_path": "path that the login form is posted to",
    "networks": "Parquet or CSV table with the columns network and country",
    "origin": "scheme and host of the site's own pages",
    "output": "the job's output folder",
    "retention_days": "age in days at which requests are reduced to counts",
    "text": "file, folder or glob of UTF-8 text",
    "threshold": "requests in a minute that make an address suspect",
    "today": "UTC date (YYYY-MM-DD) that ages count from; by default that of the last arrival",
    "zone": "time zone of the minutes, such as Asia/Seoul",
}


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, got {text!r}"
        )
    return int(text)


_ARGUMENT_TYPES = {int: _positive, dt.date | None: dt.date.fromisoformat}


def _add_command(subparsers, name: str, function: Callable) -> None:
    summary = inspect.getdoc(function).replace("`", "")
    signature = inspect.signature(function)
    parser = subparsers.add_parser(
        name, help=summary.splitlines()[0], description=summary
    )
    parser.set_defaults(function=function)
    for parameter in list(signature.parameters.values())[1:]:
        arg_type = _ARGUMENT_TYPES.get(parameter.annotation, str)
        help_text = _HELP[parameter.name]
        option = f"--{parameter.name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type, help=help_text)
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true", help=help_text)
        else:
            help_text += "" if parameter.default is None else " (default: %(default)s)"
            # Require --output, or the table would be written to an internal work directory.
            required = parameter.name == "output"
            parser.add_argument(
                option,
                type=arg_type,
                default=parameter.default,
                required=required,
                help=help_text,
            )
    if signature.return_annotation is DataFrame:
        parser.add_argument("--rows", type=_positive, default=20, help=_HELP["limit"])
        parser.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )


def _make_result_reader(job_class: type[StreamJob]) -> Callable[..., DataFrame]:
    def read(spark: SparkSession, output: str) -> DataFrame:
        if not filesystem.exists(spark, output):
            raise FileNotFoundError(f"no job has written to {output}")
        return job_class(spark, output).read()

    read.__doc__ = inspect.getdoc(job_class).splitlines()[0]
    return read


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(
        "footfall", description="Access-log and text analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_group(name: str, metavar: str, summary: str):
        return commands.add_parser(name, help=summary).add_subparsers(
            required=True, metavar=metavar
        )

    for name, function in FILE_JOBS.items():
        _add_command(commands, name, function)

    watch_commands = add_group("watch", "JOB", "Run a streaming job on a folder.")
    read_commands = add_group(
        "read", "JOB", "Print or save what a streaming job has stored so far."
    )
    for name, (function, job_class) in STREAMS.items():
        _add_command(watch_commands, name, function)
        _add_command(read_commands, name, _make_result_reader(job_class))

    query_commands = add_group(
        "query", "QUERY", "Run a query over a folder of Parquet tables."
    )
    for name, function in QUERIES.items():
        _add_command(query_commands, name, function)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command."""
    options = dict(vars(args))
    function, limit, save_path = (
        options.pop(name, None) for name in ("function", "rows", "save")
    )
    result = function(spark, **options)
    if isinstance(result, DataFrame):
        (publish(result, save_path) if save_path else result).show(
            limit, truncate=False
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with build_session(f"footfall {args.function.__name__}") as spark:
        try:
            run(spark, args)
        except _INPUT_ERRORS as error:
            raise SystemExit(f"footfall: {error}") from None
