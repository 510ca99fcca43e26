"""Run a corpus operator on a data directory: ``python -m footfall.llm QUERY DATA OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from footfall.llm import queries
from footfall.session import build_session
from footfall.sources.outputs import publish


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse CLI arguments into a ``query`` function and its ``data`` and ``output`` directories."""
    parser = argparse.ArgumentParser(
        "python -m footfall.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in inspect.getmembers(queries, inspect.isfunction):
        is_defined_in_queries = function.__module__ == queries.__name__
        if (
            is_defined_in_queries
            and "data_dir" in inspect.signature(function).parameters
        ):
            summary = (
                inspect.getdoc(function)
                .splitlines()[0]
                .replace("%", "%%")
                .replace("`", "")
            )
            subparser = subparsers.add_parser(name, help=summary)
            subparser.add_argument("data", help="folder that holds the input tables")
            subparser.add_argument(
                "output", help="new folder to write the result to, as Parquet"
            )
            subparser.set_defaults(query=function)
    return parser.parse_args(argv)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session(f"footfall {arguments.query.__name__}") as spark:
        publish(arguments.query(spark, arguments.data), arguments.output)
