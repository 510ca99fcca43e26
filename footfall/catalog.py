"""Registry of queries by name, with reference SQL for validating those with exact results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from footfall.bots import queries as bots
from footfall.geo import queries as geo
from footfall.ingest import queries as ingest
from footfall.models import queries as models
from footfall.roster import queries as roster
from footfall.streaming import queries as streaming
from footfall.text import queries as text
from footfall.traffic import queries as traffic

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (traffic, bots, geo, text, ingest, streaming, models, roster)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def read_sql(path: str) -> str:
    """Read a SQL file from this package, recursively expanding ``-- include <file>`` lines."""
    sql = (resources.files("footfall") / path).read_text("utf-8")
    return _INCLUDE.sub(lambda match: read_sql(match[1]), sql)


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the named query, or None if it has none.

    The SQL is read from ``<name>.sql`` in the query's package and expects views named after the
    input tables.
    """
    path = f"{QUERIES[name].__module__.split('.')[1]}/{name}.sql"
    return read_sql(path) if (resources.files("footfall") / path).is_file() else None
