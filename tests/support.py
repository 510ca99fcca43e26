"""Helpers for building inputs and comparing results."""

import datetime as dt
import math
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from footfall.sources.tables import SCHEMAS, create_local_table

UTC = dt.timezone.utc
MIDNIGHT = int(dt.datetime(2025, 10, 26, tzinfo=UTC).timestamp())


def epoch_to_datetime(second: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)


def time_text(second: int, offset_minutes: int = 0) -> str:
    tz = dt.timezone(dt.timedelta(minutes=offset_minutes))
    return (
        epoch_to_datetime(second)
        .replace(tzinfo=UTC)
        .astimezone(tz)
        .strftime("%d/%b/%Y:%H:%M:%S %z")
    )


def make_request(ip: str | None, second: int, **overrides) -> dict:
    """Build an access log row with no ingestion delay; ``overrides`` replace the defaults."""
    return {
        "ip": ip,
        "time_text": time_text(second),
        "uri": "/",
        "status": 200,
        "web_host": "web1",
        "received_at": epoch_to_datetime(second),
        **overrides,
    }


def make_log_df(spark, requests: list[dict]) -> DataFrame:
    """Build an access log from `make_request` rows; ``request_id`` defaults to the row index."""
    columns = StructType.fromDDL(SCHEMAS["access_log"]).names
    rows = [{"request_id": i, **fields} for i, fields in enumerate(requests)]
    return create_local_table(
        spark, [map(row.get, columns) for row in rows], SCHEMAS["access_log"]
    )


def generate_mutations(originals, alphabet, count):
    """Return the originals plus copies with up to three characters inserted, replaced or removed."""
    rng = random.Random(1)
    texts = list(originals)
    for _ in range(count):
        characters = list(rng.choice([original for original in originals if original]))
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(characters))
            characters[position : position + rng.randint(0, 1)] = rng.choice(
                [*alphabet, ""]
            )
        texts.append("".join(characters))
    return texts


def _normalize_value(value):
    """Convert timezone-aware datetimes to naive UTC, and arrays and structs to tuples."""
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _arrow_to_records(table: pa.Table) -> list[dict]:
    """Convert an Arrow table to dicts with naive UTC timestamps.

    Dropping the time zones in Arrow first is much faster than converting each value.
    """
    fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [_normalize_value(row) for row in _arrow_to_records(df.toArrow())]


def read_table_rows(
    data_dir: str, name: str, columns: list[str] | None = None
) -> list[dict]:
    return _arrow_to_records(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=columns)
    )


def evaluate_expression(spark, values: list, data_type: str, expression) -> list:
    """Evaluate an expression over a ``value`` column on executors, avoiding constant folding."""
    df = create_local_table(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("place", expression.alias("out")))
        )
    ]


def get_write_plans(spark, output_dir) -> list[str]:
    """Return the final physical plan tree of each query that wrote files under ``output_dir``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    write_plans = (plan for plan in plans if f"Arguments: file:{output_dir}/" in plan)
    return [
        plan.partition("\n\n")[0].partition("== Initial Plan ==")[0]
        for plan in write_plans
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], list(
            map(_normalize_value, result.fetchall())
        )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return type(left) is type(right) and left == right


def assert_rows_equal(actual: DataFrame, expected) -> None:
    """Assert that the rows match in any order, with a tolerance for floating-point values only."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
