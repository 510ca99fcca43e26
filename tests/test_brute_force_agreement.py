"""Tests comparing exact queries that plain SQL cannot express with brute-force Python versions."""

import json
import random

import pytest

from footfall.bots import queries as bots
from footfall.bots.rate_limit import TokenBucket, find_throttled_requests
from footfall.ingest import audits, parsing
from footfall.sources.tables import SCHEMAS, create_local_table
from footfall.traffic import queries as traffic
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    epoch_to_datetime,
    make_log_df,
    generate_mutations,
    make_request,
    read_table_rows,
)


def excess_rows(requests, **bucket_params):
    rows = []
    for ip, seconds in brute_force.group_by_key(requests).items():
        if throttled := brute_force.rate_limited_seconds(seconds, **bucket_params):
            rows.append(
                (ip, len(seconds), len(throttled), epoch_to_datetime(throttled[0]))
            )
    assert rows
    return rows


def test_rate_limit_excess(spark, either_dir):
    log_rows = brute_force.filter_valid_ip_and_time(
        read_table_rows(either_dir, "access_log")
    )
    requests = {row["request_id"]: (row["ip"], row["second"]) for row in log_rows}
    assert_rows_equal(
        bots.rate_limit_excess(spark, either_dir), excess_rows(requests.values())
    )


@pytest.mark.parametrize(("capacity", "cost"), [(60, 6), (7, 5), (200_000, 30_000)])
def test_token_bucket_state_persists_across_midnight(spark, capacity, cost):
    rng = random.Random(8)
    requests = [
        (f"ip{client}", MIDNIGHT + day * 86400 + rng.randint(-spread, spread))
        for client, spread in enumerate([3, 20, 58, 62, 90, 150, 43_200] * 8)
        for day in rng.sample(range(4), 3)
        for _ in range(rng.randrange(45))
    ]
    requests += [
        ("all day", MIDNIGHT + step * 40) for step in range(-9, 2200) for _ in range(7)
    ]
    log_df = make_log_df(spark, [make_request(*pair) for pair in requests])
    assert_rows_equal(
        find_throttled_requests(log_df, TokenBucket(capacity, cost)),
        excess_rows(requests, capacity=capacity, cost=cost),
    )


def test_ip_account_groups(spark, either_dir):
    logins = [
        (("ip", row["ip"]), ("account", row["remote_user"]))
        for row in read_table_rows(either_dir, "access_log")
        if row["remote_user"] not in (None, "", "-")
        and brute_force.parse_ip_address(row["ip"])
    ]
    expected = []
    for component in brute_force.find_components(logins):
        ips = [name for node_type, name in component if node_type == "ip"]
        expected += [(ip, min(ips), len(ips), len(component) - len(ips)) for ip in ips]
    assert_rows_equal(bots.ip_account_groups(spark, either_dir), expected)


def test_path_rank(spark, either_dir):
    origin = traffic.SHOP_ORIGIN
    links = [
        (
            row["referer"].removeprefix(origin).partition("?")[0],
            row["uri"].partition("?")[0],
        )
        for row in read_table_rows(either_dir, "access_log")
        if row["uri"] is not None and (row["referer"] or "").startswith(f"{origin}/")
    ]
    assert_rows_equal(
        traffic.path_rank(spark, either_dir), brute_force.page_rank(links).items()
    )


def test_json_number_types_follow_literal_syntax(spark):
    large_int = "9" * 45
    expected_types = {
        "-0": "integer",
        large_int: "integer",
        "1" + "0" * 19: "integer",
        f"{large_int}.0": "float",
    }
    expected_types |= {
        "200.0": "float",
        "2e2": "float",
        "1e400": "float",
        "1" + "0" * 19 + ".0": "float",
    }
    lines = [
        (n, f'{{"{literal}": {literal}}}') for n, literal in enumerate(expected_types)
    ]
    profile_df = audits.profile_field_types(
        create_local_table(spark, lines, SCHEMAS["log_json_lines"])
    )
    assert_rows_equal(
        profile_df.select("field_name", "json_type"), expected_types.items()
    )


def test_json_type_mismatch_nulls_only_affected_field(spark):
    line = '{"ip": 7, "method": {"a": 1}, "uri": "/", "status": [200], "bytes": 12}'
    records_df = parsing.parse_json_lines(
        create_local_table(spark, [(1, line)], SCHEMAS["log_json_lines"])
    )
    assert_rows_equal(
        records_df.select(
            "ip", "http_method", "uri", "status", "bytes_sent", "is_corrupt"
        ),
        [(None, None, "/", None, 12, False)],
    )


def test_parsing_corrupted_json_lines_matches_brute_force(spark):
    # The record and all its corrupted copies are synthetic test data.
    record = {"ip": "a\\", "status": 200, "uri": "/é", "x": [1, True], "bytes": 2**62}
    lines = generate_mutations(
        [json.dumps(record), json.dumps([record])], '{}[]",:\\ -.e01\t', 20_000
    )

    def null_if_invalid(value, expected_type, bits=None):
        is_valid = type(value) is expected_type and (
            bits is None or -(2**bits) <= value < 2**bits
        )
        return value if is_valid else None

    expected = []
    for line_id, line in enumerate(lines):
        objects = brute_force.parse_json_objects(line)
        for item in [{}] if objects is None else objects:
            numeric_fields = null_if_invalid(
                item.get("status"), int, 31
            ), null_if_invalid(item.get("bytes"), int, 63)
            expected.append(
                (
                    line_id,
                    null_if_invalid(item.get("ip"), str),
                    *numeric_fields,
                    objects is None,
                )
            )
    lines_df = create_local_table(
        spark, enumerate(lines), SCHEMAS["log_json_lines"]
    ).repartition(4)
    records_df = parsing.parse_json_lines(lines_df)
    assert_rows_equal(
        records_df.select("line_id", "ip", "status", "bytes_sent", "is_corrupt"),
        expected,
    )
