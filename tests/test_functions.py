"""Test column expressions against Python's standard parsers. All malformed input is synthetic."""

import ipaddress
import json
import operator
import random
import re
import urllib.parse

import pytest
from pyspark.sql import functions as F

from footfall.functions import addresses, arrays, numbers, text, times, uris
from footfall.functions.json_records import first_value_records, whole_value_records
from footfall.operators.networks import with_ip_ranges
from footfall.session import settings
from footfall.sources.json_logs import record_type
from footfall.sources.tables import create_local_table
from tests import awkward_tables, brute_force
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    evaluate_expression,
    generate_mutations,
    time_text,
)


@pytest.fixture
def value(spark):
    return F.col("value")


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "lenient"])
def either_sql_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_log_timestamps(spark, value):
    valid_times = [
        time_text(second, offset)
        for second in (0, MIDNIGHT)
        for offset in (-1080, 0, 345)
    ]
    valid_times += ["29/fEB/2024:23:59:59 -0000", "10/Oct/1582:00:00:00 +0100"]
    inputs = generate_mutations(
        valid_times + awkward_tables.UNPARSEABLE_TIMES, "0123456789 +-/:\nM٣", 8000
    )
    actual = evaluate_expression(
        spark, inputs, "string", times.parse_log_epoch_seconds(value)
    )
    assert dict(zip(inputs, actual)) == {
        time: brute_force.parse_epoch_second(time) for time in inputs
    }


def test_minute_label_handles_dst_transition(spark, value):
    seconds = [-1, MIDNIGHT + 1859, MIDNIGHT + 5459, None]
    assert evaluate_expression(
        spark, seconds, "bigint", times.minute_label(value, "Europe/Berlin")
    ) == [
        "1970-01-01 00:59",
        "2025-10-26 02:30",
        "2025-10-26 02:30",
        None,
    ]


def test_address_keys(spark, value):
    seed_inputs = awkward_tables.VALID_ADDRESSES + awkward_tables.INVALID_ADDRESSES
    inputs = generate_mutations(seed_inputs, "0125f:::..F \n", 20_000)
    key_and_validity = F.struct(
        addresses.address_key(value), addresses.is_address(value)
    )
    parsed_ips = {ip: brute_force.parse_ip_address(ip) for ip in inputs}
    assert dict(
        zip(inputs, evaluate_expression(spark, inputs, "string", key_and_validity))
    ) == {
        ip: (None, False) if address is None else (address.packed.hex(), True)
        for ip, address in parsed_ips.items()
    }


def test_ip_ranges_for_every_cidr_prefix_length(spark):
    rng = random.Random(2)
    cidr_blocks = [
        network_cls((ip_int, prefix_length), strict=False)
        for network_cls, bits in (
            (ipaddress.IPv4Network, 32),
            (ipaddress.IPv6Network, 128),
        )
        for prefix_length in range(bits + 1)
        for ip_int in (0, rng.getrandbits(bits), 2**bits - 1)
    ]
    networks_df = create_local_table(
        spark, [(str(block),) for block in cidr_blocks], "network string"
    )
    assert_rows_equal(
        with_ip_ranges(networks_df),
        [
            (str(b), b.version, b.prefixlen, b[0].packed.hex(), b[-1].packed.hex())
            for b in cidr_blocks
        ],
    )


def test_next_key_carries_and_returns_null_on_overflow(spark, value):
    keys = ["00000009", "0a00ffff", "efffffff", "ffffffff", None]
    assert evaluate_expression(spark, keys, "string", addresses.next_key(value)) == [
        "0000000a",
        "0a010000",
        "f0000000",
        None,
        None,
    ]


@pytest.mark.parametrize("first_value_only", [False, True])
def test_json_records(spark, value, first_value_only):
    record = {"a": [1, {"ip": "x"}], "ip": '1"2', "b": "c\\"}
    seed_inputs = [
        json.dumps(record),
        json.dumps([record] * 2, indent=1),
        '[{"ip":"a"},{"ip":"b"}]',
    ]
    inputs = generate_mutations(
        seed_inputs * 5 + awkward_tables.JSON_LINES, '{}[]",:\\ \nx1', 20_000
    )
    parse = first_value_records if first_value_only else whole_value_records
    actual = evaluate_expression(
        spark, inputs, "string", parse(value, record_type(["ip"]))["ip"]
    )
    for line, ips in zip(inputs, actual):
        objects = brute_force.parse_json_objects(line, first_value_only)
        if objects is None:
            assert ips is None, line
        elif all(isinstance(item.get("ip"), str | None) for item in objects):
            assert ips == tuple(item.get("ip") for item in objects), line


def test_lines_split_only_on_cr_and_lf(spark, value):
    inputs = generate_mutations(awkward_tables.TEXTS[:-1], "\r\n a", 2000)
    assert evaluate_expression(spark, inputs, "string", text.split_lines(value)) == [
        tuple(line.decode() for line in body.encode().splitlines()) for body in inputs
    ]


def test_ascii_tokens_split_on_non_ascii_letters(spark, value):
    actual = evaluate_expression(
        spark, ["Dem's x_1 \u212aelvin été"], "string", text.ascii_tokens(value)
    )
    assert actual == [("Dem", "s", "x_1", "elvin", "t")]


def test_unicode_lower_case(spark, value):
    words = ["ΟΔΟΣ", "İI", "ẞ", "𐐀", "E\u0301"]
    assert evaluate_expression(spark, words, "string", text.unicode_lower(value)) == [
        w.lower() for w in words
    ]


def test_search_query_tokenization(spark, value):
    queries = generate_mutations(
        ["q=Ab+cd%2Cef%zz", "aq=1&q=%41%C3%A9b&q=2"], "q=&%?4aF+é\n", 5000
    )
    tokens_col = text.ascii_tokens(uris.decode_ascii(uris.query_parameter(value, "q")))
    expected = []
    for query in queries:
        encoded = next(
            (param[2:] for param in query.split("&") if param.startswith("q=")), ""
        )
        tokens = re.findall(rb"\w+", urllib.parse.unquote_to_bytes(encoded))
        expected.append(tuple(token.decode() for token in tokens))
    assert (
        evaluate_expression(
            spark, [f"/s?{query}" for query in queries], "string", tokens_col
        )
        == expected
    )


def test_array_reductions(spark, value):
    reductions = F.array(
        arrays.reduce_left(value, operator.add),
        arrays.exact_product(value),
        arrays.reduce_left(value, operator.sub),
        arrays.reduce_right(value, operator.sub),
    )
    assert evaluate_expression(
        spark, [[1, 2, 3, 4, 5], [10, 5, 2], [7], []], "array<int>", reductions
    ) == [
        (15, 120, -13, 3),
        (17, 100, 3, 7),
        (7, 7, 7, 7),
        (None,) * 4,
    ]


def test_exact_product_at_int64_boundary(spark, value):
    int_min = awkward_tables.INT_MIN
    inputs = [[int_min, int_min, 2], [int_min, int_min, 2, -1], [int_min] * 9 + [0]]
    assert evaluate_expression(
        spark, inputs, "array<int>", arrays.exact_product(value)
    ) == [None, -(2**63), 0]


def test_division_truncates_and_returns_null_for_zero_divisor(spark, value):
    quotient_and_remainder = F.array(
        numbers.quotient(F.lit(-7), value), numbers.remainder(F.lit(-7), value)
    )
    assert evaluate_expression(spark, [2, -2, 0], "int", quotient_and_remainder) == [
        (-3, -1),
        (3, -1),
        (None, None),
    ]


def test_bucketize(spark, value):
    grade = numbers.bucketize(value, {"B": 80, "A": 90}, "C")
    assert evaluate_expression(spark, [90, 85, 75, None], "int", grade) == [
        "A",
        "B",
        "C",
        None,
    ]
