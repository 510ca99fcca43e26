"""Test that all IP geolocation methods match brute force and invalid network data is rejected."""

import ipaddress
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.catalog import QUERIES
from footfall.geo import database, enrichment, history, reports
from footfall.geo.range_search import mapped_search
from footfall.geo.releases import Release, ReleaseStore
from footfall.geo.stretches import build_disjoint_ranges
from footfall.operators.networks import NetworkDataError, NetworkIndex
from footfall.plans.workspace import materialize
from footfall.sources.files import read_networks
from footfall.sources.tables import SCHEMAS, create_local_table, read_table
from tests import awkward_tables, brute_force
from tests.support import (
    assert_rows_equal,
    evaluate_expression,
    epoch_to_datetime,
    make_log_df,
    generate_mutations,
    make_request,
    collect_rows,
)


def build_network_index(spark, networks):
    return NetworkIndex(create_local_table(spark, networks, SCHEMAS["geo_networks"]))


@pytest.fixture(scope="module")
def nested():
    """Return random nested CIDR blocks and expected lookups for their boundary and adjacent IPs."""
    rng = random.Random(7)
    networks = dict(awkward_tables.NETWORKS)
    ips = awkward_tables.VALID_ADDRESSES + awkward_tables.INVALID_ADDRESSES
    for network_cls, bits in [
        (ipaddress.IPv4Network, 32),
        (ipaddress.IPv6Network, 128),
    ] * 6:
        ip_int = rng.getrandbits(bits - 2) + (1 << bits - 2)
        for prefix_length in rng.sample(range(3, bits + 1), 7):
            block = network_cls((ip_int, prefix_length), strict=False)
            networks[str(block)] = rng.choice([None, "A", "B", "C"])
            ips = ips + [
                str(ip) for ip in (block[0] - 1, block[0], block[-1], block[-1] + 1)
            ]
    return networks.items(), {
        ip: brute_force.lookup_network(ip, networks) for ip in ips
    }


def test_locate(spark, either_plan, nested):
    networks, expected_by_ip = nested
    located_df = build_network_index(spark, networks).locate(
        create_local_table(spark, zip(expected_by_ip), "ip string")
    )
    assert_rows_equal(
        located_df, [(ip, *location) for ip, location in expected_by_ip.items()]
    )


def test_with_country_enriches_every_row_including_duplicates(
    spark, either_plan, nested
):
    networks, expected_by_ip = nested
    ips = list(expected_by_ip) * 3
    enriched_df = enrichment.with_country(
        create_local_table(spark, zip(ips), "ip string"),
        build_network_index(spark, networks),
    )
    assert_rows_equal(enriched_df, [(ip, *expected_by_ip[ip]) for ip in ips])


@pytest.mark.parametrize(
    "report", [reports.top_countries, reports.top_countries_by_partition]
)
def test_country_counts(spark, either_plan, nested, report):
    networks, expected_by_ip = nested
    ips = list(expected_by_ip) + ["10.0.0.1"] * 200
    counts_df = report(
        create_local_table(spark, zip(ips), "ip string"),
        build_network_index(spark, networks),
    )
    assert_rows_equal(counts_df, Counter(expected_by_ip[ip][1] for ip in ips).items())


def test_country_udf_works_in_sql_and_dataframe_api(spark, either_plan, nested):
    networks, expected_by_ip = nested
    country_udf = enrichment.register_country_function(
        build_network_index(spark, networks), "country_of"
    )
    clients_df = create_local_table(spark, zip(expected_by_ip), "client string")
    assert_rows_equal(
        clients_df.select("client", country_udf(F.concat("client", F.lit("")))),
        [(ip, country) for ip, (_, country) in expected_by_ip.items()],
    )
    counts_df = spark.sql(
        "SELECT country_of(client) AS country, count(*) FROM {clients}"
        " WHERE country_of(client) <> 'A' GROUP BY country",
        clients=clients_df,
    )
    expected = Counter(
        country for _, country in expected_by_ip.values() if country not in ("A", None)
    )
    assert_rows_equal(counts_df, expected.items())


def test_country_udf_handles_malformed_input(spark, either_plan):
    # The malformed IP addresses and invalid UTF-8 are synthetic test data.
    seed_inputs = awkward_tables.VALID_ADDRESSES + awkward_tables.INVALID_ADDRESSES
    inputs = generate_mutations(seed_inputs, "0125f:::..F \n\0", 5000)
    country_udf = enrichment.register_country_function(
        build_network_index(spark, awkward_tables.NETWORKS.items())
    )
    assert evaluate_expression(spark, inputs, "string", country_udf("value")) == [
        brute_force.lookup_network(ip, awkward_tables.NETWORKS)[1] for ip in inputs
    ]
    string_col = F.col("value").cast("string")
    assert evaluate_expression(
        spark, [b"\xff10.0.0.1"], "binary", country_udf(string_col)
    ) == ["Unknown"]


def test_range_search_spans_multiple_memory_mapped_files(spark, nested):
    networks, expected_by_ip = nested
    ranges_df = materialize(build_disjoint_ranges(build_network_index(spark, networks)))
    search_udf = F.arrow_udf(
        mapped_search(ranges_df, file_bytes=1000), "country string"
    )
    actual = evaluate_expression(
        spark, list(expected_by_ip), "string", search_udf("value")["country"]
    )
    assert actual == [country for _, country in expected_by_ip.values()]


def test_stored_ranges_can_be_read_as_networks(spark, awkward_dir, tmp_path):
    QUERIES["geo_ranges_load"](spark, awkward_dir, str(tmp_path / "ranges"))
    ips = awkward_tables.VALID_ADDRESSES
    index = NetworkIndex(read_networks(spark, str(tmp_path / "ranges")))
    expected = [
        (ip, *brute_force.lookup_network(ip, awkward_tables.NETWORKS)) for ip in ips
    ]
    assert_rows_equal(
        index.locate(create_local_table(spark, zip(ips), "ip string")), expected
    )


def test_release_serves_lookups_and_reports_changed_ranges(
    spark, either_plan, tmp_path
):
    cidr_blocks = [
        ("10.0.0.0/24", "A"),
        ("10.0.1.0/24", "A"),
        ("255.255.255.0/24", "B"),
        ("::/127", None),
    ]
    networks_df = create_local_table(spark, cidr_blocks, SCHEMAS["geo_networks"])
    changes = [
        ("10.0.0.128/25", "B", False),
        ("10.0.1.0/24", "B", False),
        ("10.0.1.7/32", "A", False),
    ]
    changes += [
        ("255.255.255.0/24", "B", True),
        ("::1/128", None, False),
        ("::2/128", None, False),
    ]
    updates = [
        (update_id, *change, epoch_to_datetime(0))
        for update_id, change in enumerate(changes)
    ]
    store = ReleaseStore(spark, str(tmp_path))
    with pytest.raises(NetworkDataError, match="no release"):
        store.serve()
    country_cols = []
    for udf_name, update_rows in (("old_country", []), ("new_country", updates)):
        release = Release(
            networks_df, create_local_table(spark, update_rows, SCHEMAS["geo_updates"])
        )
        store.publish(release)
        country_cols.append(store.serve(udf_name)("value"))

    ips = [
        "10.0.0.127",
        "10.0.0.128",
        "::ffff:10.0.1.6",
        "10.0.1.7",
        "255.255.255.255",
        "::2",
    ]
    expected_countries = [
        ("A", "A"),
        ("A", "B"),
        ("A", "B"),
        ("A", "A"),
        ("B", "Unknown"),
        ("Unknown", None),
    ]
    assert (
        evaluate_expression(spark, ips, "string", F.array(*country_cols))
        == expected_countries
    )
    assert_rows_equal(
        release.changes(
            make_log_df(spark, [make_request(ip, 0) for ip in [*ips, "-", None]])
        ),
        [
            (4, "0a000080", "0a000106", "A", "B", 2),
            (4, "0a000108", "0a0001ff", "A", "B", 0),
            (4, "ffffff00", "ffffffff", "B", "Unknown", 1),
            (6, f"{2:032x}", f"{2:032x}", "Unknown", None, 1),
        ],
    )


def test_empty_networks_are_rejected(spark):
    with pytest.raises(NetworkDataError, match="empty"):
        build_network_index(spark, [])


@pytest.mark.parametrize(
    "network",
    [
        None,
        "",
        "10.0.0.0",
        "10.0.0.0/33",
        "10.0.0.1/24",
        "10.0.0.64/25",
        "::/999",
        "x/8",
        "::/1/1",
    ],
)
def test_malformed_networks_are_rejected(spark, network):
    with pytest.raises(NetworkDataError, match="1 malformed"):
        build_network_index(spark, [("11.0.0.0/8", "A"), (network, "B")])


@pytest.mark.parametrize(
    "network", ["10.0.0.0/8", "10.0.0.0/9", "10.255.255.255/32", "0.0.0.0/0"]
)
def test_overlapping_networks_are_rejected(spark, network):
    with pytest.raises(NetworkDataError, match="overlaps"):
        database.get_validated_ranges(
            build_network_index(spark, [("10.0.0.0/8", "A"), (network, "B")])
        )


def test_adjacent_networks_merge_across_partitions(spark, nothing_fits):
    cidr_blocks = [(f"2001:db8::{n:x}/128", None) for n in range(2000) if n != 1500]
    merged_df = database.merge_network_ranges(
        create_local_table(spark, cidr_blocks, SCHEMAS["geo_networks"])
    )
    assert_rows_equal(merged_df.select("network_count"), [(1500,), (499,)])


def test_updates_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    networks_df = read_table(spark, awkward_dir, "geo_networks")
    updates_df = read_table(spark, awkward_dir, "geo_updates")
    batch_store, incremental_store = (
        database.NetworkStore(spark, str(tmp_path / name)) for name in "ab"
    )
    batch_store.seed(networks_df)
    initial_snapshot_df = batch_store.read()
    batch_store.apply(updates_df)
    for bucket in (2, 0, 1, 2):
        incremental_store.seed(networks_df)
        incremental_store.apply(updates_df.filter(F.col("update_id") % 3 == bucket))
    assert_rows_equal(incremental_store.read(), collect_rows(batch_store.read()))
    assert_rows_equal(
        initial_snapshot_df.drop("update_id"), awkward_tables.NETWORKS.items()
    )


def test_update_splits_hourly_buckets_only_for_affected_ips(
    spark, either_plan, monkeypatch
):
    networks = [("10.0.0.0/8", "Aland"), ("11.0.0.0/8", "Beland")]
    updates = [
        (1, "10.1.0.0/16", "Celand", False, epoch_to_datetime(599.5)),
        (2, "10.1.0.0/16", None, True, epoch_to_datetime(1800)),
        (3, "11.0.0.0/8", "Deland", False, epoch_to_datetime(3600)),
        (4, "10.3.0.0/16", "Celand", False, epoch_to_datetime(7140)),
    ]
    ips = ["10.1.0.1", "10.2.0.1", "10.3.0.1", "11.0.0.1", None]
    log_df = make_log_df(
        spark, [make_request(ip, second) for ip in ips for second in range(0, 7200, 60)]
    )
    lookup_row_counts = []
    original_locate = history._located

    def locate_spy(lookup_keys_df, *tables):
        lookup_row_counts.append(lookup_keys_df.count())
        return original_locate(lookup_keys_df, *tables)

    monkeypatch.setattr(history, "_located", locate_spy)
    actual_df = history.count_by_country_as_of(
        log_df,
        create_local_table(spark, networks, SCHEMAS["geo_networks"]),
        create_local_table(spark, updates, SCHEMAS["geo_updates"]),
    )
    unchanged_rows = [("Aland", 339, 0), ("Beland", 60, 0), ("Unknown", 120, 0)]
    assert_rows_equal(
        actual_df, [*unchanged_rows, ("Celand", 21, 21), ("Deland", 60, 60)]
    )
    assert lookup_row_counts == [10, 120]
