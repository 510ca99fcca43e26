"""Test queries on small logs with hand-computed results. Accounts and keys are synthetic."""

import hmac
import math

import pyarrow.parquet as pq
import pytest

from footfall.catalog import QUERIES
from footfall.sources.tables import SCHEMAS, create_local_table, table_path
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    epoch_to_datetime,
    make_log_df,
    make_request,
)

NETWORKS = [
    ("10.0.0.0/24", "A"),
    ("10.0.1.0/24", "B"),
    ("10.0.2.0/24", "C"),
    ("10.0.3.0/24", None),
]
IN_A, IN_B, IN_C, IN_NAMELESS = (f"10.0.{subnet}.1" for subnet in range(4))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on a log, NETWORKS, and any other tables given as rows."""

    def run_query(query_name, requests=(), options=None, **tables):
        tables = {"geo_networks": NETWORKS, **tables}
        table_dfs = {
            table: create_local_table(spark, rows, SCHEMAS[table])
            for table, rows in tables.items()
        }
        for table, df in {
            "access_log": make_log_df(spark, requests),
            **table_dfs,
        }.items():
            pq.write_table(df.toArrow(), table_path(str(tmp_path), table))
        return QUERIES[query_name](spark, str(tmp_path), **(options or {}))

    return run_query


def test_country_hops_span_hour_and_day_boundaries(answer):
    requests_by_account = {
        "edge": [(IN_A, 3599), (IN_B, 3601)],
        "midnight": [(IN_A, -1800), (IN_C, -1801), (IN_B, 1800)],
        "too slow": [(IN_A, 0), (IN_B, 3601)],
        "spellings": [(IN_A, 0), (f"::ffff:{IN_A}", 1), (IN_B, 2)],
        "nowhere": [(IN_A, 0), ("-", 1), (IN_NAMELESS, 2), ("11.0.0.1", 3)],
    }
    log = [
        make_request(ip, MIDNIGHT + second, remote_user=account)
        for account, requests in requests_by_account.items()
        for ip, second in requests
    ]
    log.append(make_request(IN_C, MIDNIGHT + 5, remote_user="too slow", status=401))
    assert_rows_equal(
        answer("account_country_hops", log),
        [
            ("edge", epoch_to_datetime(MIDNIGHT + 3600), ["A", "B"], 1, 1),
            ("midnight", epoch_to_datetime(MIDNIGHT - 3600), ["A", "C"], 2, 2),
            ("midnight", epoch_to_datetime(MIDNIGHT), ["A", "B"], 1, 1),
            ("spellings", epoch_to_datetime(MIDNIGHT), ["A", "B"], 2, 3),
        ],
    )


def test_login_guessing_counts_distinct_ips_and_respects_event_order(answer):
    failed_logins = [(IN_A, 401), (IN_B, 403), (IN_C, 401)]
    attempts_by_account = {
        "one address": [
            (IN_A, 401),
            (f"::ffff:{IN_A}", 401),
            ("010.0.0.1", 401),
            ("-", 401),
            ("x", 401),
        ],
        "in before": [(IN_A, 302), *failed_logins],
        "in after": [*failed_logins, (f"::ffff:{IN_A}", 302), (IN_NAMELESS, 200)],
    }
    log = [
        make_request(
            ip,
            MIDNIGHT + offset,
            remote_user=account,
            status=status,
            uri="/login",
            http_method="POST",
        )
        for account, attempts in attempts_by_account.items()
        for offset, (ip, status) in enumerate(attempts)
    ]
    date = epoch_to_datetime(MIDNIGHT).date()
    assert_rows_equal(
        answer("bot_login_guessing", [*log, {**log[6], "request_id": 6}]),
        [("in before", date, 4, 3, 3, 0), ("in after", date, 5, 3, 3, 1)],
    )


def test_ip_spellings_are_grouped_by_normalized_address(answer):
    ips = [IN_A] * 3 + [
        "010.000.0.01",
        f"::FFFF:{IN_A}",
        "::1",
        "0::1",
        IN_B,
        "-",
        "- ",
    ]
    assert_rows_equal(
        answer("ip_spellings", [make_request(ip, 0) for ip in ips]),
        [("0a000001", IN_A, 3, 5, 2), (f"{1:032x}", "0::1", 2, 2, 1)],
    )


def test_unlisted_subnets(answer):
    ips = [
        "10.0.4.1",
        "::ffff:10.0.4.1",
        "10.0.4.255",
        "fd00::1",
        IN_A,
        IN_NAMELESS,
        "-",
        None,
    ]
    assert_rows_equal(
        answer("geo_unlisted_subnets", [make_request(ip, 0) for ip in ips]),
        [("10.0.4.0/24", 3, 2), ("fd00:0000:0000:0000::/64", 1, 1)],
    )


def test_traffic_spikes(answer):
    ips_by_day = [["b"], [None, None], ["b", "a", None, None, None]]
    log = [
        make_request(ip, MIDNIGHT + day * 86400)
        for day, ips in enumerate(ips_by_day)
        for ip in ips
    ]
    assert_rows_equal(
        answer("traffic_spikes", log).drop("hour_start"),
        [(1, 2.0, False, "b"), (2, 2.0, False, None), (5, 2.0, True, "a")],
    )


def test_requests_per_minute(answer):
    log = [
        make_request("a", MIDNIGHT + 59, status=500),
        make_request("a", MIDNIGHT),
        make_request(None, MIDNIGHT + 60),
    ]
    actual_df = answer(
        "requests_per_minute", [*log, make_request("a", 0, time_text="?")]
    )
    expected_counts = {0: (2, 1, 1), 1: (1, 0, 0)}
    assert_rows_equal(
        actual_df,
        [
            (epoch_to_datetime(MIDNIGHT + n * 60), *expected_counts.get(n, (0, 0, 0)))
            for n in range(1440)
        ],
    )


def test_threshold_sweep(answer):
    peaks = {"fast bot": 3, "slow bot": 1, "person": 2, "unjudged": 5}
    log = [
        make_request(ip, MIDNIGHT) for ip, peak in peaks.items() for _ in range(peak)
    ]
    labels = [
        ("fast bot", True),
        ("slow bot", True),
        ("person", True),
        ("person", False),
        ("gone", True),
    ]
    label_rows = [(i, *label, epoch_to_datetime(i)) for i, label in enumerate(labels)]
    assert_rows_equal(
        answer("bot_threshold_sweep", log, ip_labels=label_rows),
        [
            (1, 2, 1, 0, 0, 2 / 3, 1.0),
            (2, 1, 1, 1, 0, 0.5, 0.5),
            (3, 1, 0, 1, 1, 1.0, 0.5),
        ]
        + [(threshold, 0, 0, 2, 1, None, 0.0) for threshold in range(4, 61)],
    )


def test_country_rollup(answer):
    response_sizes = [(IN_A, 1), (IN_A, 2), (IN_B, 4), (IN_NAMELESS, 8), (None, None)]
    log = [make_request(ip, 0, bytes_sent=size) for ip, size in response_sizes]
    assert_rows_equal(
        answer(
            "country_rollup",
            log,
            geo_countries=[("A", "North"), ("B", "North"), ("C", "South")],
        ),
        [
            ("country", "North", "A", 2, 1, 3),
            ("country", "North", "B", 1, 1, 4),
            ("country", "Unknown", None, 1, 1, 8),
            ("country", "Unknown", "Unknown", 1, 0, 0),
            ("continent", "North", None, 3, 2, 7),
            ("continent", "Unknown", None, 2, 1, 8),
            ("total", None, None, 5, 3, 15),
        ],
    )


def test_distinctive_words_are_ranked_by_tf_idf(answer):
    files = [(1, "one", "The cat, the CAT"), (2, "two", "the dog"), (3, "three", "")]
    assert_rows_equal(
        answer("distinctive_words", text_files=files),
        [
            (1, 1, "cat", 2, 1, 2 * math.log(3)),
            (1, 2, "the", 2, 2, 2 * math.log(1.5)),
            (2, 1, "dog", 1, 1, math.log(3)),
            (2, 2, "the", 1, 2, math.log(1.5)),
        ],
    )


def test_late_arrivals(answer):
    delays = [-0.5, 0, 59.9, 60, 3599, 86400]
    log = [
        make_request("a", MIDNIGHT, received_at=epoch_to_datetime(MIDNIGHT + delay))
        for delay in delays
    ]
    assert_rows_equal(
        answer("late_arrival_report", log).drop("web_host"),
        [
            ("early", 1, -1),
            ("minute", 2, 59),
            ("ten_minutes", 1, 60),
            ("hour", 1, 3599),
            ("later", 1, 86400),
        ],
    )


def test_map_entries(answer):
    capitals = [[("a", "x"), None, (None, "y"), ("A", "z"), ("a", None)], [], None]
    learners = [
        (learner_id, *[None] * 7, pairs) for learner_id, pairs in enumerate(capitals)
    ]
    assert_rows_equal(
        answer("capitals_map_entries", learners=learners),
        [(0, "a", None, 2), (0, "A", "z", 2)],
    )


def test_funnel_counts_only_ordered_steps_within_session(answer):
    cart = "/cart?item=1"
    checkout = "/checkout"
    done = "/checkout/done"
    page_views_by_referer = {
        "https://Ads.Example:443/x": [
            (0, checkout),
            (0, cart),
            (0, checkout),
            (0, done),
        ],
        "http://ads.example#top": [
            (-1000, cart),
            (700, done),
            (2500, checkout),
            (4300, done),
        ],
        "https://ads.example": [(0, done), (1, cart), (2, checkout), (1803, done)],
        "https:///": [(0, checkout), (1, cart), (2, done)],
        "HTTP://ads.example": [(0, "/cart/")],
    }
    log = [
        make_request(
            f"ip{client_id}",
            MIDNIGHT + second,
            uri=uri,
            referer=None if view_index else referer,
        )
        for client_id, (referer, page_views) in enumerate(page_views_by_referer.items())
        for view_index, (second, uri) in enumerate(page_views)
    ]
    log.append(make_request("ip4", MIDNIGHT + 1, uri=cart, status=500))
    assert_rows_equal(
        answer("checkout_funnel", log),
        [("ads.example", 3, 3, 3, 2, 2 / 3), ("(direct)", 3, 1, 0, 0, 0.0)],
    )


def test_outage_incident_spans_hosts_and_day_boundary(answer):
    def make_host_requests(host, second, error_count, success_count):
        statuses = [503] * error_count + [200] * success_count
        return [
            make_request(f"ip{n}", MIDNIGHT + second, web_host=host, status=s)
            for n, s in enumerate(statuses)
        ]

    log = (
        make_host_requests("b", -1, 5, 20)
        + make_host_requests("a", 0, 6, 0)
        + make_host_requests("c", 299, 1, 1)
    )
    log += make_host_requests("a", 300, 5, 21) + make_host_requests("a", 900, 4, 0)
    log.append({**log[-1], "request_id": len(log) - 1})
    assert_rows_equal(
        answer("outage_incidents", log),
        [
            (
                epoch_to_datetime(MIDNIGHT - 300),
                epoch_to_datetime(MIDNIGHT + 300),
                ["a", "b"],
                33,
                12,
                6,
            )
        ],
    )


@pytest.mark.parametrize("key", ["sixteen bytes ok", "longer than a block," * 4])
def test_masked_export_pseudonymizes_ips_and_accounts(answer, tmp_path, key):
    def hmac_token(text):
        return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()[:32]

    log = [
        make_request(IN_A, 0, remote_user="ann", uri="/search?q=secret"),
        make_request(f"::ffff:{IN_A}", 0, remote_user="-", uri=None),
        make_request("-", 0, remote_user="0a000001", time_text="?"),
    ]
    log.append({**log[0], "request_id": 0})
    (tmp_path / "key").write_text(f"{key}\n")
    options = {"output": str(tmp_path / "export"), "key_file": str(tmp_path / "key")}
    assert_rows_equal(
        answer("log_masked_export", log, options),
        [
            (
                0,
                epoch_to_datetime(0),
                "A",
                hmac_token("client:0a000001"),
                hmac_token("account:ann"),
                "/search",
                200,
                None,
            ),
            (
                1,
                epoch_to_datetime(0),
                "A",
                hmac_token("client:0a000001"),
                None,
                None,
                200,
                None,
            ),
            (2, None, "Unknown", None, hmac_token("account:0a000001"), "/", 200, None),
        ],
    )


def test_persisted_export_requires_valid_key(answer, tmp_path):
    (tmp_path / "key").write_text("short")
    for options in (
        {"output": str(tmp_path / "export")},
        {"key_file": str(tmp_path / "key")},
    ):
        with pytest.raises(ValueError, match="key"):
            answer("log_masked_export", [], options)
