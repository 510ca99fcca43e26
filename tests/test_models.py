"""Model tests on held-out data and on small synthetic logs with known results."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.models import anomalies, forecast
from footfall.models import queries as models
from footfall.models.clusters import BehaviourClusters, build_ip_profiles
from footfall.traffic import queries as traffic
from footfall.traffic import routes
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    epoch_to_datetime,
    make_log_df,
    make_request,
    collect_rows,
    read_table_rows,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def large_log(large_dir):
    return brute_force.filter_valid_time(
        read_table_rows(large_dir, "access_log", ["web_host", "time_text"])
    )


def read_labels_by_ip(data_dir):
    labels = [
        row
        for row in read_table_rows(data_dir, "ip_labels")
        if row["is_bot"] is not None
    ]
    labels.sort(key=lambda row: (row["labeled_at"], row["label_id"]))
    return {row["ip"]: row for row in labels}


def copy_data_with_labels(data_dir, output_dir, relabel):
    """Create a dataset with the same log and each non-null ``is_bot`` set to ``relabel(row)``."""
    schema = pq.read_schema(f"{data_dir}/ip_labels.parquet")
    labels = [
        row if row["is_bot"] is None else {**row, "is_bot": relabel(row)}
        for row in read_table_rows(data_dir, "ip_labels")
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, schema), output_dir / "ip_labels.parquet"
    )
    (output_dir / "access_log.parquet").symlink_to(
        Path(data_dir) / "access_log.parquet"
    )
    return str(output_dir)


def test_classifier_outperforms_rate_rule_on_held_out_labels(
    spark, large_dir, tmp_path
):
    labels = read_labels_by_ip(large_dir)
    scored = collect_rows(models.bot_classifier(spark, large_dir, str(tmp_path)))
    scores_by_label = brute_force.group_by_key(
        (labels[ip]["is_bot"], score) for ip, split, score in scored if split == "test"
    )
    bot_scores = scores_by_label[True]
    human_scores = scores_by_label[False]
    auc = brute_force.roc_area(bot_scores, human_scores)
    quality_df = spark.read.parquet(str(tmp_path / "quality"))
    reported_auc = dict(collect_rows(quality_df.select("method", "roc_area")))
    assert min(len(bot_scores), len(human_scores)) >= 100
    assert auc >= 0.9
    assert reported_auc["model"] == pytest.approx(auc, abs=0.002)
    assert reported_auc["model"] > reported_auc["rate_rule"]


def test_flipping_test_labels_does_not_change_scores(spark, either_dir, tmp_path):
    labels = read_labels_by_ip(either_dir)
    splits = {
        row["ip"]: "unlabeled" for row in read_table_rows(either_dir, "access_log")
    }
    for ip in splits.keys() & labels.keys():
        splits[ip] = "train" if labels[ip]["label_id"] % 5 else "test"
    del splits[None]
    scored = sorted(collect_rows(models.bot_classifier(spark, either_dir)))
    assert [(ip, split) for ip, split, _ in scored] == sorted(splits.items())
    assert all(0 <= score <= 1 for _, _, score in scored)
    flipped_dir = copy_data_with_labels(
        either_dir, tmp_path, lambda r: r["is_bot"] ^ (r["label_id"] % 5 == 0)
    )
    assert sorted(collect_rows(models.bot_classifier(spark, flipped_dir))) == scored


@pytest.mark.parametrize(("verdict", "score"), [(False, 0.0), (True, 1.0), (None, 0.5)])
def test_classifier_score_is_constant_without_both_classes(
    spark, awkward_dir, tmp_path, verdict, score
):
    scored = models.bot_classifier(
        spark, copy_data_with_labels(awkward_dir, tmp_path, lambda _: verdict)
    )
    assert_rows_equal(scored.select("bot_score").distinct(), [(score,)])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_clusters_are_compact_and_can_be_reloaded(spark, data_root, size, tmp_path):
    data_dir = str(data_root / size)
    result = models.ip_behaviour_clusters(spark, data_dir, str(tmp_path))
    log = brute_force.filter_valid_ip_and_time(
        read_table_rows(data_dir, "access_log", ["ip", "time_text", "status"])
    )
    profiles = [
        (
            ip,
            len(rows),
            max(Counter(row["second"] // 60 for row in rows).values()),
            sum((row["status"] or 0) >= 400 for row in rows) / len(rows),
        )
        for ip, rows in brute_force.group_by_key(
            (row["ip"], row) for row in log
        ).items()
    ]
    assert_rows_equal(result.drop("cluster_no"), profiles)

    assignments = collect_rows(result)
    points = np.array([(np.log(row[1]), np.log(row[2]), row[3]) for row in assignments])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array([row[4] for row in assignments])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.4 * (points**2).sum()

    loaded_model = BehaviourClusters.load(spark, str(tmp_path / "clusters.json"))
    assert_rows_equal(loaded_model.assign(result.drop("cluster_no")), assignments)


def test_ips_with_identical_profiles_share_one_cluster(spark):
    log = make_log_df(
        spark, [make_request(f"ip{n}", MIDNIGHT) for n in range(50) for _ in range(3)]
    )
    profiles = build_ip_profiles(log)
    assignments = BehaviourClusters.fit(profiles).assign(profiles)
    assert_rows_equal(assignments.groupBy("cluster_no").count(), [(0, 50)])


def test_forecast_beats_previous_day_and_weekly_mean_baselines(
    spark, large_dir, large_log
):
    counts = Counter((row["web_host"], row["second"] // 3600) for row in large_log)
    start_hour = max(hour for _, hour in counts) // 24 * 24
    hosts = sorted({host for host, _ in counts})
    host_hours = [(host, start_hour + hour) for host in hosts for hour in range(24)]
    weekly_means = {
        h: sum(counts[h, start_hour - lag] for lag in range(1, 169)) / 168
        for h in hosts
    }
    result = sorted(collect_rows(models.traffic_forecast(spark, large_dir)))
    assert [row[:3] for row in result] == [
        (h, epoch_to_datetime(hour * 3600), counts[h, hour]) for h, hour in host_hours
    ]
    error = sum(abs(actual - predicted) for _, _, actual, predicted in result)
    assert error <= sum(
        abs(counts[host, hour] - counts[host, hour - 24]) for host, hour in host_hours
    )
    assert error <= 0.95 * sum(
        abs(counts[host, hour] - weekly_means[host]) for host, hour in host_hours
    )


def test_forecast_excludes_last_day_from_training(spark):
    history = [make_request("a", MIDNIGHT - step * 1800) for step in range(1, 145)] + [
        make_request("a", 0)
    ]
    last_day = [make_request("a", MIDNIGHT)] * 500 + [
        make_request("a", MIDNIGHT, web_host="new")
    ]
    predicted = forecast.forecast_last_day(make_log_df(spark, history + last_day))
    assert_rows_equal(
        predicted.groupBy("web_host", "predicted_count").count(),
        [("web1", 2.0, 24), ("new", 0.0, 24)],
    )


def test_forecast_uses_long_term_history(spark):
    lags = range(1, 60 * 24 + 1)
    log = [
        make_request("a", MIDNIGHT - lag * 3600)
        for lag in lags
        for _ in range(1 + (lag > 14 * 24))
    ]
    predicted = forecast.forecast_last_day(
        make_log_df(spark, [*log, make_request("a", MIDNIGHT)])
    )
    assert_rows_equal(predicted.select("predicted_count").distinct(), [(2.0,)])


def test_synthetic_attackers_have_highest_anomaly_scores(spark):
    rng = random.Random(9)
    normal_traffic = [
        make_request(
            f"ip{n}",
            MIDNIGHT + rng.randrange(300),
            referer="/",
            bytes_sent=rng.randrange(999),
        )
        for n in range(500)
        for _ in range(rng.randint(1, 12))
    ]
    failed_logins = [
        make_request("guesser", MIDNIGHT + n * 30, http_method="POST", status=401)
        for n in range(6)
    ]
    flood = [make_request("flood", MIDNIGHT, referer="/")] * 200
    scores = collect_rows(
        anomalies.compute_anomaly_scores(
            make_log_df(spark, normal_traffic + failed_logins + flood)
        )
    )
    scores.sort(key=lambda row: -row[2])
    assert len(scores) == 502
    assert [(row[0], row[3]) for row in scores[:2]] == [
        ("guesser", "error_count"),
        ("flood", "request_count"),
    ]


def test_anomaly_scores_detect_held_out_bots_missed_by_rate_rule(spark, large_dir):
    labels = {
        ip: row
        for ip, row in read_labels_by_ip(large_dir).items()
        if row["label_id"] % 5 == 0
    }
    hourly_scores = models.ip_anomaly_scores(spark, large_dir)
    scores_by_label = brute_force.group_by_key(
        (labels[ip]["is_bot"], score)
        for ip, score, peak in collect_rows(
            hourly_scores.groupBy("ip").max("anomaly_score", "peak_count")
        )
        if ip in labels and peak < 10
    )
    assert min(len(scores_by_label[True]), len(scores_by_label[False])) >= 100
    assert brute_force.roc_area(scores_by_label[True], scores_by_label[False]) >= 0.85


def test_every_ip_and_hour_has_finite_anomaly_score(spark, either_dir):
    log = brute_force.filter_valid_ip_and_time(
        read_table_rows(either_dir, "access_log")
    )
    expected = Counter(
        (row["ip"], epoch_to_datetime(row["second"] // 3600 * 3600)) for row in log
    )
    scores = collect_rows(models.ip_anomaly_scores(spark, either_dir))
    assert {row[:2]: row[4] for row in scores} == expected
    assert all(0 <= row[2] < 100 for row in scores)


def test_route_templates_are_inferred_from_paths(spark, either_plan):
    uris = [f"/catalog/shelf{n % 12}/item{n}?page=2" for n in range(40)]
    uris += [
        f"/api/v1/{resource}/{n}" for resource in ("users", "orders") for n in range(3)
    ]
    uris += ["/", "/login", "/login", None]
    log = [
        make_request("person", MIDNIGHT + n * 60, uri=uri) for n, uri in enumerate(uris)
    ]
    log += [
        make_request("scanner", MIDNIGHT, uri=f"/.guess{n}", status=404)
        for n in range(20)
    ]
    result = routes.aggregate_route_traffic(make_log_df(spark, log))
    assert_rows_equal(
        result.select(
            "route", "path_count", "request_count", "bot_count", "bot_request_count"
        ),
        [
            ("/catalog/*/*", 40, 40, 0, 0),
            ("/api/v1/users/*", 3, 3, 0, 0),
            ("/api/v1/orders/*", 3, 3, 0, 0),
            ("/", 1, 1, 0, 0),
            ("/login", 1, 2, 0, 0),
            ("/*", 20, 20, 1, 20),
        ],
    )


def test_routes_allow_leading_wildcard_and_keep_failing_endpoints_literal(
    spark, either_plan
):
    uris = [
        f"/user{n}{suffix}"
        for n in range(300)
        for suffix in ("", "/profile", f"/posts/{n}")
    ]
    log = [make_request("a", 0, uri=uri) for uri in uris + ["/cart"] * 100]
    log += [make_request("a", 0, uri="/checkout", status=500)] * 300
    log += [make_request("a", 0, uri="/account/orders", status=401)] * 10
    log += [
        make_request("a", 0, uri="/.git/config", status=status)
        for status in (403, 403, 404)
    ]
    assert_rows_equal(
        routes.aggregate_route_traffic(make_log_df(spark, log)).select(
            "route", "request_count"
        ),
        [(route, 300) for route in ("/*", "/*/profile", "/*/posts/*", "/checkout")]
        + [("/cart", 100), ("/account/orders", 10), ("/*/*", 3)],
    )


def test_small_route_set_covers_all_shop_requests(spark, sample_dir):
    uris = [
        row["uri"]
        for row in read_table_rows(sample_dir, "access_log")
        if row["uri"] is not None
    ]
    result = traffic.uri_route_templates(spark, sample_dir).collect()
    assert "/catalog/*/*" in [row.route for row in result]
    assert len(result) < 40
    assert sum(row.request_count for row in result) == len(uris)
    assert sum(row.path_count for row in result) == len(
        {uri.partition("?")[0] for uri in uris}
    )
