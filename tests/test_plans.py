"""Test that physical plans scale to large inputs and that a hot IP does not cause task skew."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.bots.rate_limit import find_throttled_requests
from footfall.catalog import QUERIES
from footfall.functions.times import DAY, LOG_TIME_FORMAT
from footfall.ingest.retention import TieredArchive
from footfall.ingest.warehouse import RequestStore, with_log_date
from footfall.operators import pagerank
from footfall.plans.parallelism import estimate_partition_counts
from footfall.plans.workspace import materialize
from footfall.session import settings
from footfall.sources.access_log import read_log
from footfall.sources.outputs import DailyTable
from footfall.sources.tables import read_table, table_path
from footfall.streaming.archive import LogArchive
from footfall.streaming.bots import ClosedBotMinutes
from footfall.streaming.replay import backfill, by_arrival
from footfall.traffic.navigation import rank_paths
from footfall.traffic.queries import SHOP_ORIGIN
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    epoch_to_datetime,
    make_log_df,
    make_request,
    collect_rows,
    get_write_plans,
)


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange ", plan))


def get_shuffle_partition_sizes(node):
    """Yield the partition sizes in bytes for each shuffle under ``node``. The plan must have run."""
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleQueryStageExec" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node_type == "AdaptiveSparkPlanExec":
        children = [node.executedPlan()]
    elif node_type.endswith("QueryStageExec"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from get_shuffle_partition_sizes(child)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ip_request_count", 1),
        ("ip_request_count_text", 1),
        ("bot_detection", 1),
        ("word_count", 1),
        ("country_requests", 2),
        ("country_requests_partition", 1),
    ],
)
def test_rankings_use_partial_aggregation_and_avoid_global_sort(
    spark, awkward_dir, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "partial_" in plan
    assert count_shuffles(plan) == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "geo_lookup",
        "geo_lookup_function",
        "parse_log_time",
        "text_lines",
        "scores_reduce",
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, awkward_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    assert count_shuffles(plan) == 0 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "name", ["country_requests", "country_requests_as_of", "country_hour_grid"]
)
def test_ip_to_network_lookup_uses_equi_join(spark, awkward_dir, either_plan, name):
    joins = set(
        re.findall(
            r"\w+Join|CartesianProduct",
            get_executed_plan(QUERIES[name](spark, awkward_dir)),
        )
    )
    assert joins and joins <= {"BroadcastHashJoin", "SortMergeJoin"}


@pytest.mark.parametrize(
    "name", ["country_requests_partition", "geo_lookup", "user_agent_report"]
)
def test_oversized_tables_are_not_broadcast(spark, awkward_dir, nothing_fits, name):
    assert not re.search(
        "Broadcast|Arrow", get_executed_plan(QUERIES[name](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("bot_detection_zoned", "ip time_text", "IsNotNull(ip)"),
        ("search_word_count", "uri", "StringStartsWith(uri,/search?)"),
        (
            "largest_responses",
            "request_id ip uri status bytes_sent",
            "GreaterThanOrEqual(bytes",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, awkward_dir, name, columns, pushed
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    [(filters, schema)] = re.findall(r"PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert pushed in filters
    assert re.findall(r"(\w+):", schema) == columns.split()


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("bot_episodes", "gettimestamp("),
        ("log_exports_reconcile", "from_json(StructField(ip"),
        ("log_exports_reconcile", "from_json(StructField(values"),
    ],
)
def test_filter_does_not_duplicate_parse_expression(spark, awkward_dir, name, parser):
    assert get_executed_plan(QUERIES[name](spark, awkward_dir)).count(parser) == 1


def test_load_shuffles_and_sorts_once(spark, sample_dir, tmp_path):
    table = LogArchive(spark, str(tmp_path)).table
    log = with_log_date(read_log(spark, sample_dir))
    table.append(table.unseen(log.limit(1000)))
    plan = get_executed_plan(table.unseen(log))
    assert count_shuffles(plan) == 1 and "Join" not in plan
    assert re.findall(r"Sort \[(\w+)", plan) == ["log_date"]


def test_load_deduplicates_hot_key_before_shuffle(spark, tmp_path):
    request_ids = F.explode(F.sequence(F.lit(0), F.lit(200_099)))
    log = make_log_df(spark, [make_request("a", MIDNIGHT)]).withColumn(
        "request_id", request_ids
    )
    log = log.withColumn(
        "request_id", F.greatest("request_id", F.lit(200_000).cast("bigint"))
    )
    unseen = LogArchive(spark, str(tmp_path)).table.unseen(with_log_date(log))
    assert sorted(unseen.toArrow()["copies"].to_pylist()) == [1] * 99 + [200_001]
    assert (
        max(
            map(
                sum,
                get_shuffle_partition_sizes(
                    unseen._jdf.queryExecution().executedPlan()
                ),
            )
        )
        < 10_000
    )


def test_load_scales_partition_count_with_row_count(spark, tmp_path):
    log = spark.range(2_100_000).selectExpr(
        "id AS request_id", "200 AS status", "date '2025-10-26' AS log_date"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        unseen = LogArchive(spark, str(tmp_path)).table.unseen(log)
        counts_by_partition = (
            unseen.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        row_counts = counts_by_partition.toArrow()["count"].to_pylist()
    assert sum(row_counts) == 2_100_000 and max(row_counts) <= 1_000_000


def make_large_text_requests(spark):
    """Build a synthetic single-day log with only 20,000 requests but 100 MB of text."""
    request_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(19_999)))
    log = make_log_df(spark, [make_request("10.0.0.1", MIDNIGHT, uri="/" * 5000)])
    return log.withColumn("request_id", request_ids)


def make_edge_case_requests(spark):
    """Build synthetic requests with extreme or null IDs and null strings, each appearing twice."""
    edge_cases = [
        make_request("10.0.0.2", MIDNIGHT, request_id=None),
        make_request("10.0.0.3", MIDNIGHT, request_id=-(2**63), uri=None),
        make_request(None, MIDNIGHT, request_id=2**63 - 1, uri=""),
        make_request(
            None, MIDNIGHT, request_id=-1, time_text=None, uri=None, web_host=None
        ),
    ]
    return make_log_df(spark, edge_cases * 2)


def get_max_text_size_per_file(df) -> int:
    sizes_by_file = df.groupBy("_metadata.file_path").agg(F.sum(F.octet_length("uri")))
    return max(size for _, size in collect_rows(sizes_by_file))


def test_load_uses_more_partitions_for_large_rows(spark, tmp_path):
    store = RequestStore(spark, str(tmp_path))
    store.load(make_large_text_requests(spark))
    assert (
        store.read().count() == 20_000
        and get_max_text_size_per_file(store.read()) < 40_000_000
    )


def test_load_deduplicates_edge_cases_when_date_spans_tasks(spark, tmp_path):
    store = RequestStore(spark, str(tmp_path))
    log = make_large_text_requests(spark)
    store.load(log.filter("request_id % 100 = 0"))
    store.load(log.union(make_edge_case_requests(spark)))
    expected = [
        (request_id, "10.0.0.1", "loaded", 1) for request_id in range(20_000)
    ] + [
        (None, "10.0.0.2", "loaded", 2),
        (-(2**63), "10.0.0.3", "loaded", 2),
        (2**63 - 1, None, "bad_ip", 2),
        (-1, None, "bad_time", 2),
    ]
    assert_rows_equal(
        store.read().select("request_id", "ip", "outcome", "copies"), expected
    )


def test_daily_table_supports_string_key(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "ip string, log_date date", "ip")
    df = with_log_date(
        make_log_df(spark, [make_request(ip, MIDNIGHT) for ip in "aba"])
    ).select("ip", "log_date")
    assert_rows_equal(table.unseen(df).select("ip", "copies"), [("a", 2), ("b", 1)])


def test_load_deduplicates_redelivered_batch_before_shuffle(spark, tmp_path):
    log = make_log_df(spark, [make_request("a", MIDNIGHT)] * 2000)
    log = log.withColumn("delivery", F.explode(F.sequence(F.lit(1), F.lit(100)))).drop(
        "delivery"
    )
    unseen = LogArchive(spark, str(tmp_path)).table.unseen(with_log_date(log))
    assert unseen.toArrow()["copies"].to_pylist() == [100] * 2000
    assert (
        max(
            map(
                sum,
                get_shuffle_partition_sizes(
                    unseen._jdf.queryExecution().executedPlan()
                ),
            )
        )
        < 100_000
    )


@pytest.mark.parametrize("width", ["8", "200"])
def test_partition_counts_bound_sort_size_and_prefer_bypass_merge_shuffle(spark, width):
    df = spark.range(1)
    with settings(spark, {"spark.sql.shuffle.partitions": width}):
        assert estimate_partition_counts(df, {}) == {}
        for day_bytes in (10**8, 10**9, 10**12):
            partition_counts = estimate_partition_counts(
                df, {"quiet": 1} | dict.fromkeys("abcdefg", day_bytes)
            )
            assert (
                partition_counts["quiet"] == 1
                and day_bytes / partition_counts["a"] <= 64 << 20
            )
            assert (sum(partition_counts.values()) <= 200) == (day_bytes <= 10**9)


def test_partition_count_is_capped_when_map_tasks_are_large(spark):
    sizes = {"day": 40 << 30}
    few_partitions_df, many_partitions_df = (
        spark.range(1000, numPartitions=map_tasks) for map_tasks in (20, 1000)
    )
    assert estimate_partition_counts(few_partitions_df, sizes) == {"day": 199}
    assert estimate_partition_counts(many_partitions_df, sizes) == {"day": 640}


def test_tiered_archive_shuffles_and_sorts_once(spark, tmp_path):
    requests = [
        make_request("a", MIDNIGHT + n % 2 * DAY, request_id=n, bytes_sent=5)
        for n in range(7)
    ]
    archive = TieredArchive(spark, str(tmp_path))
    archive.add(make_log_df(spark, requests + requests[:3]))
    [plan] = get_write_plans(spark, tmp_path)
    assert count_shuffles(plan) == 1 and plan.count("Sort (") == 1
    totals = [("detail", 4, 4, 1, 20), ("detail", 3, 3, 1, 15)]
    assert_rows_equal(archive.daily_totals().drop("log_date"), totals)


def test_tiered_archive_deduplicates_hot_key(spark, tmp_path):
    request_ids = F.explode(F.sequence(F.lit(0), F.lit(200_099)))
    log = make_log_df(spark, [make_request("a", MIDNIGHT)]).withColumn(
        "request_id", request_ids
    )
    archive = TieredArchive(spark, str(tmp_path))
    archive.add(log.withColumn("request_id", F.expr("greatest(request_id, 200000L)")))
    assert_rows_equal(
        archive.table.read().select("request_id"), zip(range(200_000, 200_100))
    )


def test_tiered_archive_uses_more_partitions_for_large_rows(spark, tmp_path):
    archive = TieredArchive(spark, str(tmp_path))
    archive.add(make_large_text_requests(spark))
    stored = archive.table.read()
    assert stored.count() == 20_000 and get_max_text_size_per_file(stored) < 40_000_000


def test_tiered_archive_deduplicates_edge_cases_when_date_spans_tasks(spark, tmp_path):
    archive = TieredArchive(spark, str(tmp_path))
    log = make_large_text_requests(spark)
    archive.add(
        log.union(make_edge_case_requests(spark)).union(
            log.filter("request_id % 100 = 0")
        )
    )
    expected = [*range(20_000), None, -(2**63), 2**63 - 1, -1]
    assert_rows_equal(archive.table.read().select("request_id"), zip(expected))
    archive.expire(retention_days=0)
    assert_rows_equal(
        archive.daily_totals().drop("log_date"), [("summary", 4, 20_004, 3, 0)]
    )


def test_rate_limit_shuffles_requests_once_then_only_daily_aggregates(
    spark, awkward_dir
):
    plan = get_executed_plan(QUERIES["rate_limit_excess"](spark, awkward_dir))
    assert (
        count_shuffles(plan) == 2
        and plan.count("FileScan") == 1
        and "Broadcast" not in plan
    )


@pytest.mark.parametrize("copies", [2, 300_000])
def test_rate_limit_keeps_shuffle_small_and_ignores_duplicate_and_invalid_rows(
    spark, copies
):
    burst = [make_request(ip, MIDNIGHT) for ip in ("a", "", None) for _ in range(12)]
    # Synthetic invalid rows: a null ID, a null timestamp and an unparseable timestamp.
    invalid_fields = [{"request_id": None}, {"time_text": None}, {"time_text": "soon"}]
    log = make_log_df(
        spark,
        burst + [make_request("a", MIDNIGHT, **fields) for fields in invalid_fields],
    )
    deliveries = F.explode(F.sequence(F.lit(1), F.lit(copies)))
    duplicates = (
        log.filter("request_id = 0").withColumn("delivery", deliveries).drop("delivery")
    )
    result = find_throttled_requests(log.union(duplicates))
    assert_rows_equal(
        result, [(ip, 12, 2, epoch_to_datetime(MIDNIGHT)) for ip in ("a", "")]
    )
    assert (
        max(
            map(
                sum,
                get_shuffle_partition_sizes(
                    result._jdf.queryExecution().executedPlan()
                ),
            )
        )
        < 10_000
    )


def test_rate_limit_spreads_single_minute_burst_across_partitions(spark):
    timestamp = F.timestamp_seconds(MIDNIGHT + F.col("id") % 60)
    log = spark.range(300_000).select(
        (F.col("id") * 100).alias("request_id"),
        F.lit("10.0.0.1").alias("ip"),
        F.date_format(timestamp, LOG_TIME_FORMAT).alias("time_text"),
    )
    result = find_throttled_requests(log)
    assert_rows_equal(
        result, [("10.0.0.1", 300_000, 300_000 - 19, epoch_to_datetime(MIDNIGHT))]
    )
    shuffle_sizes = list(
        get_shuffle_partition_sizes(result._jdf.queryExecution().executedPlan())
    )
    assert max(map(max, shuffle_sizes)) < 0.2 * max(map(sum, shuffle_sizes))


def test_user_agent_report_scans_log_once(spark, awkward_dir, nothing_fits):
    plan = get_executed_plan(QUERIES["user_agent_report"](spark, awkward_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_backfill_splits_log_into_batches_without_sorting(spark, tmp_path):
    log = make_log_df(
        spark, [make_request("a", MIDNIGHT + second) for second in range(60)]
    )
    log.coalesce(1).write.parquet(table_path(str(tmp_path), "access_log"))
    job = ClosedBotMinutes(spark, str(tmp_path / "job"))
    original_conf = spark.conf.getAll
    backfill(job, str(tmp_path), "access_log", by_arrival)
    [plan] = get_write_plans(spark, tmp_path / "job" / "replay")
    assert "Scan parquet" in plan and not re.search("Sort|Exchange", plan)
    assert len(list(tmp_path.glob("job/replay/inbox/*/*.parquet"))) == 3
    assert_rows_equal(job.pending(), [("a", epoch_to_datetime(MIDNIGHT), 60)])
    assert spark.conf.getAll == original_conf


def test_page_rank_iterations_shuffle_only_scores(
    spark, awkward_dir, nothing_fits, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        pagerank,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    rank_paths(read_log(spark, awkward_dir), SHOP_ORIGIN, steps=1)
    edge_plan_parts = (
        plans[-1].partition("SortMergeJoin")[2].partition("InMemoryTableScan")
    )
    assert edge_plan_parts[1] and not re.search("Exchange|Sort", edge_plan_parts[0])


@pytest.fixture(scope="module")
def skewed_dir(spark, awkward_dir, tmp_path_factory):
    """Write a synthetic 100-day log in which one IP sends a third of the requests."""
    data_dir = str(tmp_path_factory.mktemp("skewed"))
    row_id = F.col("id")
    timestamp = F.timestamp_seconds(MIDNIGHT + F.pmod(F.xxhash64(row_id), 100 * DAY))
    other_ip = F.format_string("10.200.%d.%d", row_id % 101, row_id % 97)
    log = spark.range(0, 60_000, numPartitions=2).select(
        (row_id * 100).alias("request_id"),
        F.when(row_id % 3 == 0, "10.0.0.1").otherwise(other_ip).alias("ip"),
        F.date_format(timestamp, LOG_TIME_FORMAT).alias("time_text"),
        F.format_string("/%d", row_id).alias("uri"),
        F.lit(404).alias("status"),
        F.pmod(F.xxhash64(row_id), 10**6).alias("bytes_sent"),
    )
    log.write.parquet(table_path(data_dir, "access_log"))
    read_table(spark, awkward_dir, "geo_networks").write.parquet(
        table_path(data_dir, "geo_networks")
    )
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "bot_path_scanners",
        "bot_regular_intervals",
        "bot_share_by_country",
        "bot_sliding_window",
        "bot_subnets",
        "checkout_funnel",
        "ip_first_last_request",
        "ordered_folds",
        "rate_limit_excess",
        "returning_ips",
        "top_ips_per_country",
        "visit_sessions",
    ],
)
def test_hot_ip_is_spread_across_partitions(spark, skewed_dir, side_by_side, name):
    def assert_no_shuffle_skew(name):
        result = QUERIES[name](spark, skewed_dir)
        result.toArrow()
        shuffle_sizes = list(
            get_shuffle_partition_sizes(result._jdf.queryExecution().executedPlan())
        )
        assert max(map(max, shuffle_sizes)) < 0.2 * max(map(sum, shuffle_sizes))

    # Exclude this rule, or AQE drops completed shuffle stages from the plan when the result is empty.
    empty_relation_rule = (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.optimizer.excludedRules": empty_relation_rule,
    }
    with settings(spark, conf_overrides):
        side_by_side(assert_no_shuffle_skew)
