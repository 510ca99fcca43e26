"""Write jobs can be interrupted at any point and rerun without data loss or duplicates."""

import itertools
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.catalog import QUERIES, get_reference_sql, read_sql
from footfall.geo.database import read_index
from footfall.ingest.daily_reports import DailyReports
from footfall.ingest.retention import TieredArchive
from footfall.ingest.warehouse import DailyAddressCounts, RequestStore
from footfall.sources import filesystem
from footfall.sources.access_log import read_log
from footfall.sources.outputs import DailyTable
from footfall.sources.tables import SCHEMAS, create_local_table, table_path
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    epoch_to_datetime,
    make_log_df,
    make_request,
    run_sql,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def stop_after_every_change(monkeypatch):
    """Simulate a crash after every file move and every non-empty append."""

    def with_crash(operation):
        def wrapper(*args):
            operation(*args)
            raise SimulatedCrash("stopped by the test")

        return wrapper

    original_append = DailyTable.append

    def append_and_crash(table, df):
        (original_append if df.isEmpty() else with_crash(original_append))(table, df)

    monkeypatch.setattr(filesystem, "move", with_crash(filesystem.move))
    monkeypatch.setattr(DailyTable, "append", append_and_crash)


def run_until_done(job):
    for crash_count in range(100):
        try:
            return job(), crash_count
        except (SimulatedCrash, StreamingQueryException) as error:
            assert "stopped by the test" in str(error)
    pytest.fail("the job makes no progress")


RESUMABLE_QUERIES = ["access_log_load", "ip_counts_upsert", "log_archive_retention"]
RESUMABLE_QUERIES += [name for name in QUERIES if name.startswith("stream_")]


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
@pytest.mark.usefixtures("stop_after_every_change")
def test_recovers_from_crash_after_every_write(
    spark, awkward_dir, tmp_path, side_by_side, name
):
    def check(name):
        output_dir = str(tmp_path / name)
        result, crash_count = run_until_done(
            lambda: QUERIES[name](spark, awkward_dir, output_dir)
        )
        # The load writes valid and quarantined rows in one step; all other jobs take several.
        assert crash_count == 1 if name == "access_log_load" else crash_count >= 2
        assert_rows_equal(result, run_sql(awkward_dir, get_reference_sql(name))[1])

    side_by_side(check)


def test_load_recovers_from_partial_write(spark, awkward_dir, tmp_path):
    complete_dir = tmp_path / "whole"
    partial_dir = tmp_path / "half"
    QUERIES["access_log_load"](spark, awkward_dir, str(complete_dir))
    for file in sorted(complete_dir.glob("*/*/*.parquet"))[::2]:
        partition_dir = partial_dir / file.parent.relative_to(complete_dir)
        partition_dir.mkdir(parents=True, exist_ok=True)
        shutil.copy(file, partition_dir)
    assert {path.name for path in partial_dir.iterdir()} == {
        "set=requests",
        "set=quarantine",
    }
    result = QUERIES["access_log_load"](spark, awkward_dir, str(partial_dir))
    assert_rows_equal(
        result, run_sql(awkward_dir, get_reference_sql("access_log_load"))[1]
    )


def test_daily_reports_match_reference_sql(spark, either_dir, tmp_path):
    ledger_df = QUERIES["daily_reports_run"](spark, either_dir, str(tmp_path))
    _, expected = run_sql(either_dir, read_sql("ingest/daily_report_totals.sql"))
    assert_rows_equal(
        ledger_df.filter(F.col("written_at").isNotNull()).drop("written_at"), expected
    )
    for date, report, _, _ in expected:
        assert (tmp_path / report / f"log_date={date}").is_dir()


def test_resumed_run_skips_completed_daily_reports(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_reports():
        return QUERIES["daily_reports_run"](spark, awkward_dir, str(tmp_path))

    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in tmp_path.glob("[!_]*/**/*.parquet")
        }

    original_move = filesystem.move
    move_counter = itertools.count(1)

    def failing_move(*args):
        if next(move_counter) == 12:
            raise SimulatedCrash
        original_move(*args)

    monkeypatch.setattr(filesystem, "move", failing_move)
    with pytest.raises(SimulatedCrash):
        run_reports()
    mtimes_at_crash = get_file_mtimes()
    _, expected = run_sql(awkward_dir, read_sql("ingest/daily_report_totals.sql"))
    assert_rows_equal(run_reports().drop("written_at"), expected)
    mtimes_after_resume = get_file_mtimes()
    assert mtimes_at_crash and mtimes_at_crash.items() < mtimes_after_resume.items()
    run_reports()
    assert get_file_mtimes() == mtimes_after_resume


@pytest.mark.parametrize("name", ["daily_reports_run", "ip_counts_upsert"])
def test_incomplete_day_is_deferred_to_later_run(spark, tmp_path, side_by_side, name):
    requests = [make_request("a", MIDNIGHT + offset) for offset in (-1, 0, 1)]
    for snapshot, rows in (("morning", requests[:2]), ("evening", requests)):
        make_log_df(spark, rows).write.parquet(
            table_path(str(tmp_path / snapshot), "access_log")
        )
        networks_df = create_local_table(
            spark, [("10.0.0.0/8", "A")], SCHEMAS["geo_networks"]
        )
        networks_df.write.parquet(table_path(str(tmp_path / snapshot), "geo_networks"))
    yesterday, today = (
        epoch_to_datetime(epoch).date() for epoch in (MIDNIGHT - 1, MIDNIGHT)
    )

    def check(name):
        output_dir = str(tmp_path / name)
        QUERIES[name](spark, str(tmp_path / "morning"), output_dir, before=today)
        result = QUERIES[name](spark, str(tmp_path / "evening"), output_dir)
        count_col = "request_sum" if name == "daily_reports_run" else "request_count"
        assert_rows_equal(
            result.groupBy("log_date").max(count_col), [(yesterday, 1), (today, 2)]
        )

    side_by_side(check)


def test_reprocessing_day_with_new_rows_replaces_previous_counts(spark, tmp_path):
    requests = [make_request("a", MIDNIGHT - 5)] + [
        make_request("a", MIDNIGHT + n) for n in range(20)
    ]
    requests.append(
        make_request("a", MIDNIGHT - 9, received_at=epoch_to_datetime(MIDNIGHT + 30))
    )
    for row_count in (11, 16, 22, 22, 11):
        counts = DailyAddressCounts(spark, str(tmp_path))
        counts.catch_up(make_log_df(spark, requests[:row_count]))
    assert_rows_equal(
        counts.read().select("request_count", "first_seen", "last_seen"),
        [
            (2, epoch_to_datetime(MIDNIGHT - 9), epoch_to_datetime(MIDNIGHT - 5)),
            (20, epoch_to_datetime(MIDNIGHT), epoch_to_datetime(MIDNIGHT + 19)),
        ],
    )


def test_daily_reports_warn_on_late_arriving_rows(spark, awkward_dir, tmp_path, caplog):
    reports = DailyReports(spark, str(tmp_path))
    geo_index = read_index(spark, awkward_dir)
    for row_count in (3, 3, 5):
        reports.run(
            make_log_df(spark, [make_request("a", MIDNIGHT)] * row_count), geo_index
        )
    assert [message for message in caplog.messages if "reports" in message] == [
        "2 rows came after their date's reports and are in none"
    ]


def test_archive_removes_expired_requests_and_merges_late_rows_into_summary(
    spark, tmp_path
):
    requests = [
        make_request("a", MIDNIGHT + day * 86400, bytes_sent=5) for day in (0, 0, 1, 2)
    ]
    requests.append(
        make_request(
            "a",
            MIDNIGHT,
            bytes_sent=1,
            received_at=epoch_to_datetime(MIDNIGHT + 3 * 86400),
        )
    )

    def run_retention(row_count):
        archive = TieredArchive(spark, str(tmp_path))
        archive.add(make_log_df(spark, requests[:row_count]))
        archive.expire(retention_days=2)
        return archive

    assert run_retention(4).leftovers() == [] and not list(
        tmp_path.glob("data/*/part=detail_2025-10-26")
    )
    archive = run_retention(5)
    expected_totals = [
        ("summary", 1, 3, 1, 11),
        ("summary", 1, 1, 1, 5),
        ("detail", 1, 1, 1, 5),
    ]
    assert_rows_equal(archive.daily_totals().drop("log_date"), expected_totals)
    stale_partitions = sorted(path.rpartition("=")[2] for path in archive.leftovers())
    assert stale_partitions == ["detail_2025-10-27", "summary_2025-10-26"]


def test_overlapping_loads_do_not_duplicate_requests(spark, awkward_dir, tmp_path):
    log_df = read_log(spark, awkward_dir)
    store = RequestStore(spark, str(tmp_path))
    store.load(log_df.filter(F.col("request_id") % 3 == 0))
    for _ in range(2):
        result = QUERIES["access_log_load"](spark, awkward_dir, str(tmp_path))
        assert_rows_equal(
            result, run_sql(awkward_dir, get_reference_sql("access_log_load"))[1]
        )


def test_load_rejects_invalid_schema_before_writing(spark, awkward_dir, tmp_path):
    log_df = read_log(spark, awkward_dir).drop("uri").withColumn("status", F.lit("200"))
    with pytest.raises(
        ValueError, match="uri is missing.*status is string, expected int"
    ):
        RequestStore(spark, str(tmp_path)).load(log_df)
    assert not list(tmp_path.iterdir())


def test_out_of_order_batch_rewrites_only_affected_partitions(
    spark, awkward_dir, tmp_path
):
    log_df = read_log(spark, awkward_dir)
    counts = DailyAddressCounts(spark, str(tmp_path))
    counts.catch_up(log_df.filter(F.year("received_at") > 2000))
    recent_partitions = {path for path in counts.table.folders if "part=2025" in path}
    counts.catch_up(log_df)
    assert recent_partitions and recent_partitions <= set(counts.table.folders)
    assert counts.applied[-2:] == ["1970-01-01", "1970-01-02"]
    assert_rows_equal(
        counts.read(), run_sql(awkward_dir, get_reference_sql("ip_counts_upsert"))[1]
    )
