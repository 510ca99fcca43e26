"""Test the CLI commands against raw files with the same content as the input tables."""

import csv
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from footfall import cli
from footfall.catalog import QUERIES, get_reference_sql
from footfall.operators.networks import NetworkDataError
from footfall.sources.json_logs import read_json_files
from footfall.streaming.counts import AddressCounts
from footfall.streaming.sessions import AddressSessions
from tests import awkward_tables, brute_force
from tests.support import (
    MIDNIGHT,
    assert_rows_equal,
    collect_rows,
    run_sql,
    read_table_rows,
    time_text,
)


@pytest.fixture(scope="module")
def files(awkward_dir, tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw files")
    for name in ("log_text_lines", "log_json_lines"):
        lines = (row["raw_line"] + "\n" for row in read_table_rows(awkward_dir, name))
        (raw_dir / name).write_bytes("".join(lines).encode())
    for name in ("log_json_files", "text_files"):
        (raw_dir / name).mkdir()
        for row in read_table_rows(awkward_dir, name):
            (raw_dir / name / f"file{row['file_id']}").write_bytes(row["body"].encode())
    with open(raw_dir / "networks.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [("network", "country"), *awkward_tables.NETWORKS.items()]
        )
    return raw_dir


@pytest.fixture
def footfall(spark, capsys):
    def run_cli(*args):
        cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out.split("\n")[:-1]

    return run_cli


def parse_table_cells(lines):
    rows = (line.split("|")[1:-1] for line in lines if line.startswith("|"))
    return [tuple(cell.rstrip() for cell in row) for row in rows][1:]


def expected_cells(data_dir, query_name):
    _, rows = run_sql(data_dir, get_reference_sql(query_name))
    return [
        tuple("NULL" if cell is None else str(cell).rstrip() for cell in row)
        for row in rows
    ]


def test_count_addresses(footfall, files, awkward_dir):
    output = footfall("count-addresses", files / "log_json_lines", "--limit", 30)
    lines = [row["raw_line"] for row in read_table_rows(awkward_dir, "log_json_lines")]
    malformed_lines = [
        line for line in lines if brute_force.parse_json_objects(line) is None
    ]
    assert (
        parse_table_cells(output)
        == expected_cells(awkward_dir, "ip_request_count")[:30]
    )
    assert output[-1] == f"unreadable lines: {len(malformed_lines)}"


@pytest.mark.parametrize(
    ("command", "source", "query"),
    [
        ("count-addresses-in-text", "log_text_lines", "ip_request_count_text"),
        ("count-words", "text_files", "word_count"),
    ],
)
def test_labels_are_printed_by_descending_count(
    footfall, files, awkward_dir, command, source, query
):
    _, rows = run_sql(awkward_dir, get_reference_sql(query))
    assert footfall(command, files / source) == [label for _, _, label in rows]


def test_detect_bots(footfall, files, awkward_dir):
    output = footfall("detect-bots", files / "log_json_files")
    bodies = [row["body"] for row in read_table_rows(awkward_dir, "log_json_files")]
    parsed_files = [
        brute_force.parse_json_objects(body, first_value_only=True) for body in bodies
    ]
    seconds = [
        brute_force.parse_epoch_second(r.get("timestamp"))
        for records in parsed_files
        for r in records or []
    ]
    assert parse_table_cells(output) == expected_cells(awkward_dir, "bot_detection")
    assert f"unreadable files: {parsed_files.count(None)}" in output
    assert f"unreadable times: {seconds.count(None)}" in output
    assert "== Physical Plan ==" in output


def test_detect_bots_with_custom_threshold_and_time_zone(footfall, tmp_path):
    records = [
        {"ip": "a", "timestamp": time_text(MIDNIGHT, offset)} for offset in (0, -300)
    ]
    (tmp_path / "log.json").write_text(json.dumps(records, indent=2))
    output = footfall("detect-bots", tmp_path, "--threshold", 2, "--zone", "Asia/Seoul")
    assert parse_table_cells(output) == [("a", "2025-10-26 09:00", "2")]


@pytest.mark.parametrize("command", ["count-addresses", "detect-bots"])
@pytest.mark.parametrize("body", ["", "[]"])
def test_empty_log_returns_no_rows(footfall, tmp_path, command, body):
    (tmp_path / "log.json").write_text(body)
    output = footfall(command, tmp_path)
    assert parse_table_cells(output) == []
    assert {"unreadable lines: 0", "unreadable files: 0"} & set(output)


def test_partially_malformed_file_yields_one_corrupt_record(spark, tmp_path):
    # Deliberately malformed JSON: an invalid escape, a newline inside a string, and a missing colon.
    for i, malformed_json in enumerate(['"ip":"b\\x"', '"ip":"b\n"', '"ip":"b","x" 1']):
        (tmp_path / f"{i}.json").write_text(
            f'[{{"ip":"a"}},{{{malformed_json}}},{{"ip":"c"}}]'
        )
    assert_rows_equal(read_json_files(spark, str(tmp_path), "ip"), [(None, True)] * 3)


@pytest.mark.parametrize("command", ["count-countries", "count-countries-by-partition"])
def test_count_countries(footfall, files, awkward_dir, command):
    output = footfall(command, files / "log_json_files", files / "networks.csv")
    assert parse_table_cells(output) == expected_cells(awkward_dir, "country_requests")


def test_count_countries_rejects_missing_or_empty_networks(footfall, files, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        footfall("count-countries", files / "log_json_files", tmp_path / "none.csv")
    (tmp_path / "none.csv").write_text("network,country\n")
    with pytest.raises(NetworkDataError, match="empty"):
        footfall("count-countries", files / "log_json_files", tmp_path / "none.csv")


def test_copy_lines(footfall, files, awkward_dir, tmp_path):
    footfall("copy-lines", files / "text_files", tmp_path / "out")
    output_bytes = b"".join(
        file.read_bytes() for file in (tmp_path / "out").glob("part-*")
    )
    _, rows = run_sql(awkward_dir, get_reference_sql("text_lines"))
    assert sorted(output_bytes.splitlines()) == sorted(
        line.encode() for _, _, line in rows
    )


def test_converted_text_log_is_readable_by_json_jobs(spark, footfall, files, tmp_path):
    [conversion_summary] = footfall(
        "load-text-log", files / "log_text_lines", tmp_path / "json"
    )
    [load_summary] = footfall(
        "load-json-lines", tmp_path / "json" / "set=records", tmp_path / "table"
    )
    assert (
        conversion_summary.split(",")[0] == load_summary.split(",")[0] != "records: 0"
    )
    assert load_summary.endswith("quarantined: 0")
    quarantine_df = spark.read.json(str(tmp_path / "json" / "set=quarantine"))
    assert set(zip(awkward_tables.LOG_LINES[:13])) <= set(
        collect_rows(quarantine_df.select("raw_line"))
    )


def test_malformed_files_are_quarantined_with_file_name(spark, footfall, tmp_path):
    (tmp_path / "in").mkdir()
    for name, body in {"lines": "{}\n{}\n", "array": "[\n{}\n]", "cut": "[{},"}.items():
        (tmp_path / "in" / name).write_text(body)
    output = footfall("load-json-files", tmp_path / "in", tmp_path / "out")
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "set=quarantine"))
    assert output == ["records: 3, quarantined: 1"]
    assert quarantine_df.first().file_name.endswith("/in/cut")


def test_blank_files_are_audited_and_quarantined(footfall, tmp_path):
    (tmp_path / "in 100%").mkdir()
    for name, body in {"no bytes": "", "spaces": " \n", "no records": "[]"}.items():
        (tmp_path / "in 100%" / name).write_text(body)
    audit_rows = parse_table_cells(footfall("audit-json-files", tmp_path / "in 100%"))
    assert sorted(row[2] for row in audit_rows) == ["array_one_line", "blank", "blank"]
    output = footfall("load-json-files", tmp_path / "in 100%", tmp_path / "out")
    assert output == ["records: 0, quarantined: 2"]


def test_daily_reports(spark, footfall, files, awkward_dir, tmp_path):
    log_path = f"{awkward_dir}/access_log.parquet"
    output = footfall("daily-reports", log_path, files / "networks.csv", tmp_path)
    date_count = (
        spark.read.parquet(str(tmp_path / "ips")).select("log_date").distinct().count()
    )
    assert output == [f"finished reports: {3 * date_count}"]


def test_arguments_are_parsed_and_validated():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["daily-reports", "log", "networks", "out", "--before", "2025-10-26"]
    )
    assert args.before.isoformat() == "2025-10-26"
    assert parse_args(
        "query stream_closed_bot_minutes data --output out --final".split()
    ).final
    for invalid_command in (
        "count-words text --limit 0",
        "query unknown data",
        "query access_log_load data",
    ):
        with pytest.raises(SystemExit):
            parse_args(invalid_command.split())


def test_watch_text_log_directory(spark, footfall, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("first", "second"):
        (tmp_path / "in" / name).write_text(f"a GET\n{name} GET\n")
        footfall("watch", "address-counts", tmp_path / "in", tmp_path / "out")
    counts_df = AddressCounts(spark, str(tmp_path / "out")).read()
    assert_rows_equal(counts_df, [("a", 2), ("first", 1), ("second", 1)])
    output = footfall("read", "address-counts", tmp_path / "out")
    assert sorted(parse_table_cells(output)) == [
        ("a", "2"),
        ("first", "1"),
        ("second", "1"),
    ]


def test_late_arriving_file_with_old_mtime_is_counted(footfall, tmp_path):
    (tmp_path / "in").mkdir()
    for name, mtime in (("new", MIDNIGHT), ("old", MIDNIGHT - 400 * 86400)):
        (tmp_path / "in" / name).write_text("a GET\n")
        os.utime(tmp_path / "in" / name, (mtime, mtime))
        footfall("watch", "address-counts", tmp_path / "in", tmp_path / "out")
    assert parse_table_cells(footfall("read", "address-counts", tmp_path / "out")) == [
        ("a", "2")
    ]


@pytest.mark.parametrize("job", cli.STREAMS)
def test_read_distinguishes_empty_result_from_missing_path(footfall, tmp_path, job):
    assert parse_table_cells(footfall("read", job, tmp_path)) == []
    with pytest.raises(FileNotFoundError):
        footfall("read", job, tmp_path / "misspelled")


def test_audit_and_profile_raw_json(footfall, tmp_path):
    (tmp_path / "log.json").write_text('{"ip": "a"}\n{"ip": 7, "IP": null}\n')
    [(_, file_name, *audit_cells)] = parse_table_cells(
        footfall("audit-json-files", tmp_path)
    )
    assert file_name.endswith("/log.json") and audit_cells == [
        "json_lines",
        "2",
        "1",
        "NULL",
    ]
    assert parse_table_cells(footfall("profile-json-lines", tmp_path)) == [
        ("IP", "null", "1", "0.5"),
        ("ip", "integer", "1", "0.5"),
        ("ip", "string", "1", "0.5"),
    ]


def test_watch_sessionizes_access_log(spark, footfall, awkward_dir, tmp_path):
    footfall("watch", "sessions", f"{awkward_dir}/access_log*", tmp_path)
    _, expected = run_sql(awkward_dir, get_reference_sql("stream_ip_sessions"))
    assert_rows_equal(AddressSessions(spark, str(tmp_path)).read(), expected)


def test_run_query_and_save_result(spark, footfall, awkward_dir, tmp_path):
    output_path = tmp_path / "out"
    options = ["--threshold", 5, "--rows", 2, "--save", output_path]
    assert (
        len(parse_table_cells(footfall("query", "bot_episodes", awkward_dir, *options)))
        == 2
    )
    expected = collect_rows(QUERIES["bot_episodes"](spark, awkward_dir, threshold=5))
    assert_rows_equal(spark.read.parquet(str(output_path)), expected)


def test_missing_path_exits_with_one_line_error(tmp_path):
    command = [
        sys.executable,
        "-m",
        "footfall",
        "count-words",
        str(tmp_path / "missing"),
    ]
    package_parent = Path(cli.__file__).parent.parent
    result = subprocess.run(
        command, cwd=package_parent, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 1 and "Traceback" not in result.stderr
    assert result.stderr.splitlines()[-1].startswith("footfall: [PATH_NOT_FOUND]")
