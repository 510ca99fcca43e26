"""Tests for lossless WARC round trips, reading third-party files and skipping unneeded blocks."""

import base64
import gzip
import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.queries import warc_round_trip
from footfall.llm.tables import SCHEMAS
from footfall.llm.warc_format import encode_record
from footfall.llm.warc_source import WarcReader, WarcWriter, read_warc
from footfall.llm.web_archive import archive_pages, restore_pages
from footfall.sources.tables import create_local_table, table_path
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

# The pages, malformed URLs and corrupt files below are synthetic test data.
PAGES = [
    (1, "https://a.example/", "<p>same</p>"),
    (7, "https://b.example/é", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (4, "https://c.example/", None),
    (5, "https://d.example/", ""),
    (6, "https://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n한글\x00"),
    (8, "https://f.example/", "long " * 1_000_000),
]
REFERS_TO = {1: 7, 3: 7, 4: 5}


def make_plain_record(record_type: str, site_id: int, block: bytes) -> bytes:
    uri_header = (
        f"warc-target-uri: https://site{site_id}.example/\r\n" if site_id % 4 else ""
    )
    headers = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{uri_header}Note: folded\r\n\tline\r\n"
    return (
        f"{headers}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_digests_and_revisits(spark, tmp_path):
    create_local_table(spark, PAGES, SCHEMAS["pages"]).write.parquet(
        table_path(str(tmp_path), "pages")
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if page_id in REFERS_TO else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, REFERS_TO.get(page_id))
        )
    assert_rows_equal(
        warc_round_trip(spark, str(tmp_path), str(tmp_path / "the archive")), expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and archive_bytes.count(b"<p>same</p>") == 1
    )


def test_restores_edge_case_pages(spark, nothing_fits, tmp_path):
    duplicates = [(100 + i, "https://g.example/", "<p>same</p>") for i in range(300)]
    pages = [
        *PAGES,
        *duplicates,
        duplicates[0],
        duplicates[-1],
        (None, "u", "<p>same</p>"),
        (9, "a\r\nb: c", "x"),
    ]
    pages_df = with_conflicting_columns(
        create_local_table(spark, pages, SCHEMAS["pages"]), "payload", "content"
    )
    archive_pages(pages_df, f"file://{tmp_path}", min_revisit_bytes=1)
    expected = [
        (page_id, (url or "about:blank").replace("\r\n", "%0D%0A"), html or "")
        + (
            ("revisit", 399)
            if html == "<p>same</p>" and page_id != 399
            else ("response", None)
        )
        for page_id, url, html in pages
    ]
    restored_df = restore_pages(spark, str(tmp_path))
    assert_rows_equal(
        restored_df.select("page_id", "url", "content", "record_type", "refers_to"),
        expected,
    )


def test_archives_empty_input_from_another_thread(spark, tmp_path):
    pages_df = create_local_table(spark, [], SCHEMAS["pages"])
    archive_dir = str(tmp_path / "archive")
    with ThreadPoolExecutor(1) as pool:
        pool.submit(archive_pages, pages_df, archive_dir).result()
    assert_rows_equal(restore_pages(spark, archive_dir), [])


@pytest.fixture(scope="module")
def foreign_folder(tmp_path_factory):
    """Write the same twelve records uncompressed, gzipped per record and gzipped as one stream."""
    archive_dir = tmp_path_factory.mktemp("foreign")
    record_types = ["warcinfo", "request", "resource"] * 4
    records = [
        make_plain_record(record_type, i, b"x\r\n" * i)
        for i, record_type in enumerate(record_types)
    ]
    (archive_dir / "plain.warc").write_bytes(b"".join(records))
    (archive_dir / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (archive_dir / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (archive_dir / "empty.warc").touch()
    (archive_dir / ".unfinished.warc").write_bytes(b"WARC/1.")
    return str(archive_dir)


def test_reads_third_party_files(spark, foreign_folder):
    result_df = read_warc(spark, foreign_folder).select(
        "other_headers.note", "content_length", "payload"
    )
    assert_rows_equal(
        result_df, [("folded line", 3 * i, b"x\r\n" * i) for i in range(12)] * 3
    )


def test_filter_pushdown_follows_sql_semantics_without_leaking_state(
    spark, foreign_folder
):
    records_df = read_warc(
        spark, foreign_folder, ["record_type", "target_uri", "content_length"]
    )
    reference_df = create_local_table(
        spark, collect_rows(records_df), records_df.schema.toDDL()
    )
    conditions = [
        "record_type IN ('request', 'resource') AND content_length > 6 AND content_length <= 30",
        "NOT target_uri LIKE '%site1%' AND target_uri LIKE 'https%'",
        "NOT (target_uri <=> 'https://site2.example/')",
        "target_uri IS NULL AND length(record_type) = 7",
        "true",
    ]
    for condition in conditions:
        expected = collect_rows(reference_df.filter(condition))
        assert expected
        assert_rows_equal(
            read_warc(spark, foreign_folder, records_df.columns, condition), expected
        )
        assert_rows_equal(
            records_df.filter(condition).union(records_df),
            expected + collect_rows(reference_df),
        )


def test_filtered_or_pruned_blocks_are_not_decoded(spark, tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "request"}, random.Random(1).randbytes(50_000), 6)
    )
    corrupt_record[20_000:20_100] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + encode_record({"WARC-Type": "resource"}, b"ok", 6)
    )
    filtered_df = read_warc(
        spark, str(tmp_path), where=F.col("record_type") == "resource"
    )
    assert_rows_equal(filtered_df.select("payload"), [(b"ok",)])
    assert_rows_equal(
        read_warc(spark, str(tmp_path), ["content_length"]), [(50_000,), (2,)]
    )
    with pytest.raises(PySparkException, match="while reading .*a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def make_reader(archive_dir, **options) -> WarcReader:
    return WarcReader(
        {"path": str(archive_dir), **options}, StructType().add("record_type", "string")
    )


@pytest.mark.parametrize(
    "pack", [bytes, gzip.compress, lambda block: encode_record({}, block, 6)]
)
def test_truncated_file_raises(tmp_path, pack):
    record = make_plain_record("resource", 1, random.Random(2).randbytes(5000))
    (tmp_path / "cut.warc").write_bytes(pack(record)[:-100])
    reader = make_reader(tmp_path)
    with pytest.raises((ValueError, EOFError)):
        list(reader.read(*reader.partitions()))


def test_files_are_balanced_across_partitions(tmp_path):
    for size in (900, 500, 400, 300, 300, 200):
        (tmp_path / f"{size}-{random.random()}.warc").write_bytes(b"\n" * size)
    partitions = make_reader(tmp_path, partitionBytes=1000).partitions()
    partition_sizes = [
        sum(end - start for _, start, end in partition.value)
        for partition in partitions
    ]
    assert sorted(partition_sizes) == [800, 900, 900]


def read_types_by_partition(archive_dir, split_bytes: int) -> list[list[str]]:
    reader = make_reader(archive_dir, splitBytes=split_bytes, partitionBytes=1)
    return [
        [
            record_type
            for batch in reader.read(partition)
            for record_type in batch["record_type"].to_pylist()
        ]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize("layout", ["plain", "members", "skip lengths", "whole"])
@pytest.mark.parametrize("split_bytes", [1, 97, 1000])
def test_splits_read_each_record_exactly_once(tmp_path, layout, split_bytes):
    rng = random.Random(3)
    blocks = {
        f"kind{n}": b"\x1f\x8b\x08WARC/1.0\r\n" + rng.randbytes(20 * n)
        for n in range(20)
    }
    plain_records = [
        make_plain_record(record_type, 1, block)
        for record_type, block in blocks.items()
    ]
    layouts = {
        "plain": plain_records,
        "members": map(gzip.compress, plain_records),
        "skip lengths": [
            encode_record({"WARC-Type": record_type}, blocks[record_type], 6)
            for record_type in blocks
        ],
        "whole": [gzip.compress(b"".join(plain_records))],
    }
    (tmp_path / "large.warc").write_bytes(b"".join(layouts[layout]))
    partitions = list(filter(None, read_types_by_partition(tmp_path, split_bytes)))
    assert sorted(
        record_type for partition in partitions for record_type in partition
    ) == sorted(blocks)
    assert len(partitions) == 1 if layout == "whole" else len(partitions) > 3


def test_split_boundary_inside_nested_archive_raises(tmp_path):
    nested_archive = make_plain_record("request", 1, b"x" * 100) * 5
    (tmp_path / "nested.warc").write_bytes(
        make_plain_record("resource", 1, nested_archive)
    )
    assert read_types_by_partition(tmp_path, 10_000) == [["resource"]]
    with pytest.raises(ValueError, match="cut-off"):
        read_types_by_partition(tmp_path, 500)


def test_split_read_matches_unsplit_read(spark, foreign_folder):
    columns = ["file", "record_type", "payload"]
    expected = collect_rows(read_warc(spark, foreign_folder, columns))
    assert_rows_equal(
        read_warc(spark, foreign_folder, columns, split_bytes=150), expected
    )


def test_only_committed_task_attempt_is_visible(spark, tmp_path):
    writer = WarcWriter({"path": str(tmp_path)})
    batches = (
        create_local_table(spark, [("resource",)], "record_type string")
        .toArrow()
        .to_batches()
    )
    _, retry_commit_message = (writer.write(iter(batches)) for _ in range(2))
    writer.commit([retry_commit_message])
    assert read_warc(spark, str(tmp_path)).count() == 1
