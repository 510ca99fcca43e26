"""A Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Paths are opened by PyArrow, so they may be on a shared mount, HDFS or an object store. When using
the format without `read_warc`, reload the path for each different filter.
"""

import heapq
import io
import operator
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.arrays import Batches
from footfall.llm.warc_format import encode_record, read_records, split_http_message
from footfall.llm.warc_splits import Split
from footfall.plans.evaluation import evaluate_once
from footfall.sources.filesystem import qualify_path

# Maps each string column to its WARC header field.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "file": "string",
    "other_headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}
_BLOCK_COLUMNS = {"http_head", "payload"}
_FILTER_COLUMNS = {*HEADER_COLUMNS, "content_length", "file"}
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_TESTS = (datasource.IsNull, datasource.IsNotNull, datasource.EqualNullSafe)
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
# Crawlers roll over to a new file at about half this size.
_SPLIT_BYTES = 2 << 30


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    split_bytes: int = _SPLIT_BYTES,
) -> DataFrame:
    """Read records from a WARC file, or from all non-hidden files under a directory.

    Predicates in ``where`` on header columns are pushed down and evaluated before a record's block
    is read. If ``columns`` has neither ``payload`` nor ``http_head``, no blocks are decoded. A missing
    header field is null, an empty file or directory yields no rows, and a corrupt file fails the job.

    Files larger than ``split_bytes`` are split across tasks. Increase it for files with nested
    archives as payloads: a split boundary inside one of those also fails the job.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(_schema(columns))
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    reader = reader.option("splitBytes", split_bytes)
    records = reader.load(qualify_path(spark, path)).where(where)
    # In Spark 4.1, all scans of a loaded source share the most recently pushed-down filters.
    # Block pushdown of downstream filters, so that every use of the result pushes the same ones.
    return records.select(evaluate_once(F.struct("*")).alias("record")).select(
        "record.*"
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Append gzipped WARC files to ``output_dir``, with one record per row.

    Accepts any of the columns returned by `read_warc`; null values are omitted from the record.
    Files stay hidden until all tasks have succeeded, so task retries do not duplicate records.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").mode("append").save(
        qualify_path(records.sparkSession, output_dir)
    )


class WarcDataSource(datasource.DataSource):
    """Reads and writes WARC files.

    Reading takes the options ``minPartitions``, ``partitionBytes`` and ``splitBytes``, and writing
    takes ``compressionLevel``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _schema(COLUMN_TYPES)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("WARC files are only ever added, never overwritten")
        return WarcWriter(self.options)


class WarcReader(datasource.DataSourceReader):
    """Packs file splits into partitions, and filters on record headers before decoding blocks."""

    def __init__(self, options: dict, schema: StructType):
        self._path = options["path"]
        self._min_partitions = int(options.get("minPartitions", 1))
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._split_bytes = int(options.get("splitBytes", _SPLIT_BYTES))
        self._schema = to_arrow_schema(schema)
        self._filters = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        self._filters = [
            condition for condition in filters if _is_supported_filter(condition)
        ]
        return [
            condition for condition in filters if not _is_supported_filter(condition)
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Greedily assign splits, largest first, to the partition with the fewest bytes."""
        splits = [
            (min(self._split_bytes, file.size - start), file.path, start)
            for file in _list_visible_files(self._path)
            for start in range(0, file.size, self._split_bytes)
        ]
        size_based_count = (
            sum(size for size, _, _ in splits) // self._partition_bytes + 1
        )
        num_partitions = max(
            1, min(len(splits), max(size_based_count, self._min_partitions))
        )
        heap = [(0, index, []) for index in range(num_partitions)]
        for size, path, start in sorted(splits, reverse=True):
            assigned_bytes, index, assigned_splits = heap[0]
            assigned_splits.append((path, start, start + size))
            heapq.heapreplace(heap, (assigned_bytes + size, index, assigned_splits))
        return [
            datasource.InputPartition(assigned_splits) for _, _, assigned_splits in heap
        ]

    def read(self, partition: datasource.InputPartition) -> Batches:
        filesystem, _ = _resolve_path(self._path)
        rows, buffered_bytes = [], 0
        for path, start, end in partition.value:
            for row in self._rows(filesystem, path, start, end):
                rows.append(row)
                buffered_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        try:
            with filesystem.open_input_file(path) as file:
                split = io.BufferedReader(Split(file, start, end), 1 << 18)
                for fields, read_block in read_records(split):
                    row = {**_header_to_row(fields), "file": path}
                    if not all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        continue
                    if needs_block:
                        is_http = (
                            (row["content_type"] or "")
                            .lower()
                            .startswith("application/http")
                        )
                        parts = (
                            split_http_message(read_block())
                            if is_http
                            else (None, read_block())
                        )
                        row["http_head"], row["payload"] = parts
                    yield row
        except Exception as error:
            error.add_note(f"while reading {path}")
            raise


@dataclass
class _StagedFile(datasource.WriterCommitMessage):
    name: str | None


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages one hidden file per task, and publishes the files of successful attempts on commit."""

    def __init__(self, options: dict):
        self._path = options["path"]
        self._level = int(options.get("compressionLevel", 3))

    def write(self, iterator: Batches) -> _StagedFile:
        members = (
            self._encode(row)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        if (first_member := next(members, None)) is None:
            return _StagedFile(None)
        filesystem, output_dir = _resolve_path(self._path)
        filesystem.create_dir(output_dir)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{output_dir}/.{name}", None, 1 << 20
        ) as file:
            file.write(first_member)
            file.writelines(members)
        return _StagedFile(name)

    def commit(self, messages: list[_StagedFile]) -> None:
        filesystem, output_dir = _resolve_path(self._path)
        filesystem.create_dir(output_dir)
        for name in filter(None, (message.name for message in messages)):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def _encode(self, row: dict) -> bytes:
        fields = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        fields.update(row.get("other_headers") or ())
        non_null_fields = {
            name: value for name, value in fields.items() if value is not None
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(non_null_fields, block, self._level)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources via the thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), posixpath.abspath(path.removeprefix("file:"))


def _list_visible_files(path: str) -> list[fs.FileInfo]:
    filesystem, resolved_path = _resolve_path(path)
    if (file_info := filesystem.get_file_info(resolved_path)).is_file:
        return [file_info]
    return [
        entry
        for entry in filesystem.get_file_info(
            fs.FileSelector(resolved_path, recursive=True)
        )
        if entry.is_file
        and not any(
            part[:1] in ("_", ".")
            for part in entry.path[len(resolved_path) :].split("/")
        )
    ]


def _header_to_row(fields: dict[str, str]) -> dict:
    other_headers = dict(fields)
    row = {
        column: other_headers.pop(name.lower(), None)
        for column, name in HEADER_COLUMNS.items()
    }
    return {
        **row,
        "content_length": int(other_headers.pop("content-length")),
        "other_headers": other_headers,
    }


def _is_supported_filter(condition: datasource.Filter) -> bool:
    if isinstance(condition, datasource.Not):
        return _is_supported_filter(condition.child)
    is_supported_type = isinstance(condition, (*_COMPARISONS, *_NULL_TESTS))
    return is_supported_type and ".".join(condition.attribute) in _FILTER_COLUMNS


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if isinstance(condition, _NULL_TESTS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
