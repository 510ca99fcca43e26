"""Encode and parse WARC (ISO 28500) records. Blocks are read lazily from plain or gzipped files."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

# A record's header fields keyed by lowercase name, and a function that reads its block. The
# function is only valid until the iterator advances to the next record.
Record = tuple[dict[str, str], Callable[[], bytes]]

# A gzip header whose only extra field is "sl", the skip lengths: the member's compressed and
# uncompressed sizes. Standard gzip readers ignore the field; ours uses it to skip blocks.
_MEMBER_START = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_HEADER_CHUNK_BYTES = 512
_MAX_HEADER_BYTES = 16 << 20
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def encode_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, percent-encoding control characters in its header."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    escaped = (
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    )
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *escaped, "", ""]).encode(), block, b"\r\n\r\n"]
    )
    body = zlib.compress(record, compression_level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    skip_lengths = struct.pack(
        "<II", len(_MEMBER_START) + 8 + len(body) + len(trailer), len(record)
    )
    return b"".join([_MEMBER_START, skip_lengths, body, trailer])


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, raising an error on corrupt or truncated input.

    A block is only loaded into memory on request. In plain files and in members with skip lengths,
    unrequested blocks are neither read nor decompressed.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while (prefix := file.read(len(_MEMBER_START))) == _MEMBER_START:
        skip_lengths = _read_exactly(file, 8)
        compressed_size, _ = struct.unpack("<II", skip_lengths)
        if not len(prefix + skip_lengths) < compressed_size <= file_size - offset:
            raise ValueError("cut-off WARC record")
        yield _read_member_record(file, prefix + skip_lengths, offset + compressed_size)
        offset = file.seek(offset + compressed_size)
    file.seek(offset)
    yield from _read_stream_records(
        gzip.GzipFile(fileobj=file) if prefix[:2] == b"\x1f\x8b" else file
    )


def split_http_message(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head, including the closing blank line, and its raw body."""
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _read_member_record(file: BinaryIO, gzip_header: bytes, end: int) -> Record:
    """Read a record from a gzip member, decompressing only enough to parse its WARC header."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    decompressed = decompressor.decompress(gzip_header)
    while b"\r\n\r\n" not in decompressed and (remaining := end - file.tell()):
        decompressed += decompressor.decompress(
            file.read(min(remaining, max(_HEADER_CHUNK_BYTES, len(decompressed))))
        )
    buffer = io.BytesIO(decompressed)
    fields = _read_header(buffer, buffer.readline())

    def read_block() -> bytes:
        rest = buffer.read() + decompressor.decompress(file.read(end - file.tell()))
        return _read_exactly(io.BytesIO(rest), int(fields["content-length"]))

    return fields, read_block


def _read_stream_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        fields = _read_header(stream, line)
        length = int(fields["content-length"])
        end = stream.tell() + length
        yield fields, lambda length=length: _read_exactly(stream, length)
        if stream.tell() < end:
            stream.seek(end - 1)
            _read_exactly(stream, 1)


def _read_header(stream: BinaryIO, version: bytes) -> dict[str, str]:
    """Parse a WARC header, unfolding continuation lines and joining repeated fields with commas."""
    if not version.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields, name = {}, None
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise ValueError("cut-off WARC header")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            value = value.strip(" \t\r\n")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("WARC record without a valid Content-Length")
    return fields


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) < length:
        raise ValueError("cut-off WARC record")
    return data
