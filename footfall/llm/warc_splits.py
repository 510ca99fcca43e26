"""Split a WARC file at record boundaries so that several tasks can read it in parallel.

The format has no index, so each split boundary advances to the next bytes that look like the start
of a record. Adjacent tasks find the same offset. If it falls inside a payload that is itself an
archive, the task reading the earlier split hits a truncated record and fails the job.
"""

import io
import re
import zlib

import pyarrow as pa

_GZIP_START = re.compile(rb"\x1f\x8b\x08")
_PLAIN_START = re.compile(rb"(?<=\r\n\r\n)WARC/1\.[01]\r\n")
_LOOK_BEHIND = 4
_LOOK_AHEAD = 4 << 10
_SEARCH_CHUNK_BYTES = 1 << 20


class Split(io.RawIOBase):
    """A file-like view of the records that begin in the byte range ``[start, end)`` of a file.

    A file compressed as a single gzip member is not splittable, so its first split holds all of it.
    """

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        first_offset = _find_next_record(file, start, end) if start else 0
        self._file = file
        self._first = first_offset
        self._place = 0
        self._size = (
            _find_next_record(file, end, file.size()) - first_offset
            if first_offset < end
            else 0
        )

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        base_offsets = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._place,
            io.SEEK_END: self._size,
        }
        self._place = base_offsets[whence] + offset
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        if self._place >= self._size:
            return 0
        length = min(len(buffer), self._size - self._place)
        data = self._file.read_at(length, self._first + self._place)
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


def _find_next_record(file: pa.NativeFile, start: int, end: int) -> int:
    """Return the offset of the first record starting in ``[start, end)``, or ``end`` if none does."""
    for chunk_start in range(start, end, _SEARCH_CHUNK_BYTES):
        is_plain = not _GZIP_START.match(file.read_at(3, 0))
        read_start = max(chunk_start - _LOOK_BEHIND, 0)
        chunk_end = min(chunk_start + _SEARCH_CHUNK_BYTES, end)
        data = file.read_at(chunk_end + _LOOK_AHEAD - read_start, read_start)
        for match in (_PLAIN_START if is_plain else _GZIP_START).finditer(
            data, chunk_start - read_start
        ):
            offset = match.start()
            if read_start + offset < chunk_end and (
                is_plain or _is_warc_member(data[offset : offset + _LOOK_AHEAD])
            ):
                return read_start + offset
    return end


def _is_warc_member(member: bytes) -> bool:
    try:
        return zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(member, 5) == b"WARC/"
    except zlib.error:
        return False
