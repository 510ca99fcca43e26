"""Vectorized binary search of IP address columns against a range table, usable in any task.

The distinct strings in a batch are converted to keys with a few array operations. When addresses
repeat, this is much cheaper than evaluating `address_key` per row. Keys are left-padded to a fixed
width, so all IPv4 keys sort before IPv6 keys.
"""

import math
import sys
import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.addresses import ADDRESS_PATTERN, MAPPED_PREFIX
from footfall.operators.networks import UNKNOWN
from footfall.plans.workspace import new_work_path
from footfall.sources import filesystem

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps IP strings to structs of range attributes. Unmatched addresses get the country `UNKNOWN`.
Search = Callable[[pa.Array], pa.Array]

_DIGITS = 32
# A key with this suffix sorts after all values prefixed by that key, and before the next key.
_UPPER_BOUND_SUFFIX = "~"
_KEY_TYPE = f"S{_DIGITS + 1}"
_FILE_BYTES = 256 << 20


def broadcast_search(ranges: DataFrame, fields: Sequence[str] = ("country",)) -> Search:
    """Build a broadcast lookup for a small range table. Nested ranges resolve to the innermost."""
    first, last = (F.lpad(key, _DIGITS, " ") for key in ("first_hex", "last_hex"))
    bounds = F.concat(first, F.lit("\0"), last, F.lit(_UPPER_BOUND_SUFFIX))
    range_table = ranges.select(
        bounds.alias("ends"), F.struct(*fields).alias("place")
    ).toArrow()
    bound_pairs = _to_fixed_width(
        range_table["ends"].combine_chunks(), 2 * (_DIGITS + 1)
    )
    boundaries, positions = np.unique(bound_pairs.view(_KEY_TYPE), return_inverse=True)
    range_indices = _find_innermost_ranges(
        *(positions + 1).reshape(-1, 2).T, len(boundaries) + 1
    )
    fallback = pa.array([{"country": UNKNOWN}], range_table["place"].type)
    locations = pa.concat_arrays([*range_table["place"].chunks, fallback])
    broadcast = ranges.sparkSession.sparkContext.broadcast(
        (boundaries, range_indices, locations)
    )

    def search(ips: pa.Array) -> pa.Array:
        boundaries, range_indices, locations = broadcast.value
        search_keys, key_indices = _factorize_keys(ips)
        return locations.take(
            range_indices[boundaries.searchsorted(search_keys)][key_indices]
        )

    return search


def mapped_search(ranges: DataFrame, file_bytes: int = _FILE_BYTES) -> Search:
    """Build a memory-mapped lookup for any number of stored, non-overlapping ranges.

    The ranges are written to sorted, fixed-width files in the shared directory. Each executor
    fetches the files once and its tasks memory-map them, so only the searched pages are read.
    """
    spark = ranges.sparkSession
    # Hex-encode country names so that they have no line breaks and a known byte length.
    country_hex = F.coalesce(F.hex("country"), F.lit("-"))
    count, name_width = ranges.agg(F.count("*"), F.max(F.length(country_hex))).first()
    dtype = np.dtype(f"S{_DIGITS}, S{_DIGITS}, S{name_width or 1}, S1")
    dtype.names = ("first", "last", "country", "line_end")
    bounds = (F.lpad(key, _DIGITS, " ") for key in ("first_hex", "last_hex"))
    line = F.concat(*bounds, F.rpad(country_hex, name_width or 1, " "))
    path = new_work_path(spark, "ranges")
    num_files = math.ceil(count * dtype.itemsize / file_bytes)
    lines = ranges.select(line.alias("value")).repartitionByRange(
        max(num_files, 1), "value"
    )
    lines.sortWithinPartitions("value").write.text(path, compression="none")

    file_names, file_starts = [], []
    file_stats = (
        spark.read.text(path).groupBy("_metadata.file_name").agg(F.min("value"))
    )
    for part_file, first_line in sorted(file_stats.collect(), key=lambda row: row[1]):
        file_names.append(f"ranges-{uuid.uuid4().hex}")
        file_starts.append(first_line[:_DIGITS])
        filesystem.move(spark, f"{path}/{part_file}", f"{path}/{file_names[-1]}")
        spark.sparkContext.addFile(f"{path}/{file_names[-1]}")
    first_keys = np.array(file_starts, _KEY_TYPE)

    def search(ips: pa.Array) -> pa.Array:
        keys, key_indices = _factorize_keys(ips)
        file_indices = first_keys.searchsorted(keys) - 1
        countries = np.full(len(keys), UNKNOWN, object)
        for file_index in np.unique(file_indices[file_indices >= 0]):
            mapped = np.memmap(
                SparkFiles.get(file_names[file_index]), f"S{dtype.itemsize}", "r"
            )
            rows = np.flatnonzero(file_indices == file_index)
            records = mapped[
                mapped.searchsorted(keys[rows].astype(mapped.dtype)) - 1
            ].view(dtype)
            in_range = keys[rows].astype(dtype["last"]) <= records["last"]
            codes, index = np.unique(
                records["country"][in_range].astype(str), return_inverse=True
            )
            decoded = [
                None if "-" in code else bytes.fromhex(code).decode() for code in codes
            ]
            countries[rows[in_range]] = np.array(decoded, object)[index]
        column = pa.array(countries, pa.string()).take(key_indices)
        return pa.StructArray.from_arrays([column], ["country"])

    return search


def _factorize_keys(ips: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an upper-bound search key per distinct string, and each row's index into those keys.

    Invalid addresses get a blank key, which sorts before all ranges.
    """
    # Cast to binary because raw log lines may contain invalid UTF-8.
    encoded = ips.cast(pa.large_binary()).fill_null(b"").dictionary_encode()
    valid = np.flatnonzero(
        pc.match_substring_regex(encoded.dictionary, f"^(?:{ADDRESS_PATTERN})$")
    )
    addresses = pc.ascii_lower(encoded.dictionary.take(valid).cast(pa.string()))
    keys = np.full((len(encoded.dictionary), _DIGITS + 1), ord(" "), np.uint8)
    keys[:, -1] = ord(_UPPER_BOUND_SUFFIX)

    ipv6_indices = np.flatnonzero(pc.match_substring(addresses, ":"))
    digits = _ipv6_to_hex(addresses.take(ipv6_indices))
    prefix = digits[:, : len(MAPPED_PREFIX)]
    prefix[(prefix == list(MAPPED_PREFIX.encode())).all(axis=1)] = ord(" ")
    keys[valid[ipv6_indices], :-1] = digits

    quad_indices = np.flatnonzero(pc.match_substring(addresses, "."))
    quads = pc.replace_substring_regex(addresses.take(quad_indices), "^.*:", "")
    octets = pc.split_pattern(quads, ".").flatten().cast(pa.uint8()).to_numpy()
    quad_digits = np.frombuffer(octets.tobytes().hex().encode(), np.uint8)
    keys[valid[quad_indices], len(MAPPED_PREFIX) : -1] = quad_digits.reshape(-1, 8)
    return keys.view(_KEY_TYPE).ravel(), encoded.indices.to_numpy()


def _ipv6_to_hex(addresses: pa.Array) -> np.ndarray:
    """Expand valid IPv6 addresses to 32 hex digits, replacing a trailing dotted quad with zeros."""
    parts = pc.split_pattern(
        pc.replace_substring_regex(addresses, r"\d+\..*", "0:0"), ":"
    )
    groups = parts.flatten()
    rows = pc.list_parent_indices(parts).to_numpy()
    starts = parts.offsets.to_numpy()[rows]
    ends = parts.offsets.to_numpy()[rows + 1]
    # Right-align the groups that follow the empty group produced by ``::``.
    n_empty = np.append(0, np.cumsum(pc.binary_length(groups).to_numpy() == 0))
    positions = np.arange(len(groups)) - np.where(
        n_empty[1:] > n_empty[starts], ends - 8, starts
    )
    is_nonempty = np.diff(n_empty) == 0
    digits = np.full((len(addresses), 8), b"0000")
    padded = _to_fixed_width(pc.utf8_lpad(groups, 4, "0"), 4)
    digits[rows[is_nonempty], positions[is_nonempty]] = padded[is_nonempty]
    return digits.view(np.uint8)


def _to_fixed_width(strings: pa.Array, width: int) -> np.ndarray:
    """Convert equal-length Arrow strings to a fixed-width NumPy byte string array."""
    data = strings.cast(pa.binary(width)).buffers()[1]
    return np.frombuffer(data or b"", f"S{width}", len(strings))


def _find_innermost_ranges(
    starts: np.ndarray, stops: np.ndarray, num_segments: int
) -> np.ndarray:
    """Return the index of each segment's shortest covering range, or ``len(starts)`` if none."""
    order = np.argsort(stops - starts, kind="stable")
    lengths = (stops - starts)[order]
    offsets = starts[order] - (lengths.cumsum() - lengths)
    covered = np.arange(lengths.sum()) + np.repeat(offsets, lengths)
    min_ranks = np.full(num_segments, len(order))
    np.minimum.at(min_ranks, covered, np.repeat(np.arange(len(order)), lengths))
    return np.append(order, len(order)).astype(np.int32)[min_ranks]
