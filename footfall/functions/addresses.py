"""Sortable keys for IPv4 and IPv6 addresses and CIDR blocks.

An address key is the address in lowercase hexadecimal: 8 digits for IPv4 and 32 for IPv6. Keys of
the same IP version sort in address order, and a network prefix is a prefix of the key. Hostnames
are never resolved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_QUAD = f"{_OCTET}(?:[.]{_OCTET}){{3}}"
_GROUP = "[0-9A-Fa-f]{1,4}"


def _build_ipv6_pattern() -> str:
    """Build a regex for RFC 4291 IPv6 addresses.

    An address has eight groups, or up to seven around one ``::``. The last two groups may be
    written as a dotted quad.
    """
    patterns = [f"(?:{_GROUP}:){{6}}(?:{_GROUP}:{_GROUP}|{_QUAD})"]
    for num_leading in range(8):
        max_trailing = 7 - num_leading
        suffixes = [""]
        if max_trailing >= 1:
            suffixes.append(f"(?:{_GROUP}:){{0,{max_trailing - 1}}}{_GROUP}")
        if max_trailing >= 2:
            suffixes.append(f"(?:{_GROUP}:){{0,{max_trailing - 2}}}{_QUAD}")
        patterns.append(f"{':'.join([_GROUP] * num_leading)}::(?:{'|'.join(suffixes)})")
    return "|".join(patterns)


# Matches exactly the valid addresses in both the Java and Arrow regex engines.
ADDRESS_PATTERN = f"{_QUAD}|{_build_ipv6_pattern()}"
# Hex prefix of an IPv4-mapped IPv6 address.
MAPPED_PREFIX = "0" * 20 + "ffff"

_IPV4 = rf"\A{_QUAD}\z"
_ADDRESS = rf"\A(?:{ADDRESS_PATTERN})\z"


def _ipv4_to_hex(ip: Column) -> Column:
    number = F.substring_index(ip, ".", 1).cast("bigint")
    for position in (2, 3, 4):
        octet = F.substring_index(F.substring_index(ip, ".", position), ".", -1)
        number = number * 256 + octet.cast("bigint")
    return F.lpad(F.hex(number), 8, "0")


def _ipv6_to_hex(ip: Column) -> Column:
    """Convert a trailing dotted quad to two groups, expand ``::`` and zero-pad all eight groups."""
    colon, has_quad = F.lit(":"), ip.contains(".")
    last_groups = F.overlay(_ipv4_to_hex(F.substring_index(ip, ":", -1)), colon, 5, 0)
    groups = F.when(has_quad, F.regexp_replace(ip, "[^:]+$", last_groups)).otherwise(ip)
    colon_count = F.length(ip) - F.length(F.replace(ip, colon)) + has_quad.cast("int")
    expanded = F.replace(groups, F.lit("::"), F.repeat(colon, 9 - colon_count))
    padded = F.replace(F.concat(colon, expanded), colon, F.lit(":0000"))
    return F.regexp_replace(padded, r":\w*(\w{4})", "$1")


def address_key(ip: Column, unmap: bool = True) -> Column:
    """Normalize an IP address in any notation to its hex key, or null if it is invalid.

    Octets with leading zeros are parsed as decimal. With ``unmap``, ``::ffff:10.1.2.3`` gets the
    same key as ``10.1.2.3``.
    """
    ipv6 = _ipv6_to_hex(ip)
    if unmap:
        ipv6 = F.regexp_replace(ipv6, f"(?i)^{MAPPED_PREFIX}", "")
    return F.lower(
        F.when(ip.rlike(_IPV4), _ipv4_to_hex(ip)).when(ip.rlike(_ADDRESS), ipv6)
    )


def is_address(text: Column) -> Column:
    """Return whether the text is exactly one IPv4 or IPv6 address (false for null)."""
    return text.isNotNull() & text.rlike(_ADDRESS)


def key_version(key: Column) -> Column:
    """Return the IP version of a key, 4 or 6."""
    return F.when(F.octet_length(key) == 8, 4).when(key.isNotNull(), 6)


def key_number(key: Column) -> Column:
    """Convert an IPv4 key to an unsigned integer; null for IPv6, which fits no Spark integer."""
    return F.when(F.octet_length(key) == 8, F.conv(key, 16, 10).cast("bigint"))


def next_key(key: Column) -> Column:
    """Increment an address key, returning null for the last address of an IP version."""
    prefix = F.rtrim(key, F.lit("f"))
    next_digit = F.translate(
        F.substring(prefix, -1, 1), "0123456789abcde", "123456789abcdef"
    )
    return F.when(
        prefix != "",
        F.rpad(F.overlay(prefix, next_digit, F.length(prefix)), F.length(key), "0"),
    )


def previous_key(key: Column) -> Column:
    """Decrement an address key, returning null for the first address of an IP version."""
    prefix = F.rtrim(key, F.lit("0"))
    prev_digit = F.translate(
        F.substring(prefix, -1, 1), "123456789abcdef", "0123456789abcde"
    )
    return F.when(
        prefix != "",
        F.rpad(F.overlay(prefix, prev_digit, F.length(prefix)), F.length(key), "f"),
    )


def block_last_key(first_key: Column, prefix_length: Column) -> Column:
    """Return the last key of a CIDR block, or null if no such block can start at ``first_key``."""
    key_length = F.length(first_key)
    full_nibbles = F.shiftright(prefix_length, 2)
    # The prefix ends within this nibble. The appended zero supplies it for a single-address block.
    nibble = F.conv(
        F.substring(F.concat(first_key, F.lit("0")), full_nibbles + 1, 1), 16, 10
    ).cast("int")
    host_mask = F.call_function("shiftright", F.lit(15), prefix_length % 4)
    is_aligned = (
        (prefix_length <= key_length * 4)
        & (nibble.bitwiseAND(host_mask) == 0)
        & (F.length(F.rtrim(first_key, F.lit("0"))) <= full_nibbles + 1)
    )
    last_key_prefix = F.concat(
        F.left(first_key, full_nibbles), F.lower(F.hex(nibble + host_mask))
    )
    return F.when(is_aligned, F.rpad(last_key_prefix, key_length, "f"))


def subnet_key(key: Column) -> Column:
    """Truncate a key to its subnet prefix: /24 for IPv4 or /64 for IPv6."""
    return F.left(key, F.when(F.octet_length(key) == 8, 6).otherwise(16))


def subnet_label(subnet: Column) -> Column:
    """Format a `subnet_key` as CIDR, e.g. ``10.1.2.0/24`` or ``2001:0db8:0000:00a1::/64``."""
    octets = [F.conv(F.substring(subnet, start, 2), 16, 10) for start in (1, 3, 5)]
    ipv4 = F.concat_ws(".", *octets, F.lit("0/24"))
    ipv6 = F.concat(F.regexp_replace(subnet, ".{4}", "$0:"), F.lit(":/64"))
    return F.when(F.octet_length(subnet) == 6, ipv4).otherwise(ipv6)
