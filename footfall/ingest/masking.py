"""Mask logs for analysts by pseudonymizing IPs and accounts and stripping query strings."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.bots.accounts import has_account
from footfall.functions.addresses import address_key
from footfall.functions.times import parse_log_time
from footfall.functions.uris import uri_path
from footfall.geo.enrichment import with_country
from footfall.operators.distinct import deduplicate_requests
from footfall.operators.networks import NetworkIndex

MIN_KEY_BYTES = 16

# SHA-256 block size and the HMAC inner and outer pads (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C
_TOKEN_DIGITS = 32


def hmac_token(value: Column, key: bytes) -> Column:
    """Return the first 128 bits of a string's HMAC-SHA-256 as hex, or null for null input."""
    if len(key) < MIN_KEY_BYTES:
        raise ValueError(
            f"a key that cannot be guessed has at least {MIN_KEY_BYTES} bytes"
        )
    hmac_key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    padded_key = hmac_key.ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (
        F.lit(bytes(b ^ pad for b in padded_key)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, _TOKEN_DIGITS)


def mask_requests(log: DataFrame, index: NetworkIndex, key: bytes) -> DataFrame:
    """Deduplicate requests, add their country, and replace the IP and account with tokens.

    All representations of an address get the same token. Tokens depend only on the value and
    ``key``, so exports that share a key can be joined. The key appears in the query plan, so treat
    Spark's event logs as being as sensitive as the key itself.
    """
    columns = ["request_time", "ip", "remote_user", "path", "status", "bytes_sent"]
    derived = {
        "request_time": parse_log_time(F.col("time_text")),
        "path": uri_path(F.col("uri")),
    }
    client = F.concat(F.lit("client:"), address_key(F.col("ip")))
    account = F.when(has_account(), F.concat(F.lit("account:"), "remote_user"))
    return with_country(
        deduplicate_requests(log.withColumns(derived), *columns), index
    ).select(
        "request_id",
        "request_time",
        "country",
        hmac_token(client, key).alias("client_token"),
        hmac_token(account, key).alias("account_token"),
        "path",
        "status",
        "bytes_sent",
    )
