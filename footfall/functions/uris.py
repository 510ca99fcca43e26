"""Parsing and decoding of request URIs."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a percent sign that does not start a valid escape, or an escaped byte above 127.
_NOT_AN_ASCII_ESCAPE = r"%(?![0-7]\p{XDigit})(?:\p{XDigit}{2})?"


def uri_path(uri: Column) -> Column:
    """Return the part of the URI before the first ``?``, without decoding or normalizing it."""
    return F.substring_index(uri, "?", 1)


def referer_host(referer: Column) -> Column:
    """Extract the host of an HTTP(S) URL with ASCII letters lowercased, or null if not found."""
    host = F.regexp_extract(referer, r"\Ahttps?://([^/:?#]*)", 1)
    return F.nullif(
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit("")
    )


def query_parameter(uri: Column, name: str) -> Column:
    """Extract the first value of a query parameter, still encoded, or an empty string if absent."""
    return F.regexp_extract(
        uri, rf"(?s)\A[^?]*+\?(?:.*?&)??{re.escape(name)}=([^&]*)", 1
    )


def decode_ascii(encoded: Column) -> Column:
    """URL-decode once. ``+``, a bare ``%`` and escaped non-ASCII bytes become spaces."""
    return F.url_decode(F.regexp_replace(encoded, _NOT_AN_ASCII_ESCAPE, " "))
