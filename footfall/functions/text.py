"""Line splitting, tokenization and label formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"
_ASCII_WORD = r"\w+"
_UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]++"


def split_lines(text: Column) -> Column:
    """Split text into lines, dropping CRLF, LF and CR terminators. Empty text yields no lines."""
    return F.regexp_extract_all(text, F.lit(_LINE), 1)


def first_token(line: Column) -> Column:
    """Return the text before the first space, or the whole line if it has none."""
    return F.substring_index(line, " ", 1)


def ascii_tokens(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and underscores, preserving case.

    Lowercase only after tokenizing, or U+0130 and U+212A would become ASCII letters.
    """
    return F.regexp_extract_all(text, F.lit(_ASCII_WORD), 0)


def unicode_tokens(text: Column) -> Column:
    """Tokenize into runs of Unicode letters, combining marks, decimal digits and underscores."""
    return F.regexp_extract_all(text, F.lit(_UNICODE_WORD), 0)


def unicode_lower(text: Column) -> Column:
    """Lowercase text using Unicode's default case mapping, regardless of executor locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def label(**fields: Column) -> Column:
    """Format fields as a line like ``ip : 10.1.2.3 count : 1200``. Nulls render as ``null``."""
    return F.format_string(
        " ".join(f"{name} : %s" for name in fields), *fields.values()
    )
