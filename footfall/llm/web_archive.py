"""Archive web pages as WARC records with deduplicated payloads, and restore them."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import build_lookup
from footfall.llm.warc_source import read_warc, write_warc
from footfall.plans.workspace import materialize

# WARC extension header that holds the page id.
_PAGE_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets of Spark and RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used by WARC. Every ten hex digits map to eight characters."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0"))
    return F.translate(F.array_join(digits, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the current timestamp.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response and the others become revisits of it. Only digests are aggregated to find duplicates.

    Null html is written as an empty payload, and a null url as ``about:blank``. A null id sorts
    lowest. Duplicate rows each produce a record of the same type. Empty input writes no files.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = build_lookup(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    date = F.lit(f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    records = originals.join(hashed_pages, ["content"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _make_record_id("page_id", "content", date).alias("record_id"),
        date.alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), sha1_base32(F.col("payload"))).alias("payload_digest"),
        F.when(is_revisit, _make_record_id("original", "content", date)).alias(
            "refers_to"
        ),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.create_map(F.lit(_PAGE_FIELD), F.col("page_id").cast("string")).alias(
            "other_headers"
        ),
        F.format_string(_HTTP_HEAD, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, folder)


def restore_pages(
    spark: SparkSession,
    folder: str,
    extract: Callable[[Column], Column] = lambda payload: payload.cast("string"),
) -> DataFrame:
    """Read the pages written by `archive_pages`, resolving revisits to their responses.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's
    response) and ``content`` (``extract`` applied to the full payload, by default the html).
    Content is computed once per response, and only revisited responses are joined to the revisits.
    A revisit whose response is missing has null content.
    """
    page_columns = [
        F.col("other_headers")[_PAGE_FIELD.lower()].cast("long").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
    ]
    header_columns = [
        "record_type",
        "record_id",
        "target_uri",
        "refers_to",
        "other_headers",
    ]
    responses = read_warc(
        spark, folder, [*header_columns, "payload"], "record_type = 'response'"
    )
    content = extract(F.col("payload")).alias("content")
    responses = materialize(responses.select(*page_columns, "record_id", content))
    revisits = read_warc(spark, folder, header_columns, "record_type = 'revisit'")
    revisits = materialize(
        revisits.select(*page_columns, F.col("refers_to").alias("record_id"))
    )
    referenced_ids = build_lookup(revisits.select("record_id").distinct())
    originals = materialize(
        referenced_ids.join(responses, ["record_id"], "left_semi", hot=[])
        .select("record_id", F.col("page_id").alias("refers_to"), "content")
        .dropDuplicates(["record_id"])
    )
    # Both sides are plain scans, so AQE can split a partition skewed by a heavily revisited record.
    resolved = revisits.join(originals.hint("merge"), "record_id", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "url", "record_type", "refers_to", "content"
    )


def _make_record_id(*parts: Column | str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id without a lookup."""
    digest = F.md5(F.concat_ws("/", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
