"""A content-addressed web archive: payloads are deduplicated, and WARC 1.1 records are rebuilt with a join.

An archive is a directory with two Parquet tables. ``payloads`` maps each SHA-256 digest to its payload bytes.
``headers`` stores each record's raw header bytes and payload digest.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from panelcast.llm.columns import to_valid_utf8
from panelcast.llm.warc_files import RECORD_END
from panelcast.operators.joins import join_null_safe
from panelcast.workspace import materialize, scratch_scope, eager_shuffle_cleanup

MIN_REVISIT_BYTES = 100
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Profile URI defined by WARC 1.1 for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@scratch_scope()
def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Archive one record per row of ``pages`` (``page_id``, ``url``, ``html``) in the new directory ``path``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the lowest ``page_id`` becomes the response
    record and the rest become revisit records. Null ids sort last, ties are broken by ``url``, and rows identical
    in all three columns produce identical records. A null ``html`` becomes an empty payload and a null ``url``
    becomes ``about:blank``; whitespace and control characters in URLs are written as ``%20``. Other columns are
    ignored. Empty input produces an empty archive.
    """
    html = to_valid_utf8("html")
    rows = pages.select(
        "page_id",
        "url",
        html.cast("binary").alias("payload"),
        _sha256(html).alias("digest"),
    )
    capture = struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    captures = materialize(
        rows.select(capture.alias("capture"), "digest", length("payload").alias("size"))
    )
    first_captures = captures.groupBy("digest").agg(F.min("capture").alias("first"))
    is_revisit = (col("size") >= min_revisit_bytes) & ~col("capture").eqNullSafe(
        col("first")
    )
    captures = join_null_safe(captures, first_captures, ["digest"]).withColumn(
        "original", when(is_revisit, col("first"))
    )
    headers = captures.select(
        "capture.page_id",
        col("original.page_id").alias("refers_to"),
        _build_header(captured_at).cast("binary").alias("header"),
        "digest",
        isnull("original").alias("holds_payload"),
    )
    _write_archive(headers, rows, path)


def archive_records(records: DataFrame, path: str) -> None:
    """Losslessly archive the output of ``read_warc_files`` in the new directory ``path``."""
    rows = records.withColumn("digest", _sha256(col("payload")))
    _write_archive(
        rows.select(
            "file", "number", "header", "digest", lit(True).alias("holds_payload")
        ),
        rows,
        path,
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild every record in an archive. The read fails if a payload is missing or does not match its digest.

    ``record`` is the complete WARC record; ``url`` and ``record_type`` are parsed from its header. ``payload`` and
    its hex ``payload_digest`` always refer to the full payload, even for revisit records. Archived pages include
    ``page_id`` and, for revisits, the response's page id in ``refers_to``; other records include ``file`` and
    ``number``.
    """
    digest_matches = _sha256(col("payload")) == col("digest")
    payloads = spark.read.parquet(f"{path}/payloads").withColumn(
        "payload", _validate_payload(digest_matches, "Damaged")
    )
    rows = spark.read.parquet(f"{path}/headers").join(payloads, "digest", "left")
    rows = rows.withColumn(
        "payload", _validate_payload(col("payload").isNotNull(), "Missing")
    )
    body = when(col("holds_payload"), col("payload")).otherwise(lit(b""))
    derived_columns = {
        "payload_digest": lower(F.hex("digest")),
        "url": _extract_header_field("WARC-Target-URI"),
        "record_type": _extract_header_field("WARC-Type"),
        "record": concat("header", body, lit(RECORD_END)),
    }
    return rows.withColumns(derived_columns).drop("digest", "header", "holds_payload")


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write deduplicated payloads first and headers last, so an interrupted write cannot be read as complete."""
    payloads = payloads.select("digest", "payload").dropDuplicates(["digest"])
    with eager_shuffle_cleanup(headers.sparkSession):
        payloads.write.option("parquet.enable.dictionary", False).parquet(
            f"{path}/payloads", compression="zstd"
        )
        headers.write.parquet(f"{path}/headers", compression="zstd")


def _build_header(captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers for ``capture``, as a revisit record if ``original`` is not null."""
    capture = col("capture")
    original = col("original")
    size = col("size").cast("long")
    is_revisit = original.isNotNull()
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {"Content-Type": lit("text/html; charset=utf-8"), "Content-Length": size},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("digest"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, _target_uri(original)),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(_format_header_block("WARC/1.1", fields), http_header)


def _format_header_block(start_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block: ``start_line``, one line per non-null field, and a terminating blank line."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(capture: Column) -> Column:
    """Derive a deterministic UUIDv8 from the capture, so task retries write the same record."""
    hex_digest = sha2(concat(to_json(capture), F.hex("digest")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri(capture: Column) -> Column:
    return regexp_replace(
        coalesce(capture["url"], lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )


def _extract_header_field(name: str) -> Column:
    return regexp_extract(col("header").cast("string"), rf"\r\n{name}: ([^\r]*)", 1)


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _validate_payload(condition: Column, error_prefix: str) -> Column:
    message = concat(lit(f"{error_prefix} payload sha256:"), lower(F.hex("digest")))
    return when(condition, col("payload")).otherwise(raise_error(message))
