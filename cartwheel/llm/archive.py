"""Content-addressed web archive.

Two Parquet tables hold the records: ``payloads`` stores every distinct
payload once under its SHA-256 digest, and ``headers`` keeps the exact header
bytes of every record. ``restore`` joins them back into the original WARC/1.1
records, and ``read_index`` lists what those records say. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RESPONSE, REVISIT = "response", "revisit"


def _header(revisit: Column, uri: Column, record: Column, digest: Column, length: Column, refers_to: Column) -> Column:
    """The exact header block of one record, up to and including its blank line."""
    # Line ends inside a URI would break the header, so they are percent-encoded.
    target = F.replace(F.replace(F.coalesce(uri, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    identical = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return F.concat(
        F.lit("WARC/1.1" + CRLF + "WARC-Type: "), F.when(revisit, REVISIT).otherwise(RESPONSE), F.lit(CRLF),
        F.lit("WARC-Record-ID: <urn:page:"), record, F.lit(">" + CRLF),
        F.lit("WARC-Date: "), date, F.lit(CRLF),
        F.lit("WARC-Target-URI: "), target, F.lit(CRLF),
        F.lit("WARC-Payload-Digest: sha256:"), digest, F.lit(CRLF),
        F.when(revisit, F.concat(F.lit("WARC-Profile: " + identical + CRLF + "WARC-Refers-To: <urn:page:"), refers_to,
                                 F.lit(">" + CRLF))).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8" + CRLF),
        F.lit("Content-Length: "), F.when(revisit, F.lit("0")).otherwise(length.cast("string")), F.lit(CRLF + CRLF))


def write_archive(pages: DataFrame, location: str, min_revisit_bytes: int = 100) -> None:
    """Store ``pages`` (``page_id``, ``url``, ``html``) as an archive in a new folder.

    Among records whose payloads are equal and at least ``min_revisit_bytes``
    long, the one with the smallest ``page_id`` is the response and the others
    revisit it; shorter payloads are all responses. A null ``html`` is an empty
    payload. Repeated rows with the smallest id are all responses, and rows
    with a null ``page_id`` come after all others. Other columns are ignored.
    Records are dated by the time of writing.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Null ids count as the largest, so that any known id is the response.
    rows.groupBy("digest").agg(F.first("payload").alias("payload"), F.min("page_id").alias("first_id")).write.parquet(
        f"{location}/payloads")

    known = rows.select("page_id", "url", "digest", F.octet_length("payload").cast("long").alias("length"))
    first = pages.sparkSession.read.parquet(f"{location}/payloads").select("digest", "first_id")
    revisit = (F.col("length") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("null"))
    known.join(first, "digest").select(
        "page_id", "digest",
        F.encode(_header(revisit, F.col("url"), name("page_id"), F.col("digest"), F.col("length"), name("first_id")),
                 "UTF-8").alias("header"),
    ).write.parquet(f"{location}/headers")


def _field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def verified_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Stored payloads; reading one whose bytes do not match its digest is an error."""
    stored = spark.read.parquet(f"{location}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    return stored.withColumn("payload", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload does not match its digest "), F.col("digest")))))


def restore(spark: SparkSession, location: str) -> DataFrame:
    """Every record with its page's full payload: ``page_id``, ``header``, ``payload`` and ``record``.

    ``record`` holds the record's exact bytes: a response carries its payload, a revisit has an empty block.
    """
    payloads = verified_payloads(spark, location).select("digest", "payload")
    headers = spark.read.parquet(f"{location}/headers")
    response = _field(F.decode("header", "UTF-8"), "WARC-Type") == RESPONSE
    block = F.when(response, F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "digest").select(
        "page_id", "header", "payload", F.concat("header", block, F.lit((CRLF * 2).encode())).alias("record"))


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """One row per restored record: what its header says, and the size of its full payload."""
    records = restore(spark, location)
    header = F.decode("header", "UTF-8")
    refers_to = F.regexp_extract(_field(header, "WARC-Refers-To"), r"<urn:page:(.*)>", 1)
    return records.select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.regexp_replace(_field(header, "WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        _field(header, "WARC-Type").alias("record_type"),
        refers_to.try_cast(records.schema["page_id"].dataType).alias("refers_to"))
