"""Content-addressed archive of web pages as WARC records.

Payload bytes are stored once per content under their SHA-256, record headers
are kept apart and word for word, and the original records come back by joining
the two. Of the records that share a payload, one is a response and the others
are revisits that refer to it. Reading recomputes every payload's digest and
fails on a mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the bytes in upper-case base32, five hexadecimal digits at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_id(page_id: Column) -> Column:
    """A URN that depends on the page id alone."""
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        F.md5(page_id.cast("string")), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _headers(date: str) -> Column:
    """The header block of a record, with the blank line that ends it."""
    revisit = F.col("record_type") == "revisit"
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), "record_type"),
             F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
             F.lit(f"WARC-Date: {date}"),
             # A URI holds no line breaks; a null one leaves the line out.
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("holder")))),
             F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
             F.lit("Content-Type: text/html; charset=utf-8"),
             F.concat(F.lit("Content-Length: "),
                      F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store one record per row of ``pages`` (page_id, url, html) below ``folder``.

    ``folder``/payloads gets each distinct payload once, ``folder``/records the
    header block of every record. The payload is the html in UTF-8, null being
    empty. The largest page_id with a payload is its response; rows that repeat
    that id are responses too. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    held = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    keyed = held.withColumn("content", F.unhex(F.sha2("payload", 256)))
    (keyed.groupBy("content").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))
    marked = keyed.select("page_id", "url", "content", base32_sha1(F.col("payload")).alias("payload_digest"),
                          F.octet_length("payload").cast("long").alias("payload_bytes"))
    holders = marked.groupBy("content").agg(F.max("page_id").alias("holder"))
    kind = F.when(F.col("page_id") < F.col("holder"), "revisit").otherwise("response")
    (marked.join(holders, "content").withColumn("record_type", kind)
     .select("page_id", "content", F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"),
             _headers(date).alias("headers"))
     .write.option("compression", "zstd").parquet(f"{folder}/records"))


def _verified_payloads(spark: SparkSession, folder: str) -> DataFrame:
    stored = spark.read.parquet(f"{folder}/payloads")
    intact = F.unhex(F.sha2("payload", 256)) == F.col("content")
    return stored.select("content", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.lit("payload does not match its digest")).cast("binary")).alias("payload"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of each archived record.

    The size and the digest are those of the stored payload, revisits included.
    """
    payloads = _verified_payloads(spark, folder).select(
        "content", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    kind = F.regexp_extract("headers", r"\r\nWARC-Type: (\w+)\r\n", 1)
    records = spark.read.parquet(f"{folder}/records")
    return (records.join(payloads, "content")
            .select("page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to"))


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, headers, payload: the records as they were captured, revisits with their payload."""
    return (spark.read.parquet(f"{folder}/records")
            .join(_verified_payloads(spark, folder), "content").select("page_id", "headers", "payload"))


def export_warc(spark: SparkSession, folder: str, target: str) -> None:
    """Write the archive as WARC text files: every record, revisits without a payload."""
    block = F.when(F.col("headers").contains("\r\nWARC-Type: revisit\r\n"), "").otherwise(
        F.col("payload").cast("string"))
    (restore_records(spark, folder).select(F.concat("headers", block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").text(target))
