"""A content-addressed archive of web pages with WARC record headers.

The archive has two tables. ``payloads`` holds the bytes of every distinct page
once, under their SHA-256 digest. ``headers`` holds the exact header of every
record and the digest of its payload; a page whose bytes an earlier record has
is a revisit of that record. A join of both gives the original records back,
and every payload is checked against its digest when it is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerbook.workspace import checkpoint_root

DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
LINE = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: eight signs for every ten hexadecimal digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def header(date: str) -> Column:
    """The header block of a record, with its closing empty line."""
    revisit = F.col("refers_to").isNotNull()
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    return F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.col("bytes").cast("string")),
        F.lit(LINE),
    )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Archive ``pages`` (page_id, url, html) in a new folder ``path``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest page_id is the response. A null page is an empty payload;
    a null url or page_id is written as an empty value. Rows that repeat a
    page_id are a record each."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # equal payloads meet as one row for each task, so a frequent page isn't moved often
    records.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")
    sized = records.select(
        "page_id", "url", "digest", F.octet_length("payload").cast("long").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    )
    first = sized.groupBy("digest").agg(F.min("page_id").alias("first"))
    refers = F.when((F.col("page_id") != F.col("first")) & (F.col("bytes") >= least_bytes), F.col("first"))
    headers = sized.join(first, "digest").withColumn("refers_to", refers)
    headers.select("page_id", "digest", header(date).alias("header")).write.parquet(f"{path}/headers")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, payload); a payload that doesn't have its digest fails the job."""
    stored = spark.read.parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
    return stored.select("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(damaged).alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, header, payload, record): the original records, each as header, payload and two line ends."""
    headers = spark.read.parquet(f"{path}/headers")
    whole = F.concat(F.col("header").cast("binary"), "payload", F.lit(2 * LINE).cast("binary"))
    return headers.join(read_payloads(spark, path), "digest").select("page_id", "header", "payload", whole.alias("record"))


def field(name: str) -> Column:
    """The value of a header line, null if the header lacks it."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """What the archive of all pages says of each: size, digest, type, and the record it repeats."""
    path = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    # figures of a payload are taken once, before its records join it
    payloads = read_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    return spark.read.parquet(f"{path}/headers").join(payloads, "digest").select(
        "page_id", "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"),
        F.regexp_extract(field("WARC-Refers-To"), r"<urn:page:(-?\d+)>", 1).cast("long").alias("refers_to"),
    )
