"""A content-addressed web archive.

Equal pages are common in crawls. The archive keeps every payload once, under
its SHA-256 digest, and the exact record headers of each page apart from it:
`payloads` (digest, payload) and `records` (page_id, digest, header). Joining
both gives the original WARC records back, byte by byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditdrift.llm.storage import new_folder

#: Payloads shorter than this are not worth a reference to another record.
MIN_REVISIT_BYTES = 100
_END = "\r\n"


def _payload(pages: DataFrame) -> DataFrame:
    body = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    return (
        pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), body.alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("bytes", F.octet_length("payload").cast("bigint"))
    )


def write_archive(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES, date: str = "2027-01-01T00:00:00Z") -> None:
    """Archive `pages` (page_id, url, html) under `path`.

    A null html is an empty payload, a null url an empty address. Of pages
    with equal payloads of at least `min_bytes`, the one with the smallest
    `page_id` is a response and the others revisit it; rows that share this
    `page_id` are all responses, as are pages without an id whose payload no
    other page has. Shorter payloads are always responses. `date` is stamped
    on the records. Other columns are ignored.
    """
    rows = _payload(pages)
    rows.select("digest", "payload").dropDuplicates(["digest"]).write.option("compression", "zstd").parquet(f"{path}/payloads")

    heads = rows.drop("payload")
    first = heads.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), F.col("bytes"), F.lit(_END * 2)
    )
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), number, F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(again, 0).otherwise(F.col("bytes"))),
    ]
    (
        heads.join(first, "digest", "left")
        .withColumn("http", http)
        .select("page_id", "digest", F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), F.col("http")).alias("header"))
        .write.option("compression", "zstd")
        .parquet(f"{path}/records")
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads; reading one whose bytes do not have its digest is an error."""
    rows = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string")
    return rows.withColumn("digest", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(damaged))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The record headers and what they say: page_id, record_type, refers_to, digest, header."""
    rows = spark.read.schema("page_id bigint, digest string, header string").parquet(f"{path}/records")
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?[0-9]+)>\r\n", 1)
    return rows.select(
        "page_id",
        F.regexp_extract("header", r"^WARC/1\.1\r\nWARC-Type: ([a-z]+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast("bigint").alias("refers_to"),
        "digest",
        "header",
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it stands in a WARC file (page_id, record), but for the two line ends behind it."""
    rows = read_records(spark, path).join(read_payloads(spark, path), "digest")
    payload = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    return rows.select("page_id", F.concat("header", payload).alias("record"))


def export_warc(spark: SparkSession, path: str, target: str) -> None:
    """Write the archive at `path` as plain WARC files to the folder `target`."""
    restore_records(spark, path).select("record").write.option("lineSep", _END * 2).text(target)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of `folder`, read the archive back and say what it holds for each page."""
    path = new_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    payloads = read_payloads(spark, path).select("digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    return read_records(spark, path).join(payloads, "digest").select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
