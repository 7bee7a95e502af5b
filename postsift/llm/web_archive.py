"""Content-addressed archive of web records.

Payload bytes are stored once under their SHA-256 digest.  The exact header
bytes of every record are kept apart; a join of both gives back each original
WARC record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsift.session import job_dir

HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers hold it: 60 bits of hex at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, size), 16, 32), size * 4 // 5, "0")
             for at, size in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def _record_id(page_id: Column) -> Column:
    """The record id of a page; pages without an id are named by their payload and address."""
    unnamed = F.concat_ws(":", F.lit("payload"), "sha256", "url")
    digest = F.md5(F.coalesce(F.concat(F.lit("page:"), page_id.cast("string")), unnamed))
    pieces = [F.substring(digest, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = 0, captured_at: str | None = None) -> None:
    """Write one record per page: ``payloads`` and ``records`` under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is the response and the others are revisits of it;
    smaller payloads are all responses.  A null page has an empty payload.
    Rows that repeat an id are records of their own and of the same type.
    Pages without an id are kept as responses.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.encode(F.col(html), "UTF-8"), F.lit(b"")).alias("payload"))
    keyed = rows.select("page_id", "url", F.sha2("payload", 256).alias("sha256"), base32_sha1(F.col("payload")).alias(
        "sha1"), F.length("payload").cast("long").alias("n_bytes"))
    first = keyed.groupBy("sha256").agg(F.min("page_id").alias("first_id"))
    # The payload comes from the first page alone, so equal payloads are never moved or compared.
    # Rows that repeat an id already lie together after the join.
    named = rows.join(first, rows["page_id"] == first["first_id"]).where(
        F.sha2("payload", 256) == F.col("sha256")).dropDuplicates(["first_id", "sha256"]).select("sha256", "payload")
    # Payloads that only pages without an id have.
    unnamed = rows.where("page_id is null").select(F.sha2("payload", 256).alias("sha256"), "payload").join(
        first.where("first_id is null"), "sha256", "left_semi").dropDuplicates(["sha256"])
    named.union(unnamed).write.parquet(f"{path}/payloads")
    revisit = F.coalesce((F.col("n_bytes") >= least_bytes) & (F.col("page_id") > F.col("first_id")), F.lit(False))
    date = F.lit(captured_at) if captured_at else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_id(F.col("page_id"))), line("WARC-Date", date),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", ""))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", _record_id(F.col("first_id"))),
                                 line("WARC-Profile", F.lit(REVISIT)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", block.cast("string")), F.lit("\r\n" + HTTP_HEAD))
    keyed.join(first, "sha256").select(
        "page_id", "sha256", F.when(revisit, F.col("first_id")).alias("refers_to"), F.encode(head, "UTF-8").alias("head")
    ).write.parquet(f"{path}/records")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads, each checked against its digest; a damaged one raises an error."""
    intact = F.sha2("payload", 256) == F.col("sha256")
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary")
    return spark.read.parquet(f"{path}/payloads").withColumn("payload", F.when(intact, F.col("payload")).otherwise(damaged))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its payload and its exact WARC bytes."""
    records = spark.read.parquet(f"{path}/records").join(read_payloads(spark, path), "sha256")
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return records.withColumn("record", F.concat("head", body, F.lit(b"\r\n\r\n")))


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Archive the pages and describe every record from what the archive holds."""
    write_archive(pages, path)
    spark = pages.sparkSession
    facts = read_payloads(spark, path).select("sha256", F.length("payload").cast("long").alias("payload_bytes"),
                                              base32_sha1(F.col("payload")).alias("payload_digest"))
    kind = F.regexp_extract(F.decode("head", "UTF-8"), r"WARC-Type: (\w+)", 1)
    return spark.read.parquet(f"{path}/records").join(facts, "sha256").select(
        "page_id", "payload_bytes", "payload_digest", kind.alias("record_type"), "refers_to")


def archive_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and read them back."""
    return archive_report(spark.read.parquet(f"{sf_dir}/pages.parquet"), job_dir(spark, "archive"))
