"""A content-addressed archive of web records in WARC form.

A crawl meets the same page under many addresses. The archive keeps each distinct payload once, under
its SHA-256 digest, and the exact header text of every record beside it. Joining the two gives the
original records back; each payload is checked against its digest on the way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import new_run_dir
from .graphs import stored
from .lookup import look_up

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record ids are these words and the id of the page.
RECORD_ID = "urn:x-page:"
#: Records that read one copy of a payload; a payload with more records is copied for the join.
SHARED_BY = 1000


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as WARC headers write it: 32 upper-case letters and digits."""
    digest = F.sha1(payload)
    fifths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header(fields: dict[str, Column], first: str) -> Column:
    """A first line, a line for each field that isn't null, and an empty line."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in fields.items()]
    return F.concat(F.concat_ws(LINE, F.lit(first), *lines), F.lit(LINE * 2))


def page_records(pages: DataFrame, least_bytes: int = 0, date: Column | None = None) -> DataFrame:
    """Describe pages (id, url, payload) as WARC records: id, digest, sharers, head.

    Of pages with equal payloads of at least least_bytes bytes, that with the smallest id is a
    response and the others revisit it; pages with smaller payloads are all responses. A page listed
    twice under the smallest id is a response twice; a null id revisits any other. head has the
    record's WARC and HTTP headers. A null url is left out of it, and line ends in one become spaces.
    date is the time of the capture, by default now. sharers counts the pages with that payload.
    """
    payload = F.coalesce("payload", F.lit(b""))
    measured = stored(pages.select("id", "url", F.sha2(payload, 256).alias("digest"), base32_sha1(payload).alias("sha1"), F.octet_length(payload).alias("size")), "pages")
    sharers = measured.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("sharers"))
    found = look_up(measured, sharers, "digest", "sharers")
    revisits = (F.col("size") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first"))
    captured = F.current_timestamp() if date is None else date
    http = header({"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": F.col("size")}, "HTTP/1.1 200 OK")
    fields = {
        "WARC-Type": F.when(revisits, "revisit").otherwise("response"),
        "WARC-Record-ID": F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(revisits, PROFILE),
        "WARC-Refers-To": F.when(revisits, F.concat(F.lit(f"<{RECORD_ID}"), "first", F.lit(">"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("size")),
    }
    return found.select("id", "digest", "sharers", F.concat(header(fields, "WARC/1.1"), http).alias("head"))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, date: Column | None = None) -> None:
    """Store pages (id, url, payload as binary) under path: records has their headers, payloads the distinct payloads.

    A null payload is empty. A payload with many records is read in several copies, and each record
    says which of them it reads (copy), so no copy has more than about SHARED_BY readers.
    """
    copies = F.ceil(F.col("sharers") / SHARED_BY)
    records = page_records(pages, least_bytes, date)
    records.select("id", "head", "digest", F.pmod(F.xxhash64("id", "head"), copies).alias("copy")).write.parquet(f"{path}/records")
    payload = F.coalesce("payload", F.lit(b""))
    distinct = pages.select(payload.alias("payload"), F.sha2(payload, 256).alias("digest")).groupBy("digest").agg(F.first("payload").alias("payload"), F.count("*").alias("sharers"))
    distinct.select("digest", "payload", copies.alias("copies")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str, of_payload: dict[str, Column] | None = None) -> DataFrame:
    """Each record of an archive with its payload: id, head, payload.

    of_payload names columns to read in place of the payload, as expressions of it; they are
    computed once for each distinct payload. A payload that doesn't fit its digest is an error.
    """
    wrong = F.raise_error(F.concat(F.lit("damaged payload "), "digest"))
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(wrong)
    wanted = of_payload or {"payload": F.col("payload")}
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", sound)
    payloads = payloads.select("digest", "copies", *[value.alias(name) for name, value in wanted.items()])
    payloads = payloads.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    return spark.read.parquet(f"{path}/records").join(payloads, ["digest", "copy"]).select("id", "head", *wanted)


def record_bytes(head: Column, payload: Column) -> Column:
    """A whole WARC record as it stands in a file; one that revisits another has no payload of its own."""
    own = F.when(field(head, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(head, "UTF-8"), own, F.lit((LINE * 2).encode()))


def field(head: Column, name: str) -> Column:
    """The value of a header field, or null."""
    found = F.regexp_extract(head, rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and tell what became of each page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    path = new_run_dir(spark, "web_archive")
    write_archive(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), path)
    records = read_archive(spark, path, {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))})
    refers_to = F.regexp_extract(field(F.col("head"), "WARC-Refers-To"), rf"<{RECORD_ID}(.*)>", 1)
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", field(F.col("head"), "WARC-Type").alias("record_type"),
        refers_to.cast(pages.schema["page_id"].dataType).alias("refers_to"),
    )
