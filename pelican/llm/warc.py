"""A content-addressed archive of WARC records.

An archive is a folder with two tables. ``payloads`` holds the bytes of every distinct payload once,
under its SHA-256 digest. ``heads`` holds, for every record, its exact header bytes and the digest
of its payload. Joining the two gives back every record, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers state it."""
    letters = []
    for start in range(1, 41, 5):  # 5 hex digits are 20 bits, or 4 letters
        bits = F.conv(F.substring(F.sha1(payload), start, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archive(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                  date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write one record per page to a new archive in ``folder``; the payload is the page's HTML.

    Of the pages with one payload of ``least_bytes`` or more, that with the smallest id becomes a
    response and the others revisit it; pages with smaller payloads are all responses. Rows that
    repeat the smallest id, and those of a payload without any id, are responses too. Null HTML is
    an empty payload, a null URL leaves out its header, and line breaks in a URL are escaped. An
    empty table gives an empty archive. Other columns are not archived.
    """
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Grouping by the bytes themselves verifies that a digest stands for one payload.
    (rows.groupBy("digest", "payload").agg(F.min("id").alias("first_id"))
     .select("digest", "payload", "first_id", F.octet_length("payload").cast("long").alias("bytes"), sha1_base32(F.col("payload")).alias("sha1"))
     .write.parquet(f"{folder}/payloads"))
    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "first_id", "bytes", "sha1")
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    web = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "), "bytes", F.lit(_END * 2))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    body = F.octet_length("web") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    head = F.concat(
        F.lit(f"WARC/1.1{_END}"), line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.coalesce(line("WARC-Target-URI", target), F.lit("")), line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", body.cast("string")), F.lit(_END), "web")
    (rows.select("id", "url", "digest").join(stored, "digest").withColumn("revisit", revisit).withColumn("web", web)
     .select("id", "digest", F.encode(head, "UTF-8").alias("head")).write.parquet(f"{folder}/heads"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: ``id, record_type, refers_to, payload_digest, payload, record, intact``.

    ``record`` is the record as a WARC file holds it, so a revisit ends after its HTTP header;
    ``payload`` is the full payload for revisits too. ``refers_to`` is the id of the page that a
    revisit refers to, as text, else null. ``intact`` tells whether the payload has the SHA-1
    digest that the header states.
    """
    heads, payloads = spark.read.parquet(f"{folder}/heads"), spark.read.parquet(f"{folder}/payloads")
    joined = heads.join(payloads.select("digest", "payload"), "digest").withColumn("text", F.decode("head", "UTF-8"))
    field = lambda name, value: F.nullif(F.regexp_extract("text", rf"\r\n{name}: {value}\r\n", 1), F.lit(""))
    stated = field("WARC-Payload-Digest", "sha1:(\\w+)")
    kind = field("WARC-Type", "(\\w+)")
    end = F.encode(F.lit(_END * 2), "UTF-8")
    return joined.select(
        "id", kind.alias("record_type"), field("WARC-Refers-To", "<urn:page:(.*)>").alias("refers_to"), stated.alias("payload_digest"), "payload",
        F.when(kind == "revisit", F.concat("head", end)).otherwise(F.concat("head", "payload", end)).alias("record"),
        (stated == sha1_base32(F.col("payload"))).alias("intact"))
