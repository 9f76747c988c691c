"""Write, read and deduplicate WARC archives.

Pages become WARC 1.1 records whose repeated payloads are stored once: of the records with equal
payload, one is a ``response`` and the others are ``revisit`` records that name it. Only the
digests are grouped and joined for that; the payloads follow the join once.

An archive is a folder of gzip-compressed WARC files. Every record of an archive starts with a
``WARC-Archive-ID`` field that holds a number drawn when the archive is written. The number
cannot occur in any page, so Spark's text reader can cut the files into records exactly, whatever
the payloads contain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import warehouse_path
from martkit.sources.files import read_table

MIN_REVISIT_BYTES = 100
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_payloads(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, payload, payload_bytes, payload_digest, refers_to)`` for every page.

    ``payload`` is the page in UTF-8, NULL being empty. Of equal payloads of at least
    ``MIN_REVISIT_BYTES`` bytes the one with the smallest identifier is the original; the others name
    it in ``refers_to``. A page without an identifier is an original only if no equal one has any.
    Repeated rows of an original are originals as well.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    size, digest = F.octet_length("payload").cast("bigint"), F.coalesce(F.sha2("payload", 256), F.lit(""))
    headers = rows.select("page_id", size.alias("size"), digest.alias("payload_digest"))
    repeated = (
        headers.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    resolved = rows.select("*", size.alias("payload_bytes"), digest.alias("payload_digest")).join(
        repeated, "payload_digest", "left"
    )
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return resolved.select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest", F.when(revisit, F.col("original")).alias("refers_to")
    )


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for NULL; line ends inside a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(END)), F.lit(""))


def write_archive(resolved: DataFrame, path: str) -> None:
    """Write the rows of ``resolve_payloads`` as one archive; revisit records carry no payload."""
    archive = uuid.uuid4().urn
    original = F.col("refers_to").isNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=UTF-8{END}Content-Length: "),
        F.col("payload_bytes"),
        F.lit(END * 2),
    )
    block = F.concat(http, F.when(original, F.col("payload")).otherwise(""))
    header = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Archive-ID: <{archive}>{END}"),
        _field("WARC-Type", F.when(original, "response").otherwise("revisit")),
        _field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Page-ID", F.col("page_id")),
        _field("WARC-Refers-To-Page-ID", F.col("refers_to")),
        _field("WARC-Profile", F.when(~original, PROFILE)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("block")),
    )
    records = resolved.withColumn("block", block).select(F.concat(header, F.lit(END), F.col("block")).alias("value"))
    records.write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, record_type, refers_to, payload, payload_digest)`` of each record; identifiers are strings.

    Raises an error if a record's block is not as long as its header says. An archive without
    records gives no rows.
    """
    start = spark.read.text(path, lineSep=END).where(F.col("value").startswith("WARC-Archive-ID: ")).first()
    # Every record starts with the separator and ends with two line ends, whatever the page ends with.
    separator = f"WARC/1.1{END}{start.value if start else ''}{END}"
    records = spark.read.text(path, lineSep=separator).where("value != ''").withColumnRenamed("value", "record")
    split = F.instr("record", END * 2)
    parts = records.select(
        F.concat(F.lit(END), F.substring("record", F.lit(1), split + 1)).alias("header"),
        F.substring("record", split + 4, F.lit(2**31 - 1)).alias("rest"),
    )

    def field(name: str) -> Column:
        line = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
        return F.when(F.col("header").contains(f"{END}{name}: "), line)

    length = field("Content-Length").cast("bigint")
    whole = (F.octet_length("rest") - length == 4) & F.col("rest").endswith(END * 2)
    block = F.when(whole, F.expr("left(rest, char_length(rest) - 4)"))
    checked = parts.withColumn("length", length).withColumn(
        "block", F.coalesce(block, F.raise_error(F.lit("a WARC record is cut short or damaged")).cast("string"))
    )
    return checked.select(
        field("WARC-Page-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To-Page-ID").alias("refers_to"),
        F.substring("block", F.instr("block", END * 2) + 4, F.lit(2**31 - 1)).alias("payload"),
        F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha256:([0-9a-f]*)\r\n", 1).alias("payload_digest"),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """The records of an archive with the payload, and its size and digest, of the original where one is a revisit."""
    stored = records.select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("digest"),
    )
    contents = ["payload", "payload_bytes"]
    originals = stored.where("record_type = 'response' AND payload_bytes >= " + str(MIN_REVISIT_BYTES)).select(
        F.col("page_id").alias("refers_to"), "digest", *(F.col(c).alias(f"original_{c}") for c in contents)
    )
    revisits = stored.where("record_type = 'revisit'").join(
        originals.dropDuplicates(["refers_to", "digest"]), ["refers_to", "digest"], "left"
    )
    restored = revisits.select(
        "page_id", "url", "record_type", "refers_to", *(F.col(f"original_{c}").alias(c) for c in contents), "digest"
    )
    both = stored.where("record_type = 'response'").unionByName(restored)
    return both.withColumnRenamed("digest", "payload_digest")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and report each record's payload and what it refers to."""
    pages = read_table(spark, data_dir, "pages")
    path = warehouse_path(spark, "archives", uuid.uuid4().hex)
    write_archive(resolve_payloads(pages), path)
    kind = pages.schema["page_id"].dataType
    return restore_pages(read_archive(spark, path)).select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
