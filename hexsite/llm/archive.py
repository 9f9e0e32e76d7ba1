"""A web archive that stores each payload once and rebuilds the original WARC records by joins.

``payloads`` holds payload bytes under their SHA-256 digest, ``headers`` the
exact header block of every record with the digest of its payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(END)), F.lit(""))


def _id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def page_records(pages: DataFrame, min_shared: int = 1000) -> DataFrame:
    """``header, payload, digest``: a WARC record for every row of ``pages (page_id, url, html)``.

    The payload is the html in UTF-8; a null is empty.  Of equal payloads of
    ``min_shared`` bytes or more, the page with the largest id is a response
    and the others revisit it.  Smaller payloads are all responses.  Line ends
    in an address are percent-encoded; null fields have no line.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = F.octet_length("payload") >= min_shared
    first = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
    rows = rows.join(first.where("n > 1").drop("n"), "digest", "left")
    revisit = F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat(
        F.lit(f"WARC/1.1{END}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _id(F.col("page_id"))), _field("WARC-Date", now), _field("WARC-Target-URI", url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        _field("WARC-Refers-To", F.when(revisit, _id(F.col("response_id")))),
        _field("WARC-Profile", F.when(revisit, SAME_PAYLOAD)), _field("Content-Type", F.lit("text/html; charset=utf-8")),
        _field("Content-Length", F.when(revisit, 0).otherwise(F.octet_length("payload")).cast("string")), F.lit(END))
    return rows.select(header.alias("header"), "payload", "digest")


def store_records(records: DataFrame, folder: str) -> None:
    """Write ``records (header, payload, digest)`` to a new archive in ``folder``, each payload once."""
    records.select("header", "digest").write.parquet(f"{folder}/headers")
    records.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``header, payload, content`` of every record in the archive.

    ``payload`` is the full payload, also of a revisit; ``content`` is what the
    record itself holds after its header.  A payload that no longer matches
    its digest raises an error.
    """
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", F.when(
        F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("binary")).alias("payload"))
    content = F.when(header_field("WARC-Type") == "revisit", F.lit("").cast("binary")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{folder}/headers").join(payloads, "digest")
            .select("header", "payload", content.alias("content")))


def header_field(name: str) -> Column:
    """The value of a field in the ``header`` column, or null where it has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(value != "", value)


def page_of(field: str) -> Column:
    """The page id that a record-id field names."""
    return F.try_to_number(F.regexp_extract(header_field(field), r"^<urn:page:(-?\d+)>$", 1), F.lit("S9999999999999999999")).cast("long")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write ``records (header, content)`` as plain WARC files that any reader of the format takes.

    The two line ends that close a record are the separator of the text writer.
    """
    record = F.concat(F.col("header").cast("binary"), F.col("content")).cast("string")
    records.select(record.alias("value")).write.option("lineSep", 2 * END).text(folder)
