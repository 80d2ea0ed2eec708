"""Web pages in deduplicated WARC archives.

A payload that several pages share is stored once.  One page of each such group
is written as a ``response`` record with the payload, all others as ``revisit``
records, which only name that response.  Roles are decided on small headers,
shuffled by payload digest; pages meet them by id, so no group of copies lands
in one task.

Files are written as text that Spark ends with the standard's two line breaks.
Each archive has a name of its own, drawn for the run, which begins all of its record ids.
Readers split files there, so a payload can hold anything, also other
records, and large files are read by many tasks where they are not compressed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
BLANK = BREAK + BREAK
VERSION = "WARC/1.1"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ANSWER = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as upper-case base32, as WARC digests have it."""
    digest, parts = F.sha1(payload), []
    for start, size in ((1, 15), (16, 15), (31, 10)):
        chars = size * 4 // 5
        parts.append(F.lpad(F.conv(F.substring(digest, start, size), 16, 32), chars, "0"))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _opening(archive: str) -> str:
    """The first bytes of every record of an archive."""
    return f"{VERSION}{BREAK}WARC-Record-ID: <urn:archive:{archive}:"


def _record_id(archive: str, page: Column) -> Column:
    return F.concat(F.lit(f"<urn:archive:{archive}:"), page, F.lit(">"))


def _revisits(headers: DataFrame, smallest: int) -> DataFrame:
    """(id, digest, original) of pages whose payload is stored with another page, the ``original``."""
    groups = headers.where(F.col("bytes") >= smallest).groupBy("digest", "bytes").agg(F.max("id").alias("original"), F.count("*").alias("n"))
    return headers.join(groups.where("n > 1"), ["digest", "bytes"]).where(~F.col("id").eqNullSafe(F.col("original"))).select(
        "id", "digest", "original").distinct()


def write_archive(pages: DataFrame, folder: str, date: dt.datetime, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", smallest: int = 0, compression: str = "gzip") -> str:
    """Write a record per page to ``folder``; returns the archive's name, which readers need.

    Payloads of ``smallest`` bytes or more that are equal are stored once, with the page
    of the greatest id.  A null payload is empty.  Ids should be unique; rows that repeat both id and
    payload have the same role.  Rows without an id are revisits if a page with an id has their payload.
    An empty table gives an archive without records.
    """
    archive, when = uuid.uuid4().hex, date.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    headers = pages.select(F.col(id_col).alias("id"), base32_sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload")).withColumn(
        "digest", base32_sha1(F.col("payload")))
    known = source.alias("p").join(_revisits(headers, smallest).alias("o"), F.col("p.id").eqNullSafe(F.col("o.id")) & (F.col("p.digest") == F.col("o.digest")), "left")
    revisit, page = F.col("original").isNotNull(), F.coalesce(F.col("p.id").cast("string"), F.lit(""))
    answer = F.concat(F.lit(ANSWER), F.octet_length("payload").cast("string"), F.lit(BLANK))
    block = F.when(revisit, answer).otherwise(F.concat(answer, F.col("payload").cast("string")))
    fields = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(when),
        # A line break would end the field.
        "WARC-Target-URI": F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("p.digest")),
        "WARC-Refers-To": _record_id(archive, F.col("original").cast("string")),
        "WARC-Profile": F.when(revisit, PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    head = F.concat(F.lit(_opening(archive)), page, F.lit(">" + BREAK), F.concat_ws(BREAK, *lines), F.lit(BLANK))
    known.withColumn("block", block).select(F.concat(head, "block").alias("value")).write.option("lineSep", BLANK).option(
        "compression", compression).text(folder)
    return archive


def _field(name: str) -> Column:
    """A field of the record header ``head``, or null."""
    return F.nullif(F.regexp_extract("head", rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """The records of an archive: id, type, url, digest, refers_to and payload, which revisits lack.

    ``id`` and ``refers_to`` are page ids as text.  Fails on a record that is not as long as it says.
    """
    text = spark.read.option("lineSep", _opening(archive)).text(folder).where("value != ''")
    found = text.select(F.substring_index("value", BLANK, 1).alias("head"), F.col("value").cast("binary").alias("record")).withColumns(
        {"start": F.octet_length("head") + len(BLANK), "length": _field("Content-Length").cast("int")})
    whole = F.octet_length("record") == F.col("start") + F.col("length") + len(BLANK)
    block = F.when(whole, F.substring("record", F.col("start") + 1, F.col("length"))).otherwise(
        F.raise_error(F.lit("a record is not as long as it says")).cast("binary"))
    found = found.withColumn("block", block)
    answer = F.octet_length(F.substring_index(F.col("block").cast("string"), BLANK, 1)) + len(BLANK)
    original = F.regexp_extract(_field("WARC-Refers-To"), f"^<urn:archive:{archive}:(.*)>$", 1)
    return found.select(
        F.substring_index("head", ">" + BREAK, 1).alias("id"), _field("WARC-Type").alias("type"), _field("WARC-Target-URI").alias("url"),
        F.substring_index(_field("WARC-Payload-Digest"), ":", -1).alias("digest"), original.alias("refers_to"),
        F.when(_field("WARC-Type") == "response", F.substring("block", answer + 1, F.octet_length("block"))).alias("payload"))


def resolved(records: DataFrame, *columns: str) -> DataFrame:
    """``records`` in which revisits have ``columns`` of the response they refer to.

    Name the payload, or only what was measured of it, which is far less to shuffle.
    """
    responses = records.where("type = 'response'").dropDuplicates(["id", "digest"]).select(F.col("id").alias("original"), "digest", *columns)
    return records.drop(*columns).withColumn("original", F.coalesce("refers_to", "id")).join(responses, ["original", "digest"]).drop("original")
