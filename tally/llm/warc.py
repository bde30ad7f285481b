"""Write pages to WARC archives and read archives back, reassembling segmented records.

A payload equal to that of another page is archived once; the others become revisit records that
refer to it. Payloads travel in HTTP chunked framing. A record too long for one segment goes on
in continuation records, which may lie in any file: the reader groups them by the record they
continue, orders them by segment number, checks the total length and decodes the chunks. Records
that fit one segment are never shuffled.
"""

from __future__ import annotations

import datetime as dt
import gzip
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.workspace import ship_package

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
FILE_BYTES = 1 << 25
MIN_REVISIT_BYTES = 1000

_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP/1.1 chunked transfer framing of a payload."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; raises ValueError where the framing is broken."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        at = line + 2 + size
        if not size:
            return b"".join(parts)
        if body[at : at + 2] != b"\r\n":
            raise ValueError("broken chunk")
        parts.append(body[line + 2 : at])
        at += 2


def _record(block: bytes, **fields: object) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _records(written: str):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The records of each page: a revisit, or a response and its continuations."""
        for pages in batches:
            out = []
            for page, url, html, digest, refers in pages[["page", "url", "html", "digest", "refers"]].itertuples(index=False):
                name = lambda number: f"<urn:page:{number}:{digest}>"
                payload = html.encode()
                common = {"WARC_Target_URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
                          "WARC_Date": written, "WARC_Payload_Digest": f"sha1:{digest}", "Content_Type": "application/http;msgtype=response"}
                if refers is not None:
                    out.append(_record(_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload), WARC_Type="revisit", WARC_Record_ID=name(page),
                                       WARC_Refers_To=name(refers), WARC_Profile=_PROFILE, **common))
                    continue
                block = _HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
                pieces = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
                many = len(pieces) > 1
                out.append(_record(pieces[0], WARC_Type="response", WARC_Record_ID=name(page), WARC_Segment_Number=1 if many else None, **common))
                for number, piece in enumerate(pieces[1:], 2):
                    out.append(_record(piece, WARC_Type="continuation", WARC_Record_ID=f"<urn:page:{page}:{digest}:{number}>",
                                       WARC_Date=written, WARC_Segment_Origin_ID=name(page), WARC_Segment_Number=number,
                                       WARC_Segment_Total_Length=len(block) if number == len(pieces) else None))
            yield pd.DataFrame({"record": out})
    return run


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   date: dt.datetime | None = None) -> None:
    """Write one record for each row to gzipped WARC files in the new folder `path`.

    Of pages with equal payloads of at least 1000 bytes the one with the largest id is the response
    and the others revisit it. A null text is an empty payload, a null URL leaves its header out;
    other columns are ignored. Rows with a null id are written in full, each as a response. Records are
    dated `date`, by default now.
    """
    ship_package(pages.sparkSession)
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    equal = rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page").alias("refers"), F.count("*").alias("n"))
    revisits = (rows.select("page", "digest", "bytes").join(equal.where("n > 1"), "digest")
                .where("page < refers").select("page", "digest", "refers").distinct())
    mean = rows.agg(F.avg("bytes")).first()[0] or 0
    (rows.join(revisits, ["page", "digest"], "left").select("page", "url", "html", "digest", F.col("refers").cast("string"))
     .withColumn("page", F.coalesce(F.col("page").cast("string"), F.lit("")))
     .mapInPandas(_records(f"{(date or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"), "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (mean + 500)))).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a WARC file, names in lower case."""
    at = 0
    while (at := archive.find(b"WARC/1.", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, archive[end + 4 : at]


_PIECES = "record_id string, url string, type string, refers_to string, digest string, segment int, total long, block binary"


def _pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for content in files["content"]:
            rows = [(h.get("warc-segment-origin-id", h["warc-record-id"]), h.get("warc-target-uri"), h["warc-type"], h.get("warc-refers-to"),
                     h.get("warc-payload-digest"), int(h.get("warc-segment-number", 0)), int(h.get("warc-segment-total-length", -1)), block)
                    for h, block in parse_records(gzip.decompress(content))]
            for start in range(0, len(rows), 1000):
                yield pd.DataFrame(rows[start : start + 1000], columns=[c.split()[0] for c in _PIECES.split(", ")])


def _payloads(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strip the HTTP headers and the framing; a revisit states its payload's length."""
    for records in batches:
        payloads, lengths = [], []
        for kind, block in zip(records["type"], records["block"], strict=True):
            head, _, body = block.partition(b"\r\n\r\n")
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
            if re.search(rb"(?i)\r\ntransfer-encoding: *chunked", head):
                body = dechunked(body)
            payloads.append(None if kind == "revisit" else body)
            lengths.append(int(stated[1]) if stated and kind == "revisit" else len(body))
        yield records.drop(columns="block").assign(payload=payloads, payload_bytes=lengths)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits of gzipped WARC files: `record_id`, `url`, `type`, `refers_to`
    (a record id), `digest`, `payload` (null for revisits) and `payload_bytes`.

    Raises an error where segments are missing or don't add up to the stated total length. Records
    repeated in full come back as often as they were archived.
    """
    ship_package(spark)
    pieces = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_pieces, _PIECES)
    whole = pieces.where("segment = 0").select("record_id", "url", "type", "refers_to", "digest", "block")
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    parts = F.sort_array(F.collect_set(F.struct("segment", "block")))
    joined = (pieces.where("segment > 0").groupBy("record_id")
              .agg(first("url"), first("type"), first("refers_to"), first("digest"), F.max("total").alias("total"),
                   F.count_if(F.col("segment") == 1).alias("copies"), parts.alias("parts"))
              .withColumn("block", F.aggregate("parts", F.lit(b""), lambda block, part: F.concat(block, part["block"])))
              .withColumn("block", F.when(F.octet_length("block") == F.col("total"), F.col("block"))
                          .otherwise(F.raise_error(F.concat(F.lit("incomplete record "), F.col("record_id"))).cast("binary")))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("copies").cast("int"))))))
    return whole.union(joined.select(*whole.columns)).mapInPandas(
        _payloads, "record_id string, url string, type string, refers_to string, digest string, payload binary, payload_bytes long")
