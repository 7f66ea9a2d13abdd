"""Writing web pages as WARC archives and reading archives back.

Writing.  Each page becomes an HTTP response in chunked transfer framing.  A page
whose payload another page has already is written as a revisit without payload.
Records longer than `segment_bytes` are cut: the first segment is the response
record itself, the others are continuation records that name it as their origin.

Reading.  Unsegmented records are decoded where they are read.  Segments are
grouped by their origin, put in order and checked against the total length that
the last one states; only they are shuffled.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
RECORD = "page_id long, url string, type string, refers_to long, record_id string, segment int, total long, block binary"


def _cut(data: bytes, size: int) -> list[bytes]:
    """Pieces of at most about `size` bytes that don't split a UTF-8 character."""
    pieces, at = [], 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        pieces.append(data[at:end])
        at = end
    return pieces


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """A payload in HTTP chunked framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cut(payload, size)) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """Undo chunked framing; trailers and chunk extensions are skipped.  ValueError if it breaks off."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2
        if len(framed) < at + size + 2:
            raise ValueError("a chunk breaks off")
        parts.append(framed[at : at + size])
        at += size + 2


def _record(fields: dict[str, object], block: bytes) -> str:
    named = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}{BREAK}{block.decode()}"


def page_records(page: dict, date: str, segment_bytes: int) -> Iterator[str]:
    """The records of one page (page_id, url, html, digest, refers_to), without their closing blank lines."""
    first = f"<urn:uuid:{uuid.uuid4()}>"
    url = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    refers = page["refers_to"]
    shared = {"WARC-Target-URI": url, "WARC-Date": date}
    fields = {
        "WARC-Type": "response" if refers is None else "revisit",
        "WARC-Record-ID": first,
        **shared,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": refers,
    }
    if refers is not None:
        yield _record(fields | {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, HTTP.encode())
        return
    block = HTTP.encode() + chunked((page["html"] or "").encode())
    segments = _cut(block, segment_bytes)
    if len(segments) == 1:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, segments[0])
    for n, segment in enumerate(segments[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", **shared}
        more |= {"WARC-Segment-Origin-ID": first, "WARC-Segment-Number": n}
        yield _record(more | ({"WARC-Segment-Total-Length": len(block)} if n == len(segments) else {}), segment)


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, digest, refers_to of pages whose payload of at least `min_bytes` a page with a larger id has too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = stored(
        pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= min_bytes),
        "warc",
    )
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return digests.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16_384,
    records_per_file: int = 20_000,
) -> None:
    """Write page_id, url, html as gzipped WARC files into a new folder.

    Of equal payloads of at least `min_revisit_bytes`, the page with the largest
    id is the response and the others revisit it.  Null html is an empty payload.
    `date` is the capture time, such as 2024-05-01T00:00:00Z.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    rows = pages.select("page_id", "url", "html", digest.alias("digest")).join(
        find_revisits(pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    rows = rows.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))
    # text keeps ids exact where pandas would turn a column with nulls into floats
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages_ = batch.astype(object).where(batch.notna(), None).to_dict("records")
            for at in range(0, len(pages_), 500):
                yield pd.DataFrame({"value": [r for p in pages_[at : at + 500] for r in page_records(p, date, segment_bytes)]})

    # the writer ends each row with the blank lines that end a record
    rows.mapInPandas(records, "value string").write.option("lineSep", BREAK).option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file
    ).text(folder)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def _segments(files: DataFrame, segmented: bool) -> DataFrame:
    """The records of archive files that are, or are not, part of a segmented one."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda text: None if text is None else int(text)
        for content in (c for batch in batches for c in batch["content"]):
            found = []
            for f, block in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)):
                number = whole(f.get("warc-segment-number"))
                if (number is not None) != segmented or f["warc-type"] not in ("response", "revisit", "continuation"):
                    continue
                origin = f.get("warc-segment-origin-id", f["warc-record-id"])
                total = whole(f.get("warc-segment-total-length"))
                ids = whole(f.get("page-id")), whole(f.get("refers-to-page-id"))
                found.append((ids[0], f.get("warc-target-uri"), f["warc-type"], ids[1], origin, number, total, block))
                if len(found) == 500:
                    yield _frame(found)
                    found = []
            yield _frame(found)

    return files.select("content").mapInPandas(records, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORD.split(", ")]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "segment": "Int32", "total": "Int64"})


def decoded(blocks: list[bytes], total: float | None) -> bytes | None:
    """The payload of a response from its segments; None if the total length or the framing doesn't hold."""
    block = b"".join(blocks)
    if pd.notna(total) and len(block) != total:
        return None
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    try:
        return unchunked(body)
    except ValueError:
        return None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, type, refers_to, payload of every response and revisit in a folder of archives.

    The payload is null for a revisit, and for a response that is incomplete: a
    segment is missing, or the total length or the chunked framing doesn't hold.
    """

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([decoded(b, t) for b, t in zip(blocks, total)], dtype=object)

    files = spark.read.format("binaryFile").load(folder)
    one = _segments(files, segmented=False).select(
        "page_id", "url", "type", "refers_to", F.array("block").alias("blocks"), F.lit(None).cast("long").alias("total")
    )
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    first = lambda c: F.min_by(c, "segment").alias(c)
    many = (
        _segments(files, segmented=True)
        .groupBy("record_id")
        .agg(first("page_id"), first("url"), first("type"), first("refers_to"), parts.alias("parts"), F.max("total").alias("total"))
        .select("page_id", "url", "type", "refers_to", F.col("parts.block").alias("blocks"), F.coalesce("total", F.lit(-1)).alias("total"))
    )
    known = F.when(F.col("type") == "response", payload("blocks", "total")).alias("payload")
    return one.unionByName(many).select("page_id", "url", "type", "refers_to", known)


def archived_pages(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type, refers_to of read records.

    A revisit has the size and digest of the response that it refers to.
    """
    slim = stored(
        records.select(
            "page_id", "type", "refers_to", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("digest")
        ),
        "warc",
    )
    responses = slim.where("type = 'response'").select("page_id", F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
    original = responses.withColumnRenamed("page_id", "refers_to").dropDuplicates(["refers_to"])
    revisits = slim.where("type = 'revisit'").join(original, "refers_to", "left")
    return responses.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select("page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to")
    )
