"""WARC archives of web pages, written and read as chunked record tables.

A payload is never handled as one piece of bytes: it is cut into chunks, each a row with
its record and chunk number, and digests are updated chunk by chunk. In the archive a
chunk is a WARC segment (a record, then ``continuation`` records), so that any segment
can be read on its own and records are put together again by sorting rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import fresh_dir, read_table

CHUNK_CHARS = 64 * 1024
#: A writing task hands its records on whenever their payloads exceed this.
CHARS_AT_ONCE = 8 << 20
#: Payloads of fewer bytes are always stored, even if an equal one exists.
LEAST_REVISIT_BYTES = 100
#: Starts every record; chunks are cut so that none contains it.
MARK = "WARC/1.1\r\n"
END = "\r\n\r\n"
RECORD_ID = r"^WARC-Record-ID: <urn:page:(-?\d+):(\d+):(\d+)>"


def chunks(payload: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """The payload in chunks of at most ``size`` characters, at least one, none containing ``MARK``."""
    at = 0
    while True:
        end = min(at + size, len(payload))
        mark = payload.find(MARK, at, end)
        if mark >= 0:
            end = mark + 2
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def payload_digests(records: DataFrame) -> DataFrame:
    """record_no, page_id, payload_bytes and payload_digest (hex SHA-256) of every payload."""

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            sizes, digests = [], []
            for payload in part["payload"]:
                size, running = 0, hashlib.sha256()
                for chunk in chunks(payload):
                    data = chunk.encode()
                    size += len(data)
                    running.update(data)
                sizes.append(size)
                digests.append(running.hexdigest())
            yield pd.DataFrame({"record_no": part["record_no"], "page_id": part["page_id"], "payload_bytes": sizes, "payload_digest": digests})

    return records.select("record_no", "page_id", "payload").mapInPandas(
        digest, "record_no long, page_id long, payload_bytes long, payload_digest string"
    )


def segments(record_no: int, page_id: int, url: str | None, payload: str, size: int, digest: str, refers_to: str | None, date: str) -> Iterator[str]:
    """The WARC records (without their closing line ends) of one page.

    A revisit carries the HTTP headers alone, with the full payload's length. It names the
    record it refers to, given as page and record number.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}{END}"
    name = lambda number: f"WARC-Record-ID: <urn:page:{page_id}:{record_no}:{number}>\r\n"
    common = f"WARC-Date: {date}\r\n" + (f"WARC-Target-URI: {quote(url, safe=';/?:@&=+$,#%!*()[]~')}\r\n" if url else "")
    common += f"WARC-Payload-Digest: sha256:{digest}\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield (
            f"{MARK}{name(1)}WARC-Type: revisit\r\n{common}WARC-Profile: {profile}\r\nWARC-Refers-To: <urn:page:{refers_to}:1>\r\n"
            f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(http)}{END}{http}"
        )
        return
    parts = list(chunks(payload))
    for number, chunk in enumerate(parts, 1):
        block = http + chunk if number == 1 else chunk
        kind = "response" if number == 1 else "continuation"
        header = f"{MARK}{name(number)}WARC-Type: {kind}\r\n{common}"
        if len(parts) > 1:
            header += f"WARC-Segment-Number: {number}\r\n"
        if number > 1:
            header += f"WARC-Segment-Origin-ID: <urn:page:{page_id}:{record_no}:1>\r\n"
            if number == len(parts):
                header += f"WARC-Segment-Total-Length: {len(http) + size}\r\n"
        yield f"{header}Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block.encode())}{END}{block}"


def write_archives(
    pages: DataFrame, path: str, date: dt.datetime | None = None, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write one WARC record per input row to gzip-compressed archives in the new folder ``path``.

    Of records with equal payloads of at least 100 bytes, the one with the smallest
    page_id (of rows that repeat it, one) is a response and the others revisit it. A
    null payload counts as empty, a null URL leaves out the target.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.select(
        F.monotonically_increasing_id().alias("record_no"),
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
    )
    # Stored, as a scan repeated after an executor was lost may number the rows otherwise.
    records = stored(records, "warc-records", compression="zstd")
    digests = stored(payload_digests(records), "payload-digests")
    firsts = (
        digests.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest", "payload_bytes")
        .agg(F.min(F.struct("page_id", "record_no")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = stored(
        digests.join(firsts, ["payload_digest", "payload_bytes"])
        .where(F.col("first.record_no") != F.col("record_no"))
        .select("record_no", F.concat_ws(":", "first.page_id", "first.record_no").alias("refers_to")),
        "revisits",
    )

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            records, chars = [], 0
            for row in part.itertuples(index=False):
                size, running = 0, hashlib.sha256()
                for chunk in chunks(row.payload):
                    data = chunk.encode()
                    size += len(data)
                    running.update(data)
                records += segments(row.record_no, row.page_id, row.url, row.payload, size, running.hexdigest(), row.refers_to, stamp)
                chars += len(row.payload)
                if chars > CHARS_AT_ONCE:
                    yield pd.DataFrame({"value": records})
                    records, chars = [], 0
            yield pd.DataFrame({"value": records}, dtype=object)

    flagged = records.join(revisits, "record_no", "left").select("record_no", "page_id", "url", "payload", "refers_to")
    flagged.mapInPandas(write, "value string").write.option("lineSep", END).option("compression", "gzip").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of archives that :func:`write_archives` wrote.

    page_id, payload_bytes, payload_digest, record_type and refers_to. Segments are sorted
    into their records, and the digest of a response is computed from the payload read,
    one segment at a time; a revisit's come from its headers. A payload that does not
    match its recorded digest raises an error.
    """
    raw = spark.read.option("lineSep", MARK).text(path).where(F.length("value") > 0)
    part_of = lambda i: F.regexp_extract("value", RECORD_ID, i).cast("long")
    rows = (
        raw.select(part_of(1).alias("page_id"), part_of(2).alias("record_no"), part_of(3).alias("segment"), "value")
        .repartition("record_no")
        .sortWithinPartitions("record_no", "segment")
    )

    def put_together(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        record = None

        def finished() -> list[object]:
            if record["record_type"] == "response":
                digest = record.pop("running").hexdigest()
                if digest != record["payload_digest"]:
                    raise ValueError(f"page {record['page_id']}: the payload does not match its digest")
            return [record[k] for k in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")]

        for part in parts:
            done = []
            for page_id, record_no, segment, value in part.itertuples(index=False):
                head, _, block = value.partition(END)
                fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
                data = block.encode()[: int(fields["Content-Length"])]
                if segment == 1:
                    if record is not None:
                        done.append(finished())
                    http, _, data = data.partition(END.encode())
                    to = fields.get("WARC-Refers-To")
                    record = {
                        "page_id": page_id,
                        "payload_bytes": 0 if to is None else int(http.rpartition(b" ")[2]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": None if to is None else int(to.split(":")[2]),
                        "running": hashlib.sha256(),
                    }
                if record["refers_to"] is None:
                    record["payload_bytes"] += len(data)
                    record["running"].update(data)
            yield _records(done)
        if record is not None:
            yield _records([finished()])

    return rows.mapInPandas(put_together, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _records(rows: list[list[object]]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    return out.astype({"refers_to": "Int64"})


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole pages table in the shared folder and report the records read back."""
    path = fresh_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path)
