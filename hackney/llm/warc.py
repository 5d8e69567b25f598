"""WARC archives as seekable Zstandard bundles.

Each task writes its pages as WARC/1.1 records into one bundle: groups of
records form independent frames, and a seek table ends the file (see
``framed``).  An index maps every record to its bundle, frame and offset inside
the frame, so one record can be read by decompressing one frame.

Pages with equal payloads are stored once: the one with the largest id is a
``response``, and the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.common import staged
from hackney.llm.framed import FrameSource, FrameWriter
from hackney.session import run_dir
from hackney.sources.tables import table_path

SHARED_PAYLOAD_BYTES = 1000
FRAME_BYTES = 1 << 20
RECORD_ID = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema(
    [("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
     ("offset", pa.int64()), ("length", pa.int64())]
)
INDEX_SCHEMA = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
     ("record_type", pa.string()), ("refers_to", pa.int64())]
)
RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
)


def format_record(page_id: int | None, url: str | None, payload: bytes,
                  refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
    ]
    if url:
        # A line break or space in a crawled address would end the header.
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    head.append(f"WARC-Payload-Digest: sha1:{digest}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def write_archives(
    pages: DataFrame,
    folder: str,
    frame_bytes: int = FRAME_BYTES,
    shared_payload_bytes: int = SHARED_PAYLOAD_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write all ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the index.

    A null html is an empty payload, a null url leaves the address header out,
    and a null id gives a record without a number.  Payloads of fewer than
    ``shared_payload_bytes`` bytes are always stored.  If the largest id of equal
    payloads occurs twice, both rows are responses.  Other columns are ignored;
    an empty table gives an empty index.

    Bundles of tasks that failed or were repeated stay out of the index.
    """
    page = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    keyed = page.withColumn("digest", F.sha1("html"))
    repeated = (
        keyed.where(F.octet_length("html") >= shared_payload_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("page_id").alias("original"))
        .where("copies > 1")
        .select("digest", "original")
    )
    # Written first, so that Spark knows the size and can broadcast a small table
    # or split the shuffle partition of a payload that very many pages share.
    repeated = staged(repeated, "repeated-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = f"{folder}/archives/{uuid.uuid4().hex}.warc.zst"
        writer, held, places = None, bytearray(), []

        def close_frame() -> pa.RecordBatch:
            nonlocal held, places
            frame = writer.write_frame(bytes(held))
            ids, offsets, lengths = zip(*places)
            held, places = bytearray(), []
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([bundle] * len(ids)),
                 pa.array([frame] * len(ids), pa.int32()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())],
                schema=INDEX,
            )

        for batch in batches:
            writer = writer or FrameWriter(bundle)
            for page_id, url, html, original in zip(*batch.columns):
                page_id, original = page_id.as_py(), original.as_py()
                refers_to = None if original == page_id else original
                record = format_record(
                    page_id, url.as_py(), html.as_py().encode(), refers_to, date
                )
                places.append((page_id, len(held), len(record)))
                held += record
                if len(held) >= frame_bytes:
                    yield close_frame()
        if places:
            yield close_frame()
        if writer:
            writer.close()

    rows = keyed.join(repeated, "digest", "left").select("page_id", "url", "html", "original")
    rows.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed records: payload size and digest, record type, reference.

    ``index`` may be filtered to the wanted pages; only their frames are read.
    The digest of a response is computed from its payload; that of a revisit is
    the one its header states.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = FrameSource()
        for batch in batches:
            for bundle, frame, places in zip(*batch.columns):
                content = source.read_frame(bundle.as_py(), frame.as_py())
                rows = [
                    _describe(content[p["offset"]: p["offset"] + p["length"]])
                    for p in places.as_py()
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), RECORDS.types)],
                    schema=RECORDS,
                )
        source.close()

    frames = index.groupBy("bundle", "frame").agg(
        F.collect_list(F.struct("offset", "length")).alias("places")
    )
    return frames.mapInArrow(read, RECORDS_SCHEMA)


def _describe(record: bytes) -> tuple:
    warc, http, payload = parse_record(record)
    kind = warc["WARC-Type"]
    if kind == "response":
        digest = hashlib.sha1(payload).hexdigest()
    else:
        digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    return (
        _page_id(warc["WARC-Record-ID"]),
        int(http["Content-Length"]),
        digest,
        kind,
        _page_id(warc.get("WARC-Refers-To", "")),
    )


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def page_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and return what the archives hold."""
    pages = spark.read.parquet(table_path(tables_dir, "pages"))
    return read_archives(write_archives(pages, run_dir(spark, "archives")))
