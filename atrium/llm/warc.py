"""Web archives with dictionary-compressed records, written and read through Spark.

Each partition becomes one archive: a skippable Zstandard frame that embeds a dictionary built
from the archive's own records, then every record as a frame of its own, so that any record can
be read alone.  Spark's text sink writes the files, to any store that Spark reaches; its line
separator is set to an empty skippable frame, which decoders pass over.

Pages with the same payload are archived once: the one with the smallest id as a response, the
others as revisits that name it.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atrium.llm.staging import pieces, read_documents
from atrium.session import new_work_dir, ship_package

DICTIONARY_BYTES = 32 << 10
# The records from which an archive's dictionary is built: its first ones, up to this size.
SAMPLE_BYTES = 2 << 20
LEVEL = 3
SKIPPABLE = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = SKIPPABLE.to_bytes(4, "little") + bytes(4)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_CHUNK = 16 << 10


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def _page_of(record_id: str) -> int | None:
    number = record_id.split(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One archive record; with ``original``, a revisit of that page, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if original is None else http
    fields = [("WARC-Type", "response" if original is None else "revisit"), ("WARC-Record-ID", _record_id(page_id, digest)),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if original is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(original, digest))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' own text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: its dictionary, then each record."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    dictionary = build_dictionary(first)
    dictionary.precompute_compress(level=LEVEL)
    data = dictionary.as_bytes()
    yield DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    for r in first:
        yield compressor.compress(r)
    first.clear()
    for r in records:
        yield compressor.compress(r)


def archive_records(archive: bytes) -> Iterator[bytes]:
    """The records of one archive."""
    data, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic & 0xFFFFFFF0 == SKIPPABLE:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if magic == DICTIONARY_FRAME:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[at + 8:end])))
            at = end
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = data[at:at + READ_CHUNK]
            if not len(chunk):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of a record.

    Raises ValueError if a response's payload doesn't have the digest that its header states.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return (_page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            _page_of(fields["WARC-Refers-To"]) if revisit else None, digest, size, None if revisit else payload)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", min_revisit_bytes: int = 0) -> None:
    """Archive every row of ``pages`` in the new folder ``folder``.

    The payload is the page's HTML in UTF-8; null counts as empty.  Of equal payloads of at least
    ``min_revisit_bytes`` bytes, the page with the smallest id is a response and the others
    revisit it.  Rows that repeat an id and its payload are treated alike; a row without an id is
    always a response.  An empty table gives a folder without records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload")
                        ).withColumn("digest", F.sha1("payload"))
    keys = rows.filter(F.length("payload") >= min_revisit_bytes).select("id", "digest")
    originals = keys.groupBy("digest").agg(F.min("id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = keys.join(originals, "digest").filter("id <> original").select("id", "digest", "original").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for whole in batches:
                for batch in pieces(whole, "payload"):
                    for r in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "digest", "original"))):
                        page_id, url, payload, digest, original = r
                        digest = base64.b32encode(bytes.fromhex(digest)).decode()
                        yield record(page_id, url, payload, digest, original, date)

        for frame in archive_frames(records()):
            yield pa.record_batch([pa.array([frame], pa.binary())], names=["frame"])

    frames = rows.join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "digest", "original").mapInArrow(
        run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(folder)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per archived record; ``payload`` is null for revisits and without ``payloads``."""
    ship_package(spark)
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for data in archive_records(content.as_py()):
                    rows.append(parse_record(data) if payloads else (*parse_record(data)[:-1], None))
                    size += len(data) if payloads else 100
                    if size > 8 << 20:
                        yield out()
                        rows, size = [], 0
                if rows:
                    yield out()

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(run, "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string,"
                                 " payload_bytes bigint, payload binary")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    folder = new_work_dir(spark, "warc")
    write_archives(read_documents(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
