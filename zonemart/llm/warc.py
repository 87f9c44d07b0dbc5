"""Zstandard WARC archives: one frame per record behind a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; every record is a frame
of its own, compressed with it. A page whose payload an earlier page already has is a
revisit record, which names that page instead of repeating the payload.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemart.llm.files import new_file, open_file
from zonemart.llm.tables import ship_package, stored
from zonemart.session import new_run_dir

DICTIONARY_MAGIC = 0x184D2A5D  # of the skippable frame that holds the dictionary
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:x-page:"

# Shorter payloads are always stored in full; a revisit record would not be smaller.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 128 * 1024 * 1024
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_PAGES = 300
CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

ARCHIVES = "path string, n_records bigint"
RECORDS = (
    "path string, offset bigint, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, problem string"
)
RECORDS_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)


def warc_record(page: dict, date: str) -> bytes:
    """One record; page has page_id, url, payload (bytes), digest and refers_to (None: response)."""
    payload, refers_to = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(page['url'] or 'about:blank', safe=_URL_CHARACTERS)}",
        f"WARC-Payload-Digest: sha256:{page['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{PAGE_URN}{refers_to}>"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URL_CHARACTERS = "".join(map(chr, range(33, 127)))


def parse_record(record: bytes) -> dict:
    """Fields of one record; problem names the first fault in its headers, lengths or digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    found = {
        "page_id": _page(headers.get("warc-record-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": _page(headers.get("warc-refers-to")),
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha256:") or None,
    }
    if not lines[0].startswith("WARC/1."):
        return found | {"problem": "no WARC version line"}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        return found | {"problem": f"missing header: {min(missing)}"}
    length = headers["content-length"]
    if not length.isdecimal() or rest[int(length) :] != b"\r\n\r\n":
        return found | {"problem": "block differs from its Content-Length"}
    http, blank, payload = rest[: int(length)].partition(b"\r\n\r\n")
    fields = dict(line.lower().split(b": ", 1) for line in http.split(b"\r\n") if b": " in line)
    stated = fields.get(b"content-length", b"")
    if not blank or not stated.isdigit():
        return found | {"problem": "no HTTP headers"}
    found["payload_bytes"] = int(stated)
    if found["record_type"] == "revisit":
        return found | {"problem": None if found["refers_to"] is not None else "revisit of nothing"}
    if len(payload) != int(stated):
        return found | {"problem": "payload differs from its Content-Length"}
    if hashlib.sha256(payload).hexdigest() != found["payload_digest"]:
        return found | {"problem": "payload differs from its digest"}
    return found | {"payload": payload, "problem": None}


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number.removeprefix("-").isdecimal() else None


def read_archive(path: str) -> Iterator[dict]:
    """The records of one archive in order, decoded a frame at a time.

    A frame that is cut off or damaged gives a last row with its problem.
    """
    with open_file(path) as archive:
        pending, offset, dictionary = archive.read(8), 0, None
        if len(pending) == 8 and struct.unpack("<I", pending[:4])[0] == DICTIONARY_MAGIC:
            size = struct.unpack("<I", pending[4:])[0]
            content = archive.read(size)
            if content.startswith(FRAME_MAGIC):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            dictionary = zstandard.ZstdCompressionDict(content) if content else None
            pending, offset = b"", 8 + size
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
        while True:
            pending = pending or archive.read(CHUNK_BYTES)
            if not pending:
                return
            frame, parts, used = decoder.decompressobj(), [], 0
            try:
                while not frame.eof:
                    pending = pending or archive.read(CHUNK_BYTES)
                    if not pending:
                        raise zstandard.ZstdError("frame is cut off")
                    parts.append(frame.decompress(pending))
                    used += len(pending)
                    pending = b""
            except zstandard.ZstdError as error:
                yield {"path": path, "offset": offset, "problem": str(error)}
                return
            pending = frame.unused_data
            yield {"path": path, "offset": offset} | parse_record(b"".join(parts))
            offset += used - len(pending)


def page_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on about DICTIONARY_PAGES pages; empty when there are too few to train on."""
    share = DICTIONARY_PAGES / max(1, pages.count())
    picked = pages.where((F.xxhash64("page_id") / 2.0**64 + 0.5 <= share) & F.col("html").isNotNull())
    samples = [row.html.encode("utf-8", "replace") for row in picked.select("html").limit(2 * DICTIONARY_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a WARC record into archives below folder: (path, n_records).

    pages holds page_id, url and html; other columns are ignored. The payload is the html in
    UTF-8, empty for null. Of pages with equal payloads of at least MIN_REVISIT_BYTES the one
    with the smallest page_id is stored in full and the others revisit it. Repeated rows each
    get a record. An empty table writes no archive.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit(""))
    measured = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = (
        measured.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy(F.col("digest").alias("of_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    records = measured.join(first, F.col("digest") == F.col("of_digest"), "left").select(
        "page_id", "url", "html", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    )
    dictionary, date = page_dictionary(pages), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        encoder = zstandard.ZstdCompressor(level=3, dict_data=shared)
        path, archive, n_records = None, None, 0
        for batch in batches:
            for page in batch.to_pylist():
                if archive is None:
                    path, archive = new_file(folder, ".warc.zst")
                    archive.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                page["payload"] = page.pop("html").encode("utf-8", "replace")
                archive.write(encoder.compress(warc_record(page, date)))
                n_records += 1
                if archive.tell() >= ARCHIVE_BYTES:
                    archive.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n_records]})
                    archive, n_records = None, 0
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n_records]})

    return stored(records.mapInArrow(write, ARCHIVES), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in column path, one row each, faulty ones with a problem.

    A revisit has payload_bytes and payload_digest of the page that it repeats, but no payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for record in read_archive(path):
                    rows.append(record)
                    size += 500 + len(record.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS_SCHEMA)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=RECORDS_SCHEMA)

    ship_package(archives.sparkSession)
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write pages into a new folder of archives and read them back: (archives, records)."""
    archives = write_archives(pages, new_run_dir(pages.sparkSession, "llm/warc"))
    return archives, read_archives(archives)
