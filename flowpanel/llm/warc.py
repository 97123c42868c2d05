"""Dictionary-compressed WARC archives, written and read by Spark tasks.

Every task trains a Zstandard dictionary on the first records of an archive,
puts it in a skippable frame at the start of the file and compresses each
record as a frame of its own, so a reader can start at any record. Payloads
that occur more than once are stored once; the other records revisit it.

Archives get a new name in every attempt, and the manifest lists those of the
attempts that counted, so a task that runs again leaves no half-read file.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.session import join_path
from flowpanel.sources.sinks import write_table

# Payloads of this size or more are stored once.
REVISIT_BYTES = 1000

ARCHIVE_BYTES = 128 << 20
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
LEVEL = 3

# A skippable frame starts with this number and its length, both 32-bit little-endian.
DICTIONARY_FRAME = 0x184D2A5D

MANIFEST = "path string, n_records long"
RECORDS = (
    "id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)

_URN = "urn:page:"


def _sha1(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(id_: int | None, url: str | None, payload: bytes, digest: str, size: int,
           refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its payload and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + payload
    own = f"{_URN}{'' if id_ is None else id_}"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{own}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {own if url is None else quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
        f"WARC-Payload-Digest: {digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <{_URN}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sample records, or None if they are too few or too short for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
    try:
        return zstandard.train_dictionary(size, records)
    except (zstandard.ZstdError, ValueError):
        return None


def _compressor(dictionary: zstandard.ZstdCompressionDict | None) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)


def write_archive(records: Iterator[bytes], out, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Write records to an open file until it has ``archive_bytes``; returns how many.

    Holds the sample for the dictionary in memory and otherwise one record.
    """
    sample, sampled = [], 0
    for one in records:
        sample.append(one)
        sampled += len(one)
        if sampled >= SAMPLE_BYTES:
            break
    dictionary = train_dictionary(sample)
    if dictionary is not None:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = _compressor(dictionary)
    written = 0
    for one in sample:
        written += out.write(compressor.compress(one))
    n = len(sample)
    while written < archive_bytes:
        one = next(records, None)
        if one is None:
            break
        written += out.write(compressor.compress(one))
        n += 1
    return n


def read_archive(file) -> Iterator[bytes]:
    """The records of an open archive, one after the other.

    Raises ``ValueError`` if the file ends inside a record.
    """
    data = file.read(8)
    dictionary = None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<I", data[4:])[0]))
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or file.read(1 << 20):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            data = data or file.read(1 << 20)
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(frame.decompress(data))
            data = b""
        data = frame.unused_data
        yield b"".join(parts)


def parse_record(content: bytes) -> tuple:
    """Fields of a record in the order of ``RECORDS``; a payload is checked against its digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    refers_to = fields.get("WARC-Refers-To")
    digest = fields["WARC-Payload-Digest"]
    if refers_to is None and (len(payload) != size or _sha1(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda urn: int(x) if (x := urn.strip("<>").removeprefix(_URN)) else None
    return (
        number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
        None if refers_to is None else number(refers_to), size,
        base64.b32decode(digest.removeprefix("sha1:")).hex(), payload if refers_to is None else None,
    )


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
    payload_column: str = "html", date: datetime | None = None,
) -> DataFrame:
    """Archive every page in ``folder`` and return the manifest (``MANIFEST``).

    Ids are whole numbers. Of the pages with an equal payload of at least
    ``REVISIT_BYTES``, the one with the largest id is stored as a response and
    the others revisit it; rows that repeat id and payload are all responses.
    A null payload is empty. A null id is stored without a number and never
    revisited; a null URL becomes the record's own name. An empty table gives
    no archive. ``folder`` must be new and shared by all executors.
    """
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "utf-8")
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    stored = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("original"))
    refers_to = F.when(~F.col("original").eqNullSafe(F.col("id")), F.col("original"))
    rows = rows.join(stored, "digest", "left").withColumn("refers_to", refers_to).select(
        "id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "digest", "size",
        F.col("refers_to").cast("string").alias("refers_to"), F.col("id").cast("string").alias("name"),
    )
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = join_path(folder, "archives")

    def write_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                columns = (batch[c] for c in ("name", "url", "payload", "digest", "size", "refers_to"))
                for name, url, payload, digest, size, refers_to in zip(*columns, strict=True):
                    own = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
                    yield record(name, url, payload or b"", own, size, refers_to, when)

        left = records()
        while (first := next(left, None)) is not None:
            files, path = pyarrow.fs.FileSystem.from_uri(archives)
            files.create_dir(path, recursive=True)
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(join_path(path, name), compression=None) as out:
                n = write_archive(_chained(first, left), out)
            yield pd.DataFrame({"path": [join_path(archives, name)], "n_records": [n]})

    return write_table(rows.mapInPandas(write_task, MANIFEST), join_path(folder, "manifest"))


def _chained(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(manifest: DataFrame) -> DataFrame:
    """All records of the archives in a manifest, in the columns of ``RECORDS``.

    Archives are spread over tasks; a task holds one batch of records.
    """

    def read_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for path in (path for batch in batches for path in batch["path"]):
            files, local = pyarrow.fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with files.open_input_stream(local, compression=None) as file:
                for content in read_archive(file):
                    rows.append(parse_record(content))
                    size += len(content)
                    if size >= 16 << 20:
                        yield _frame(rows, names)
                        rows, size = [], 0
            yield _frame(rows, names)

    return manifest.repartition(max(1, manifest.count())).mapInPandas(read_task, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=names, dtype=object)
    return out.astype({"id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
