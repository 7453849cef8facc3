"""WARC archives of web pages: a writer that links repeats, and a splittable reader.

Every record is a gzip member of its own. A reading task takes a byte range, scans
it for the gzip magic, accepts a member whose first decoded bytes are a WARC
header, and owns the records that start inside its range. Archives are opened
through ``pyarrow.fs``, so the folder may be a shared mount or an object store.
"""

from __future__ import annotations

import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudwatch.llm.common import stored

MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 8 << 20
CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint, url string, archive string, position bigint"
)


def link_repeats(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to (page_id, url, payload): the page that holds an equal payload.

    Among equal payloads of at least ``least_bytes`` the page with the largest id
    keeps the payload and has null, as have shorter payloads. Rows that repeat the
    keeper's id keep theirs too; a null id never keeps a payload that a known id has.
    """
    hashed = pages.withColumn("_sha1", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= least_bytes
    groups = hashed.where(long_enough).groupBy("_sha1").agg(F.max("page_id").alias("_keeper"), F.count("*").alias("_n"))
    linked = hashed.join(groups.where("_n > 1").drop("_n"), "_sha1", "left")
    repeats = F.col("_keeper").isNotNull() & long_enough & ~F.col("page_id").eqNullSafe(F.col("_keeper"))
    return linked.withColumn("refers_to", F.when(repeats, F.col("_keeper"))).drop("_sha1", "_keeper")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">") if uri else ""
    return int(number) if number else None


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that only names it."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
        # Not a standard field: a revisit has no payload from which to tell its length.
        "X-Payload-Length": len(payload),
    }
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": _page_uri(refers_to), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(linked: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, payload, refers_to) to one archive a task; list (archive, size).

    A repeated attempt writes a file of its own, and only files of attempts that
    Spark committed are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        first = next(batches, None)
        if first is None:
            return
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            while first is not None:
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in first.columns)):
                    out.write(encode_record(page_id, url, payload, refers_to, date))
                first = next(batches, None)
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "size": [size]})

    columns = linked.select("page_id", "url", F.col("payload").cast("binary"), "refers_to")
    return stored(columns.mapInArrow(write, "archive string, size bigint"), "warc_list")


def _inflate(file: io.BufferedReader, position: int) -> tuple[bytes, int] | None:
    """A record's bytes and the position after its member; None if no record starts here."""
    file.seek(position)
    member, parts, read = zlib.decompressobj(31), [], 0
    try:
        while not member.eof and (chunk := file.read(CHUNK)):
            parts.append(member.decompress(chunk))
            read += len(chunk)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/"):
                return None
    except zlib.error:
        return None
    return (b"".join(parts), position + read - len(member.unused_data)) if member.eof else None


def _find_magic(file: io.BufferedReader, position: int, end: int) -> int | None:
    """The first gzip magic that starts in [position, end)."""
    while position < end:
        file.seek(position)
        chunk = file.read(min(CHUNK, end - position) + len(MAGIC) - 1)
        found = chunk.find(MAGIC)
        if found >= 0:
            return position + found
        position += CHUNK
    return None


def records_in_range(file: io.BufferedReader, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """(position, bytes) of the records whose members start in [start, end).

    Bytes that only look like a member are skipped, and so are damaged ones.
    """
    position = _find_magic(file, start, end)
    while position is not None:
        found = _inflate(file, position)
        if found:
            yield position, found[0]
        position = _find_magic(file, found[1] if found else position + 1, end)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and, behind the HTTP header, its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = False) -> DataFrame:
    """Read the records of (archive, size) back, split into byte ranges.

    Digest and length of a response come from the payload as read; those of a
    revisit from its header. ``payloads`` adds the payload itself, null for revisits.
    """
    schema = RECORD_SCHEMA + (", payload binary" if payloads else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = FileSystem.from_uri(archive)
                rows, held = [], 0
                with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                    for position, record in records_in_range(file, start, end):
                        rows.append(describe(archive, position, record))
                        held += len(record) if payloads else 100
                        if held > 8 << 20:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), names)

    def describe(archive: str, position: int, record: bytes) -> tuple:
        fields, payload = parse_record(record)
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = int(fields["X-Payload-Length"])
        if kind == "response":
            digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
        row = (
            _page_id(fields["WARC-Record-ID"]), size, digest, kind,
            _page_id(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"), archive, position,
        )
        return (*row, payload if kind == "response" else None) if payloads else row

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    types += [pa.binary()] if payloads else []
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint")))
    ranges = archives.where("size > 0").select("archive", starts.alias("start"), "size")
    ranges = ranges.select("archive", "start", F.least(F.col("start") + split_bytes, "size").alias("end"))
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "archive", "start").mapInArrow(read, schema)
