"""Writing web archives in the WARC format, and reading them even where they are damaged.

Every record is a gzip member of its own.  The reader checks each record's length,
end mark and digests.  Where a check fails it looks for the next place at which a
gzip member or a version line begins and a whole record follows, goes on from
there, and reports the bytes between as a gap.  So one bad stretch costs the
records in it and no others.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A task begins a new archive once the current one has so many bytes.
FILE_BYTES = 256 << 20
#: Payloads of at least so many bytes are stored once; a shorter one costs no more than the reference to it.
LEAST_BYTES = 1000
#: Slices over which the copies of one payload are spread.
SLICES = 16
#: Bytes read at once, and the longest header looked for.
PIECE, LONGEST_HEADER = 1 << 20, 1 << 20
#: Payload bytes that a task gives out at once.
BATCH_BYTES = 16 << 20

_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d+\r\n")
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_LONGEST_START = 12
_END = b"\r\n\r\n"

_FOUND = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("problem", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("uri", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_length", pa.int64()),
        ("payload", pa.binary()),
    ]
)
_FOUND_SQL = (
    "file string, offset long, length long, problem string, record_type string, record_id string, uri string,"
    "refers_to string, payload_digest string, payload_length long, payload binary"
)


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def point_to_copies(records: DataFrame, key: str = "record_id", payload: str = "payload", least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Add ``refers_to``: for a copy, the greatest key among the records of the same payload, else null.

    Payloads under ``least_bytes`` and null ones refer to nothing, nor does a
    record without a key.  Copies are found by digest, so payloads move once, with
    the answer.
    """
    digest = F.sha2(F.col(payload).cast("binary"), 256)
    long = records.filter(F.octet_length(payload) >= least_bytes).select(F.col(key).alias("_key"), digest.alias("_digest"))
    heads = long.groupBy("_digest").agg(F.max("_key").alias("_head"), F.count("_key").alias("_n")).filter("_n > 1")
    spread = heads.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))).drop("_n")
    copies = (
        long.withColumn("_slice", F.pmod(F.xxhash64("_key"), F.lit(SLICES)).cast("int"))
        .join(spread, ["_digest", "_slice"])
        .filter("_key <> _head")
        .select("_key", "_digest", "_head")
        .distinct()
    )
    same = (records[key] == copies["_key"]) & (digest == copies["_digest"])
    return records.join(copies.hint("merge"), same, "left").select(*(records[c] for c in records.columns), F.col("_head").alias("refers_to"))


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record: the response that brought ``payload``, or a revisit of the record that it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: {_sha1(payload)}",
        f"WARC-Block-Digest: {_sha1(block)}",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        headers.append(f"WARC-Target-URI: {quote(uri, safe=''.join(map(chr, range(0x21, 0x7F))))}")
    if refers_to is not None:
        headers += [
            f"WARC-Refers-To: <{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(["WARC/1.1", *headers]).encode() + _END + block + _END


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(records: DataFrame, folder: str, clock: Column | None = None) -> DataFrame:
    """Write (record_id, uri, payload, refers_to) as archives and list them as (file, records, bytes).

    Read the result once, and store it: each reading writes the archives anew,
    under new names.  A task that fails leaves a file that no list names.  A null
    payload counts as empty; a record dates from ``clock``, now if not given.
    """
    date = F.date_format(F.to_utc_timestamp(clock or F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        name, out, count = "", None, 0

        def finish() -> pa.RecordBatch:
            size = out.tell()
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in (f"{folder}/{name}", count, size)], schema=schema)

        for batch in batches:
            for record_id, uri, payload, refers_to, at in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                out.write(_member(write_record(record_id, uri, at, payload or b"", refers_to)))
                count += 1
                if out.tell() >= FILE_BYTES:
                    yield finish()
                    out = None
        if out is not None:
            yield finish()

    kinds = {"record_id": "string", "uri": "string", "payload": "binary", "refers_to": "string"}
    plain = records.select(*(F.col(c).cast(kind).alias(c) for c, kind in kinds.items()), date.alias("date"))
    return plain.mapInArrow(write, "file string, records long, bytes long")


class Damaged(Exception):
    """No whole record begins here."""


class _Pieces:
    """A file read in pieces, of which one is held."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.size, self.low, self.data = file, file.size(), 0, b""

    def get(self, at: int, size: int) -> bytes:
        if at < self.low or at + size > self.low + len(self.data):
            self.low, self.data = at, self.file.read_at(max(size, PIECE), at)
        return self.data[at - self.low : at - self.low + size]

    def next_start(self, at: int) -> int:
        """Where the next gzip member or version line may begin, or the file's end."""
        while at < self.size:
            found = _START.search(self.get(at, PIECE))
            if found:
                return at + found.start()
            at += PIECE - _LONGEST_START
        return self.size


def _unpack(source: _Pieces, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, whose checksum is right, and its end."""
    unpacker, parts, place = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            piece = source.get(place, 1 << 16)
            if not piece:
                raise Damaged("a gzip member is cut short")
            parts.append(unpacker.decompress(piece))
            place += len(piece)
    except zlib.error as error:
        raise Damaged(f"a gzip member is broken: {error}") from error
    return b"".join(parts), place - len(unpacker.unused_data)


def _check(digest: str | None, data: bytes, what: str) -> None:
    """Compare a digest such as ``sha1:...``, in base 32 or 16, with the data; unknown kinds pass."""
    kind, _, value = (digest or "").partition(":")
    if kind.lower() not in ("sha1", "sha256", "md5"):
        return
    right = hashlib.new(kind.lower(), data)
    if value.lower() != right.hexdigest() and value.rstrip("=").upper() != base64.b32encode(right.digest()).decode().rstrip("="):
        raise Damaged(f"the {what} does not match its digest")


def _hexadecimal(digest: str | None) -> str | None:
    kind, _, value = (digest or "").partition(":")
    if kind.lower() != "sha1":
        return digest
    return f"sha1:{base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()}"


def _fields(lines: bytes) -> dict[str, str]:
    """Named header fields, names in lower case; a line that begins with a space continues the one before."""
    unfolded = re.sub(rb"\r\n[ \t]+", b" ", lines).decode("utf-8", "replace")
    named = (line.partition(":") for line in unfolded.split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in named if colon}


def _record(source: _Pieces, at: int) -> tuple[dict, int]:
    """The record whose version line is at ``at``, and its end."""
    head = source.get(at, LONGEST_HEADER)
    version, end = _VERSION.match(head), head.find(_END)
    if not version or end < 0:
        raise Damaged("no record begins here")
    fields = _fields(head[version.end() : end])
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("a record does not state its length")
    size, begin = int(fields["content-length"]), at + end + len(_END)
    if begin + size + len(_END) > source.size:
        raise Damaged("a record is cut short")
    if source.get(begin + size, len(_END)) != _END:
        raise Damaged("a record does not end where it should")
    block = source.get(begin, size)
    _check(fields.get("warc-block-digest"), block, "block")
    kind, payload, http = fields.get("warc-type"), block, {}
    if fields.get("content-type", "").startswith("application/http"):
        lines, _, payload = block.partition(_END)
        http = _fields(lines)
    if kind == "revisit":
        length, digest, payload = http.get("content-length", ""), _hexadecimal(fields.get("warc-payload-digest")), None
        length = int(length) if length.isdecimal() else None
    else:
        _check(fields.get("warc-payload-digest"), payload, "payload")
        length, digest = len(payload), f"sha1:{hashlib.sha1(payload).hexdigest()}"
    name, refers_to = (fields.get(f, "").strip("<>") or None for f in ("warc-record-id", "warc-refers-to"))
    found = dict(record_type=kind, record_id=name, uri=fields.get("warc-target-uri"), refers_to=refers_to)
    return found | dict(payload_digest=digest, payload_length=length, payload=payload), begin + size + len(_END)


def salvage(file: pa.NativeFile) -> Iterator[dict]:
    """All whole records of an archive, compressed or plain, and its gaps, in order.

    Each has ``offset`` and ``length`` in the file; a gap has a ``problem``.  A
    gzip member that holds damaged records as well as whole ones gives the whole
    ones and is a gap itself.
    """
    source, at = _Pieces(file), 0
    gap, problem = None, ""
    while at < source.size:
        try:
            if source.get(at, 3) == b"\x1f\x8b\x08":
                content, end = _unpack(source, at)
                inside = list(salvage(pa.BufferReader(content)))
                wrong = [r["problem"] for r in inside if "problem" in r]
                found = [r for r in inside if "problem" not in r]
                if not found:
                    raise Damaged(wrong[0] if wrong else "a gzip member is empty")
                found += [dict(problem=wrong[0])] if wrong else []
            else:
                record, end = _record(source, at)
                found = [record]
        except Damaged as damage:
            if gap is None:
                gap, problem = at, str(damage)
            at = source.next_start(at + 1)
            continue
        if gap is not None:
            yield dict(offset=gap, length=at - gap, problem=problem)
            gap = None
        for record in found:
            yield record | dict(offset=at, length=end - at)
        at = end
    if gap is not None:
        yield dict(offset=gap, length=source.size - gap, problem=problem)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for name in batch["file"].to_pylist():
            system, path = open_folder(name)
            with system.open_input_file(path) as file:
                for found in salvage(file):
                    rows.append(found | dict(file=name))
                    size += len(found.get("payload") or b"") + 500
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)
                        rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema=_FOUND)


def read_archives(files: DataFrame) -> DataFrame:
    """The records and gaps of the archives in ``files`` (file).

    A record has its type, id, address, payload, the payload's ``sha1:`` digest in
    lower-case hexadecimal and its length; a revisit has no payload, but the
    digest and length of the one it refers to.  A gap has only ``file``,
    ``offset``, ``length`` and ``problem``, which is null for records.  An
    archive is read in pieces by one task; an empty one gives no rows, a missing
    one fails.
    """
    return files.select("file").repartition(max(files.count(), 1)).mapInArrow(_read, _FOUND_SQL)
