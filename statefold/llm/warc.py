"""Writing pages to WARC archives and reading archives back, damaged ones included.

Records are gzip members of their own. A page whose payload another page has
too is stored as a revisit of that page, without the payload. The reader checks
every record; after a damaged one it searches for the next valid member or
version line, also within a member, goes on from there and reports what it skipped.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statefold.operators.materialize import checkpointed

# Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100
# An archive is closed once it has this many bytes; only one record can take it further.
ARCHIVE_BYTES = 32 << 20
VERSION = b"WARC/1.1"
_CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_END = b"\r\n\r\n"


@dataclass
class Record:
    """One record: header names in lower case, and the block after them. ``size`` bytes at ``offset`` of the archive."""

    headers: dict[str, str]
    block: bytes
    offset: int = 0
    size: int = 0

    @property
    def payload(self) -> bytes:
        """The block without its HTTP headers, if it is an HTTP message."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_END)[2]
        return self.block

    @property
    def payload_bytes(self) -> int:
        """Length of the full payload; for a revisit that of the page it repeats."""
        said = re.search(rb"(?i)\r\ncontent-length: *(\d+)", self.block.partition(_END)[0])
        return int(said[1]) if said and self.headers.get("warc-type") == "revisit" else len(self.payload)

    @property
    def payload_digest(self) -> str | None:
        return self.headers.get("warc-payload-digest", "").partition("sha256:")[2] or None


@dataclass
class Gap:
    """Bytes that belong to no valid record."""

    offset: int
    size: int


def encode_record(headers: dict[str, str], block: bytes) -> bytes:
    """One gzip member with one record; line breaks in header values are escaped."""
    lines = [VERSION, *(f"{k}: {quote(v, safe=_PRINTABLE)}".encode() for k, v in headers.items())]
    lines.append(b"Content-Length: %d" % len(block))
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(b"\r\n".join(lines) + _END + block + _END) + packer.flush()


_PRINTABLE = "".join(map(chr, range(0x20, 0x7F)))


def page_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with the page, or a revisit of page ``refers_to``."""
    revisit = refers_to is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": url or "",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        headers["WARC-Refers-To"] = _urn(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(html) + _END
    return encode_record(headers, http if revisit else http + html)


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def read_archive(data: bytes) -> Iterator[Record | Gap]:
    """All valid records of an archive in order, and the gaps between them.

    Handles compressed members and plain records, also mixed. A record is valid
    if its length and end are as stated and its payload has the stated SHA-256
    digest. A member may be damaged or cut short: the records that unpack before
    the damage are kept, and so are valid records beside invalid ones. Records of
    a member have its place and size, and a gap of the same place and size tells
    that the member lost something.
    """
    at = gap = 0
    while at < len(data):
        found = _CANDIDATE.search(data, at)
        at = found.start() if found else len(data)
        if not found:
            break
        if data[at] != 0x1F:
            records, end = _plain(data, at)
            whole = True
        else:
            content, end, ended = _unpacked(data, at)
            records, whole = _inside(content)
            if not ended and records:
                # The damage hides where the member ends, so it counts up to the next start.
                end, whole = _next_start(data, at + 1, records), False
        if not records:
            at += 1
            continue
        if at > gap:
            yield Gap(gap, at - gap)
        for record in records:
            record.offset, record.size = at, end - at
            yield record
        if not whole:
            yield Gap(at, end - at)
        at = gap = end
    if gap < len(data):
        yield Gap(gap, len(data) - gap)


def _next_start(data: bytes, at: int, salvaged: list[Record]) -> int:
    """Where the next member or plain record begins that holds a valid record other than the ``salvaged`` ones."""
    known = [record.headers for record in salvaged]
    for found in _CANDIDATE.finditer(data, at):
        start = found.start()
        records = _inside(_unpacked(data, start)[0])[0] if data[start] == 0x1F else _plain(data, start)[0]
        # A member may hold text as it is, so the same record can show up once more within it.
        if any(record.headers not in known for record in records):
            return start
    return len(data)


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, bool]:
    """What the gzip member at ``at`` holds up to its end or its first damage, where that is, and whether it ended well."""
    unpacker, parts, end, step = zlib.decompressobj(31), [], at, 1 << 16
    while not unpacker.eof and end < len(data):
        before = unpacker.copy()
        try:
            parts.append(unpacker.decompress(data[end : end + step]))
            end += min(step, len(data) - end)
        except zlib.error:
            # Nothing of the piece was returned, so smaller ones come up to the damage.
            if step == 1:
                break
            unpacker, step = before, step // 16
    return b"".join(parts), end - len(unpacker.unused_data), unpacker.eof


def _inside(content: bytes) -> tuple[list[Record], bool]:
    """The valid records of a member's content, and whether it holds nothing else."""
    records, at, whole = [], 0, True
    while at < len(content):
        found, end = _plain(content, at)
        if found:
            records, at = records + found, end
            continue
        whole = False
        line = _VERSION_LINE.search(content, at + 1)
        at = line.start() if line else len(content)
    return records, whole


def _plain(data: bytes, at: int) -> tuple[list[Record], int]:
    """The record whose version line is at ``at`` and its end, if it is valid."""
    head_end = data.find(_END, at)
    if head_end < 0 or not data.startswith(b"WARC/1.", at):
        return [], at
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length) or not all(re.match(r"[\w-]+:|[ \t]", line, re.ASCII) for line in lines):
        return [], at
    start, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != _END:
        return [], at
    record = Record(headers, data[start:end], at, end + 4 - at)
    if (
        record.payload_digest
        and headers.get("warc-type") != "revisit"
        and hashlib.sha256(record.payload).hexdigest() != record.payload_digest
    ):
        return [], at
    return [record], end + 4


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as path or URI."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder)


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` (null as empty), ``digest`` and ``refers_to`` of every page.

    Of pages with equal html of at least 100 bytes, all but the one with the
    smallest page_id refer to that one.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes"))
    originals = (
        digests.where(F.col("bytes") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    revisits = digests.join(originals, "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left").withColumn("digest", F.sha2("html", 256))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages(page_id, url, html, digest, refers_to)`` to archives in ``folder``; their paths and record counts.

    File names are new for every attempt, so a task that runs twice leaves a
    file that no returned row names. The result is checkpointed: it does not
    write again when it is read again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        out, path, records, size = None, "", 0, 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            columns = [batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to")]
            for i in range(len(batch)):
                page_id, url, html, digest, refers_to = (c[i] for c in columns)
                if out is None:
                    name = f"pages-{uuid.uuid4()}.warc.gz"
                    path, records, size = f"{folder}/{name}", 0, 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = page_record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), digest.as_py(), refers_to.as_py())
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    store, root = _store(folder)
    store.create_dir(root, recursive=True)
    return checkpointed(pages.mapInArrow(write, "path string, records long"))


RECORD_COLUMNS = (
    "path string, offset long, size long, record_type string, record_id string, target_uri string,"
    " refers_to string, payload_bytes long, payload_digest string"
)


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """One row per record of the archives named in ``path``, and one per gap with ``record_type`` 'gap'.

    ``offset`` and ``size`` tell where in the archive it lies. With
    ``payloads`` the column ``payload`` is added; it is null for revisits. If
    ``archives`` has a column ``records``, as from :func:`write_archives`, an archive
    with another number of valid records is an error. Archives are spread over as
    many tasks as Spark uses for shuffles, whatever the size of their names.
    """
    names = [column.split()[0] for column in RECORD_COLUMNS.split(",")] + ["payload"] * payloads
    schema = RECORD_COLUMNS + ", payload binary" * payloads

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, expected in zip(*(column.to_pylist() for column in batch.columns)):
                store, at = _store(path)
                with store.open_input_file(at) as source:
                    data = source.read()
                rows, held, count = [], 0, 0
                for found in read_archive(data):
                    count += isinstance(found, Record)
                    row = _row(path, found)
                    if payloads:
                        keep = isinstance(found, Record) and found.headers.get("warc-type") != "revisit"
                        row["payload"] = found.payload if keep else None
                        held += len(row["payload"] or b"")
                    rows.append(row)
                    if len(rows) >= 10_000 or held >= ARCHIVE_BYTES:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if expected is not None and count != expected:
                    raise ValueError(f"{path} has {count} valid records instead of {expected}")
                yield _batch(rows, names)

    expected = F.col("records") if "records" in archives.columns else F.lit(None).cast("long")
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", expected.alias("records")).repartition(tasks).mapInArrow(read, schema)


def _row(path: str, found: Record | Gap) -> dict:
    row = {"path": path, "offset": found.offset, "size": found.size, "record_type": "gap"}
    if isinstance(found, Record):
        full = found.headers.get("warc-type") != "revisit"
        row |= {
            "record_type": found.headers.get("warc-type"),
            "record_id": found.headers.get("warc-record-id"),
            "target_uri": found.headers.get("warc-target-uri"),
            "refers_to": found.headers.get("warc-refers-to"),
            "payload_bytes": found.payload_bytes,
            "payload_digest": hashlib.sha256(found.payload).hexdigest() if full else found.payload_digest,
        }
    return row


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "size": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array([row.get(n) for row in rows], kinds.get(n, pa.string())) for n in names], names=names
    )


def page_of(urn: str):
    """The page_id in a record id column that this module wrote."""
    return F.expr(f"try_cast(regexp_extract({urn}, 'urn:page:(-?[0-9]+)', 1) AS long)")
