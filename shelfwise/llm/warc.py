"""Write pages as compressed WARC archives and read archives back in splits.

Every record is a gzip member of its own, so a reader may start anywhere: a task gets a byte range, looks for
the first bytes of a gzip member, accepts a candidate only if it decodes to a WARC header, and then reads
record after record. A record belongs to the range in which it starts, so each is read exactly once.

Repeated payloads are stored once; later records refer to the first by its digest.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import require_columns

LEAST_SHARED_BYTES = 100
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
GZIP_START = b"\x1f\x8b\x08"
# Payload bytes sent back to Spark together, at most.
BATCH_BYTES = 16 << 20


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit of an equal one without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(0x21, 0x7f))).replace('%', ''))}")
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> tuple:
    """(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to) of a decoded record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    url = fields.get("WARC-Target-URI")
    return (number("WARC-Record-ID"), None if url is None else unquote(url), None if revisit else payload, length,
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"], number("WARC-Refers-To"))


def _write(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        context = TaskContext.get()
        name = f"pages-{context.partitionId():06d}.warc.gz"
        # A repeated attempt writes a file of its own; the first rename that succeeds is the whole file.
        own, count, sink = f"{root}/_{name}.{context.taskAttemptId()}", 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                sink = sink or files.open_output_stream(own)
                page, url, html, digest, refers = (batch.column(c)[i].as_py() for c in range(5))
                sink.write(record_bytes(page, url, (html or "").encode("utf-8"), digest, refers))
                count += 1
        if sink:
            sink.close()
            files.move(own, f"{root}/{name}")
            yield pa.record_batch([pa.array([name]), pa.array([count], pa.int64())], names=["file", "records"])
    return run


def write_archives(pages: DataFrame, id_col: str, url_col: str, html_col: str, folder: str) -> DataFrame:
    """Write one record per page to a new folder inside ``folder`` and return ``(path, records)`` per archive.

    ``folder`` must be open to all executors. Of pages with equal payloads of at least
    ``LEAST_SHARED_BYTES`` bytes, the one with the smallest id is stored and the others revisit it; rows
    that repeat the smallest id are stored again. A null page is an empty payload; a null id is kept.
    """
    require_columns(pages, [id_col, url_col, html_col], "pages")
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha2(html.cast("binary"), 256).alias("digest"))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
                  .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1 AND first_id IS NOT NULL").select("digest", "first_id").checkpoint())
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    target = f"{folder.rstrip('/')}/archives-{uuid.uuid4().hex}"
    files, root = pyarrow.fs.FileSystem.from_uri(target if "://" in target or target.startswith("file:") else f"file://{target}")
    files.create_dir(root, recursive=True)
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    written = records.mapInArrow(_write(target), "file string, records long").checkpoint()
    return written.select(F.concat(F.lit(f"{target}/"), "file").alias("path"), "records")


def _owned_records(source, start: int, stop: int) -> Iterator[bytes]:
    """The decoded records of a file that begin at ``start`` or later and before ``stop``."""
    size, at = source.size(), start
    while at < min(stop, size):
        source.seek(at)
        window = source.read(min(READ_BYTES, stop - at + len(GZIP_START) - 1))
        found = window.find(GZIP_START)
        if found < 0:
            at += max(1, len(window) - len(GZIP_START) + 1)
            continue
        at += found
        record, length = _decode(source, at)
        if record is None:
            at += 1
        else:
            yield record
            at += length


def _decode(source, at: int) -> tuple[bytes | None, int]:
    """The WARC record whose gzip member begins at ``at`` and its compressed length; None if there is none."""
    source.seek(at)
    unpacker, parts, taken = zlib.decompressobj(31), [], 0
    try:
        while not unpacker.eof:
            chunk = source.read(READ_BYTES if parts else 16 << 10)
            if not chunk:
                return None, 0
            part = unpacker.decompress(chunk)
            taken += len(chunk) - len(unpacker.unused_data)
            if not parts and not part.startswith(b"WARC/"[: len(part)]):
                return None, 0
            if part:
                parts.append(part)
    except zlib.error:
        return None, 0
    record = b"".join(parts)
    return (record, taken) if record.startswith(b"WARC/") else (None, 0)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64())
    for batch in batches:
        for path, start, stop in zip(*(c.to_pylist() for c in batch.columns)):
            files, name = pyarrow.fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with files.open_input_file(name) as source:
                for record in _owned_records(source, start, stop):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > BATCH_BYTES:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``archives`` (a table with a ``path`` column), one row each.

    Returns ``(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to)``; a revisit
    has no payload of its own but tells the full one's length and digest. Damaged stretches between records
    are skipped. Files are cut into ranges of ``split_bytes``, so one large archive is read by many tasks.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = []
            for path in batch.column(0).to_pylist():
                files, name = pyarrow.fs.FileSystem.from_uri(path)
                size = files.get_file_info(name).size
                cuts += [(path, at, at + split_bytes) for at in range(0, size, split_bytes)]
            if cuts:
                yield pa.record_batch([pa.array(c) for c in zip(*cuts)], names=["path", "start", "stop"])

    splits = archives.select("path").mapInArrow(ranges, "path string, start long, stop long")
    # One range per task: a range is many megabytes of records.
    return splits.repartition(max(1, splits.count()), "path", "start").mapInArrow(
        _read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")
