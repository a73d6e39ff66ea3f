"""Web archives (WARC): a writer, and a reader that goes through an archive in sequence.

Each record is a gzip member of its own.  The reader inflates piece by piece, takes a
record's block by its stated length, and checks the payload's digest, so it holds no more
than one piece of a record at a time.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import materialize, scratch_path

# Smaller payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
PIECE = 1 << 16
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(kind: str, record_id: str, date: str, payload: bytes, digest: str, url: str | None = None,
           refers_to: str | None = None) -> bytes:
    """One WARC record as a gzip member.  A revisit has the headers of the web server's
    answer but not its payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
              "WARC-Payload-Digest": f"sha256:{digest}"}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    else:
        block += payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


class _Inflated:
    """Sequential bytes of an archive's gzip members."""

    def __init__(self, read: Callable[[int], bytes]) -> None:
        self.read, self.packed, self.ready = read, b"", b""

    def next_member(self) -> bool:
        """Begin the next member; false at the end of the archive."""
        self.packed = self.packed or self.read(PIECE)
        self.member = zlib.decompressobj(wbits=31)
        return bool(self.packed)

    def more(self) -> bool:
        """Inflate another piece of this member; false at its end."""
        while not self.member.eof:
            self.packed = self.packed or self.read(PIECE)
            if not self.packed:
                raise ValueError("the archive ends inside a record")
            piece = self.member.decompress(self.packed, PIECE)
            self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
            if piece:
                self.ready += piece
                return True
        return False

    def until(self, mark: bytes) -> bytes:
        while mark not in self.ready:
            if not self.more():
                raise ValueError("a record ends inside its headers")
        head, _, self.ready = self.ready.partition(mark)
        return head

    def take(self, n: int) -> Iterator[bytes]:
        while n:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its stated length")
            piece, self.ready = self.ready[:n], self.ready[n:]
            n -= len(piece)
            yield piece


def records(read: Callable[[int], bytes], with_payload: bool = False) -> Iterator[dict]:
    """Records of an archive in order, from a function that reads the next bytes: the
    header fields in lower case, and of the payload its ``length``, ``sha256``, whether
    that is the stated digest (``valid``; null for a revisit, which has no payload) and,
    on demand, the bytes.  Raises ValueError on broken framing."""
    source = _Inflated(read)
    while source.next_member():
        version, *lines = source.until(b"\r\n\r\n").decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        digest, length, kept, head = hashlib.sha256(), 0, [], b""
        in_head = "application/http" in fields.get("content-type", "")
        for piece in source.take(int(fields["content-length"])):
            if in_head:  # of the web server's answer
                head += piece
                if b"\r\n\r\n" not in head:
                    continue
                piece, in_head = head.partition(b"\r\n\r\n")[2], False
            digest.update(piece)
            length += len(piece)
            if with_payload:
                kept.append(piece)
        if b"".join(source.take(4)) != b"\r\n\r\n" or source.ready or source.more():
            raise ValueError("a record is longer than its stated length")
        stated = fields.get("warc-payload-digest", "")
        valid = None if fields["warc-type"] == "revisit" else stated == f"sha256:{digest.hexdigest()}"
        yield fields | {"length": length, "sha256": digest.hexdigest(), "valid": valid} | ({"payload": b"".join(kept)} if with_payload else {})


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` into archives below ``folder`` (storage that all
    executors reach) and return ``(path, records)`` of the finished archives.

    The payload is the page in UTF-8, empty if null.  Of equal payloads of at least
    ``LEAST_REVISIT_BYTES``, that with the smallest id is stored and the others refer to
    it.  A lost task writes new archives; only finished ones are listed.  Rows that repeat
    the stored id are stored too; a page without an id gets a random record id."""
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), F.col(id_col).alias("order"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.filter(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("order").cast("string").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(first, "digest", "left").select("id", "url", "payload", "digest", "first")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, name, n, size = None, "", 0, 0
        done = lambda: pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([n], pa.int64())], ["path", "records"])
        for batch in batches:
            for i in range(batch.num_rows):
                page, url, payload, digest, stored = (batch.column(c)[i].as_py() for c in range(5))
                if out is None:
                    name, n, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                revisit = stored is not None and stored != page
                data = record("revisit" if revisit else "response", f"{PAGE}{quote(page, safe='')}" if page is not None else f"urn:uuid:{uuid.uuid4()}",
                              date, payload, digest, url, f"{PAGE}{quote(stored, safe='')}" if revisit else None)
                out.write(data)
                n, size = n + 1, size + len(data)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    return materialize(rows.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, id_type: str = "long", id_col: str = "page_id") -> DataFrame:
    """One row per record of the archives in column ``path``: the page's id,
    ``payload_bytes``, ``payload_digest`` (SHA-256, hex), ``record_type``, ``refers_to`` and
    ``valid`` (the payload has its stated digest).  Length and digest of a revisit are those
    of the payload it refers to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "valid"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_()]
        page = lambda value: unquote(value[1 + len(PAGE):-1]) if value and value.startswith(f"<{PAGE}") else None
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = pafs.FileSystem.from_uri(path)
                found = []
                with store.open_input_stream(name, compression=None) as stream:
                    for r in records(stream.read):
                        found.append((page(r["warc-record-id"]), r["length"], r["sha256"], r["warc-type"], page(r.get("warc-refers-to")), r["valid"]))
                        if len(found) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds, strict=True)], names)
                            found = []
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds, strict=True)], names)

    paths = archives.select("path")
    rows = materialize(paths.repartition(max(1, paths.count())).mapInArrow(
        read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string, valid boolean"), "records")
    stored = (rows.filter("record_type = 'response'").groupBy(F.col("id").alias("refers_to"))
              .agg(F.first(F.struct("payload_bytes", "payload_digest", "valid")).alias("full")))
    revisits = rows.filter("record_type = 'revisit'").select("id", "record_type", "refers_to").join(stored, "refers_to", "left")
    columns = [F.col("id").cast(id_type).alias(id_col), "payload_bytes", "payload_digest", "record_type",
               F.col("refers_to").cast(id_type).alias("refers_to"), "valid"]
    return (rows.filter("record_type = 'response'").select(columns)
            .unionByName(revisits.select("id", "full.*", "record_type", "refers_to").select(columns)))


def archive_pages(pages: DataFrame, folder: str | None = None, id_col: str = "page_id") -> DataFrame:
    """Write all pages as archives (below the job's shared folder unless told otherwise) and
    read them back."""
    written = write_archives(pages, folder or scratch_path(pages.sparkSession, "warc"), id_col)
    return read_archives(written, pages.schema[id_col].dataType.simpleString(), id_col)
