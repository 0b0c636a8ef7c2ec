"""WARC archives: a writer with revisit records, and a reader that salvages damaged files.

Archives hold one gzip member for each record.  The reader also takes uncompressed files.
It checks every record; where a check fails it searches on for the next gzip member or
version line that gives a valid record, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import stored
from ludex.session import new_output_dir

FILE_BYTES = 64 << 20  # an archive is closed beyond this size
CHUNK = 1 << 20
PART, FINE = 1 << 16, 1 << 8  # packed bytes that are unpacked at once, and near damage
VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRIES = (
    "path string, start long, end long, problem string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


class Damaged(Exception):
    """A record that fails a check."""


class Entry(NamedTuple):
    """A record read from an archive, or (with a problem) a gap."""

    path: str
    start: int
    end: int
    problem: str | None = None
    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None


def digest(data: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_value(text) -> str:
    """The text without characters that would end a header line."""
    return "".join(c if c >= " " else f"%{ord(c):02X}" for c in text)


def record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record: the response, or a revisit that only names the record with its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": header_value(url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        lines |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class Archive:
    """Reads an archive at any offset through a seekable file."""

    def __init__(self, file, path: str):
        self.file, self.path, self.size = file, path, file.size()

    def read(self, start: int, count: int) -> bytes:
        self.file.seek(start)
        return self.file.read(min(count, self.size - start))

    def unpacked(self, start: int) -> Iterator[bytes]:
        """Parts of the gzip member at an offset; ``read_to`` follows in the file."""
        unpack, self.read_to, step = zlib.decompressobj(31), start, PART
        while not unpack.eof:
            packed, before = self.read(self.read_to, step), unpack.copy()
            if not packed:
                raise Damaged("the file ends inside a gzip member")
            try:
                data = unpack.decompress(packed)
            except zlib.error as error:
                if step == FINE:
                    raise Damaged(f"gzip: {error}") from None
                unpack, step = before, FINE  # what comes before the damage can still be read
                continue
            self.read_to += len(packed) - len(unpack.unused_data)
            yield data

    def packed(self, start: int) -> Iterator[Entry]:
        """The valid records in the gzip member at an offset, and a gap for what lies between.

        Holds one record at a time.  Raises ``Damaged`` where the member itself breaks off,
        or if it holds no valid record.
        """
        parts, held, broken, problem, good = self.unpacked(start), bytearray(), None, None, False
        more = True
        while more or held:
            try:
                size = record_size(held)
                if more and (size is None or size > len(held)):
                    try:
                        part = next(parts, None)
                    except Damaged as error:
                        part, broken = None, error
                    more = part is not None
                    held += part or b""
                    continue
                if size is None or size > len(held):
                    raise Damaged("not a whole record")
                fields = parse(bytes(held[:size]))
            except Damaged as error:
                problem = problem or str(error)
                following = held.find(VERSION, 1)
                del held[: following if following > 0 else max(1, len(held) - len(VERSION) + 1) if more else len(held)]
                continue
            if problem:
                yield Entry(self.path, start, self.read_to, problem)
                problem = None
            del held[:size]
            good = True
            yield Entry(self.path, start, self.read_to, None, **fields)
        if broken or problem and not good:
            raise broken or Damaged(problem)
        if problem:
            yield Entry(self.path, start, self.read_to, problem)

    def plain(self, start: int) -> Iterator[Entry]:
        """The uncompressed record at an offset."""
        head = b""
        while b"\r\n\r\n" not in head:
            more = self.read(start + len(head), 1 << 14)
            if not more or len(head) > CHUNK:
                raise Damaged("a header without an end")
            head += more
        size = head.index(b"\r\n\r\n") + 4
        end = start + size + content_length(head[:size]) + 4
        if end > self.size:
            raise Damaged("the file ends inside a record")
        fields, self.read_to = parse(self.read(start, end - start)), end
        yield Entry(self.path, start, end, None, **fields)

    def next_start(self, start: int) -> int:
        """The next offset from ``start`` on where a gzip member or a version line may begin."""
        while start < self.size:
            part = self.read(start, CHUNK + len(VERSION) - 1)
            found = [i for i in (part.find(MEMBER), part.find(VERSION)) if i >= 0]
            if found:
                return start + min(found)
            start += CHUNK
        return self.size

    def entries(self) -> Iterator[Entry]:
        """All valid records, and a gap for each stretch of bytes that belongs to none."""
        at, lost, problem = 0, None, None
        while at < self.size:
            end, mark = at, self.read(at, len(VERSION))
            try:
                if not mark.startswith(MEMBER) and mark != VERSION:
                    raise Damaged("neither a gzip member nor a version line")
                for entry in self.plain(at) if mark == VERSION else self.packed(at):
                    if lost is not None:
                        yield Entry(self.path, lost, at, problem)
                        lost = None
                    yield entry
                    end = entry.end
            except Damaged as error:
                if lost is None:
                    lost, problem = end, str(error)
                at = self.next_start(max(end, at + 1))
                continue
            at = self.read_to
        if lost is not None:
            yield Entry(self.path, lost, self.size, problem)


def content_length(head: bytes) -> int:
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return int(value)
    raise Damaged("no content length")


def record_size(data: bytearray) -> int | None:
    """Length of the record that the data begins with; None if its header isn't whole yet."""
    if len(data) >= len(VERSION) and not data.startswith(VERSION):
        raise Damaged("no version line")
    body = data.find(b"\r\n\r\n", 0, CHUNK) + 4
    if body >= 4:
        return body + content_length(bytes(data[:body])) + 4
    if len(data) > CHUNK:
        raise Damaged("a header without an end")
    return None


def parse(data: bytes) -> dict:
    """The fields of one record, checked against its lengths and digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not version.startswith(VERSION.decode()) or rest[-4:] != b"\r\n\r\n":
        raise Damaged("not a whole record")
    block = rest[:-4]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != digest(block):
        raise Damaged("block digest differs")
    kind, payload, size = fields.get("warc-type"), block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = content_length(http) if kind == "revisit" else len(payload)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response" and stated not in (None, digest(payload)):
        raise Damaged("payload digest differs")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": stated or digest(payload),
        "payload_bytes": size,
        "payload": None if kind == "revisit" else payload,
    }


def write_archives(pages: DataFrame, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for each page into archives in the shared folder; returns their paths.

    Of pages with equal payloads of at least ``least`` bytes, the one with the smallest
    page_id becomes a response and the others revisit it.  A null html is an empty
    payload.  Repeated rows get a record each; those of the smallest id are all responses.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("same", F.when(F.octet_length("payload") >= least, F.sha1("payload")))
    first = pages.where("same is not null").groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "repeated_payloads")
    pages = pages.join(first, "same", "left").select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))
    folder = new_output_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out = name = None
        name_of = lambda n: None if pd.isna(n) else f"urn:page:{int(n)}"
        # Each attempt of a task writes files of its own; only those it reports are read.
        for batch in batches:
            for page_id, url, payload, refers_to in zip(batch.page_id.astype("object"), batch.url, batch.payload, batch.refers_to.astype("object")):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(gzip.compress(record(name_of(page_id) or "urn:page:", url, payload, name_of(refers_to), date), 6, mtime=0))
                if out.tell() > FILE_BYTES:
                    out.close()
                    yield pd.DataFrame({"path": [f"{folder}/{name}"]})
                    out = None
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return stored(pages.mapInPandas(write, "path string"), "archive_paths")


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The valid records of the archives in column ``path``, and the gaps between them.

    Gaps have a ``problem`` and no record fields.  Empty files give no rows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch.path):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                held, size = [], 0
                for entry in Archive(file, path).entries():
                    size += len(entry.payload or b"") if payloads else 0
                    held.append(entry if payloads else entry._replace(payload=None))
                    if size > 4 * CHUNK or len(held) == 5_000:
                        yield pd.DataFrame(held, columns=Entry._fields).astype({"payload_bytes": "Int64"})
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=Entry._fields).astype({"payload_bytes": "Int64"})

    spread = paths.select("path").repartition(max(1, paths.count()), "path")
    return spread.mapInPandas(read, ENTRIES)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Per page, what its archive record says once written and read back.

    Gaps, of which freshly written archives have none, go to a quarantine table in the
    shared folder.
    """
    page = lambda name: F.expr(f"try_cast(substring({name}, 10) as bigint)")
    read = stored(read_archives(write_archives(pages), payloads=False).drop("payload"), "archive_entries")
    stored(read.where("problem is not null").select("path", "start", "end", "problem"), "archive_gaps")
    found = read.where("problem is null")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
