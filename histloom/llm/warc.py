"""Web archives (WARC 1.1): writing pages, and reading archives that may be damaged.

Writing stores equal payloads once: of the pages with one payload, the one with the
largest id is written whole and the others refer to it.  Spark's text writer puts
the files in place, so a repeated task leaves no second copy.

Reading checks every record: its framing, its length and its payload's digest.
After a failed check the reader looks for the next place where a valid record
starts, a version line or a compressed member, and goes on there.  The bytes
between are reported as a gap, so nothing disappears silently.  One task reads an
archive whole, so the writer bounds the bytes of each.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import sent_if_small, stored, table, utf8_values
from histloom.sources import files as fsx

#: Smaller payloads are always written whole.
MIN_SHARED_BYTES = 1000
#: An archive holds no more bytes than this, unless a single record does.
ARCHIVE_BYTES = 128 << 20
#: Bytes of records that a writing or reading task hands over at once.
BATCH_BYTES = 8 << 20
#: What a record's headers may take besides its address.
HEADER_BYTES = 1000
#: Compressed bytes unpacked at a time.
MEMBER_STEP = 1 << 16
END = "\r\n\r\n"
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = re.compile(rb"\x1f\x8b\x08")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, whole: int | None) -> bytes:
    """One record without its closing line ends; ``whole`` is the page that has the payload, if another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if whole is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if whole is None else 'revisit'}", f"WARC-Record-ID: <{PAGE}{'' if page is None else page}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {re.sub(r'[\r\n]', '', url or '')}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if whole is not None:
        head += [f"WARC-Refers-To: <{PAGE}{whole}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records joined to values that reach ``BATCH_BYTES`` with their last record, if enough follow."""
    out, size = [], 0
    for batch in batches:
        pages, urls, digests, wholes = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
        for row in zip(pages, urls, utf8_values(batch.column(2)), digests, wholes):
            out.append(_record(*row))
            size += len(out[-1]) + len(END)
            if size >= BATCH_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([END.encode().join(out)], pa.binary())], names=["value"])
                out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array([END.encode().join(out)], pa.binary())], names=["value"])


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", text_column: str = "html") -> None:
    """Writes a record for each row of ``pages`` to archives in the new folder ``path``.

    A null text counts as empty.  Rows of one id and payload are all written whole if
    the id is the largest.  A page without an id is written whole, and none refers to it.
    Archives stay within ``ARCHIVE_BYTES``; only a larger record has one to itself.
    """
    digest = F.sha1(F.coalesce(F.col(text_column), F.lit("")).cast("binary"))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(text_column).alias("text"), digest.alias("digest"))
    large = rows.where((F.octet_length("text") >= MIN_SHARED_BYTES) & F.col("id").isNotNull()).select("id", "digest")
    # the largest id of each payload; only pages that refer to another one are kept
    last = large.groupBy("digest").agg(F.max("id").alias("whole"), F.min("id").alias("first")).where("first < whole").drop("first")
    revisits = stored(large.join(last, "digest").where("id < whole").distinct(), "revisits")
    joined = rows.join(sent_if_small(revisits), ["id", "digest"], "left").select("id", "url", "text", "digest", "whole")
    records = joined.mapInArrow(_records, "value binary").select(F.col("value").cast("string"))
    longest = rows.agg(F.max(F.coalesce(F.octet_length("text"), F.lit(0)) + F.coalesce(F.octet_length("url"), F.lit(0)))).first()[0] or 0
    most = max(1, ARCHIVE_BYTES // (BATCH_BYTES + longest + HEADER_BYTES))
    records.write.option("lineSep", END).option("maxRecordsPerFile", most).text(path)


@dataclass
class Found:
    """A record, or with ``problem`` a gap, at some bytes of an archive."""

    start: int
    end: int
    problem: str | None = None
    head: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""
    payload_bytes: int = 0
    digest: str | None = None


class Damaged(Exception):
    """The bytes at some place are no valid record."""


def _digest_hex(value: str | None) -> str | None:
    """Bare hexadecimal form of a SHA-1 header in base 32 or 16; null for other digests."""
    kind, _, text = (value or "").partition(":")
    if kind.lower() != "sha1":
        return None
    if len(text) == 40:
        return text.lower()
    try:
        return base64.b32decode(text.upper()).hex()
    except ValueError as error:
        raise Damaged("unreadable digest") from error


def _headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in text.split(b"\r\n")[1:])
    return {name.strip().decode("latin-1").lower(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _length(head: dict[str, str]) -> int:
    value = head.get("content-length", "")
    if not value.isascii() or not value.isdigit():
        raise Damaged("no length")
    return int(value)


def parse_record(data: bytes, start: int) -> Found:
    """The uncompressed record at ``start``."""
    if not VERSION_LINE.match(data, start):
        raise Damaged("no version line")
    blank = data.find(b"\r\n\r\n", start)
    if blank < 0:
        raise Damaged("unfinished header")
    head = _headers(data[start:blank])
    if not head.get("warc-type") or not head.get("warc-record-id"):
        raise Damaged("no type or id")
    end = blank + 4 + _length(head)
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    block, http = data[blank + 4 : end], {}
    payload = block
    if head.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(top)
    digest = _digest_hex(head.get("warc-payload-digest"))
    size = len(payload)
    if head.get("warc-type") == "revisit":
        size = _length(http) if "content-length" in http else 0
    elif digest and hashlib.sha1(payload).hexdigest() != digest:
        raise Damaged("wrong digest")
    return Found(start, end + 4, None, head, payload, size, digest or hashlib.sha1(payload).hexdigest())


def _parse_member(data: bytes, start: int) -> list[Found]:
    """The records of the compressed member at ``start``."""
    unpack, end, parts = zlib.decompressobj(31), start, []
    try:
        while not unpack.eof and end < len(data):
            parts.append(unpack.decompress(data[end : end + MEMBER_STEP]))
            end = min(end + MEMBER_STEP, len(data))
    except zlib.error as error:
        raise Damaged("damaged member") from error
    if not unpack.eof:
        raise Damaged("unfinished member")
    end -= len(unpack.unused_data)
    text, inner, out = b"".join(parts), 0, []
    while inner < len(text):
        record = parse_record(text, inner)
        inner, record.start, record.end = record.end, start, end
        out.append(record)
    return out or [Found(start, end, "empty member")]


def salvage(data: bytes) -> Iterator[Found]:
    """All valid records of an archive in order, and the gaps between them."""
    at, lost, problem = 0, None, ""
    # where each kind of start comes next; searched again only once it is passed
    following = dict.fromkeys((VERSION_LINE, MEMBER), -1)
    while at < len(data):
        try:
            found = _parse_member(data, at) if MEMBER.match(data, at) else [parse_record(data, at)]
        except Damaged as error:
            if lost is None:
                lost, problem = at, str(error)
            for start, place in following.items():
                if place <= at:
                    hit = start.search(data, at + 1)
                    following[start] = hit.start() if hit else len(data)
            at = min(following.values())
            continue
        if lost is not None:
            yield Found(lost, at, problem)
            lost = None
        yield from found
        at = found[-1].end
    if lost is not None:
        yield Found(lost, len(data), problem)


FIELDS = "archive string, start long, end long, problem string, type string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def _salvaged(with_payload: bool):
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]] for f in FIELDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, size = [], 0
                for f in salvage(content.as_py()):
                    plain = {k: f.head.get(k, "").strip("<>") or None for k in ("warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to")}
                    rows.append((path, f.start, f.end, f.problem, *plain.values(), None if f.problem else f.payload_bytes, f.digest,
                                 f.payload if with_payload and not f.problem else None))
                    size += len(f.payload) if with_payload else 0
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return run


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row for each record in the archives under ``path``, and for each gap, which has a ``problem``.

    A revisit has the length and digest of the payload it refers to, and no payload.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(_salvaged(with_payload), FIELDS)


def without_gaps(found: DataFrame, log_path: str) -> DataFrame:
    """The records of ``found``, as :func:`read_archives` gives them; its gaps are added to the log at ``log_path``.

    The log has a row for each gap: the archive, its first byte, the byte after its last, and what was wrong.
    """
    found.where("problem is not null").select("archive", "start", "end", "problem").write.mode("append").parquet(log_path)
    return found.where("problem is null")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to archives and reads them back: per page, its payload's size and digest and how it is stored.

    Damaged places are logged in the folder ``gaps`` beside the archives.
    """
    root = fsx.scratch_root(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), fsx.join(root, "pages"))
    found = stored(read_archives(spark, fsx.join(root, "pages"), with_payload=False).drop("payload"), "archived-records")
    page = {c: F.expr(f"cast(nullif(substring({c}, {len(PAGE) + 1}), '') as long)") for c in ("record_id", "refers_to")}
    return without_gaps(found, fsx.join(root, "gaps")).select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page["refers_to"].alias("refers_to"))
