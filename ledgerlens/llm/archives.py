"""Web archives: writing WARC files with Spark and reading them back, damaged ones included.

``write_archives`` stores one gzip member per page, as crawlers do. A payload of at least
``REVISIT_BYTES`` that several pages share is stored once, with the page of the largest id; the
others become revisit records that refer to it.

``read_archives`` is a salvage reader. It checks every member and every record in it, be it one or a
whole archive (gzip checksum, version line, header lengths, payload digest). Where a check fails it searches for the next member or version line that
passes, goes on from there, and reports the bytes between as a quarantined gap. Of a gzip member that is
cut short or damaged, the records before the damage are kept, and only the rest is a gap.

Header names count in any case. SHA-1, SHA-256, SHA-512 and MD5 digests are checked, in base32 or hex; a
record with any other digest is accepted unchecked.

Defined results: a null html is an empty payload; an empty url is kept, a null one left out; pages
without an id stay responses; rows that repeat the page of the largest id are responses too.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.columns import stored
from ledgerlens.session import job_folder

REVISIT_BYTES = 1000
ROWS_PER_FILE = 4000
BATCH_BYTES = 16_000_000
GZIP = b"\x1f\x8b\x08"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WHOLE, CUT, BROKEN = "whole", "cut short", "broken"
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_HEADERS_END = re.compile(rb"\r\n\r\n|\r\n(?=WARC/1\.[01]\r\n)")
RECORD = ("file string, offset long, length long, gap string, record_type string, record_id string, page_id long, refers_to long, url string, "
          "payload binary")
#: Digests that are checked, named without hyphens.
DIGESTS = frozenset(("md5", "sha1", "sha256", "sha512"))


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _id(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record as a gzip member that ends with a zero byte."""
    kind = "response" if refers_to is None else "revisit"
    block = HTTP + payload if refers_to is None else HTTP
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_id(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: {_digest(payload)}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_id(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    member = _gzip("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    # A member ends with its size, little-endian; from 16 MB on an empty member follows to end in zero.
    return member if member[-1] == 0 else member + _gzip(b"")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    digest = F.when(F.length("payload") >= REVISIT_BYTES, F.sha1("payload"))
    shared = stored(pages.select("page_id", digest.alias("digest")).where("digest IS NOT NULL").groupBy("digest")
                    .agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    refers = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    rows = pages.withColumn("digest", digest).join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _by_bytes(record(*[v.as_py() for v in row]) for row in zip(*batch.columns)):
                # The text writer ends each row with a zero byte, which is the last byte of the member.
                yield pa.RecordBatch.from_arrays([pa.array([m[:-1] for m in part], pa.binary())], names=["member"])

    (rows.mapInArrow(run, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", ROWS_PER_FILE).text(path))


def _by_bytes(members: Iterator[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for member in members:
        part.append(member)
        size += len(member)
        if size > BATCH_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _unpack(data: memoryview, start: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``start``, where its reading ended, and its state.

    Of a member that is cut short or broken this is the content up to there. In a broken one, some of
    the content before may be wrong, too.
    """
    unpacker, parts, at, step = zlib.decompressobj(31), [], start, 65536
    while not unpacker.eof and at < len(data):
        before = unpacker.copy() if step > 1 and at > start else None
        try:
            parts.append(unpacker.decompress(data[at : at + step]))
            at += step
        except zlib.error:
            if step == 1:
                return b"".join(parts), at, BROKEN
            unpacker, step = before or zlib.decompressobj(31), 1  # byte by byte up to the damage
    return b"".join(parts), min(at, len(data)) - len(unpacker.unused_data), WHOLE if unpacker.eof else CUT


def _kind(digest: str) -> str:
    return digest.partition(":")[0].lower().replace("-", "")


def _digest_fits(stated: str, payload: bytes) -> bool:
    """Whether a payload has the stated digest; true for digests of unknown kinds."""
    name, value = _kind(stated), stated.partition(":")[2]
    if name not in DIGESTS:
        return True
    own = hashlib.new(name, payload).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def _parse(data: bytes, start: int, proven: bool = False) -> tuple[dict[str, str], bytes, int] | None:
    """Headers (names in lower case), payload and end of the record whose version line is at ``start``; None if a check fails.

    Headers may have any length; they end at an empty line, which must come before the next version line.
    With ``proven``, a record needs a digest that was checked.
    """
    if not data.startswith(b"WARC/1.", start):
        return None
    blank = _HEADERS_END.search(data, start)
    if not blank or len(blank[0]) < 4:
        return None
    lines = data[start : blank.start()].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines[1:]) if colon}
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        return None
    body = blank.end()
    end = body + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    payload = data[body:end]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = fields.get("warc-payload-digest", "") if fields.get("warc-type") == "response" else ""
    if not _digest_fits(digest, payload) or proven and _kind(digest) not in DIGESTS:
        return None
    return fields, payload, end + 4


def salvage(data: bytes, packed: bool = True, proven: bool = False) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(offset, length, gap, headers, payload) of each record and each damaged stretch, in file order.

    ``gap`` is None for a record, else the check that failed first. Plain and gzipped records may mix.
    What stands in a gzip member has the offset and length of the member; a gap there also says which
    bytes of the content it spans. Records saved from a damaged member have its offset and length 0, as
    its bytes count in the gap that reports it. Header names are in lower case. With ``packed`` false,
    gzip members are not opened; with ``proven``, only records with a checked digest pass.
    """
    view, at, bad, why = memoryview(data), 0, None, None
    saved: set[tuple] = set()
    while at < len(data):
        found, end = None, at
        if packed and data.startswith(GZIP, at):
            content, stop, state = _unpack(view, at)
            if state == WHOLE:
                found, end = _records_inside(content), stop
                failed = "record in member"
            else:
                failed = "gzip member"
                for _, _, gap, fields, payload in salvage(content, packed=False, proven=state == BROKEN):
                    if gap is None:
                        saved.add(tuple(fields.items()))
                        yield at, 0, None, fields, payload
        elif got := _parse(data, at, proven):
            # A damaged member that isn't compressed shows its records once more.
            found, end = [(0, 0, None, got[0], got[1])] if not saved or tuple(got[0].items()) not in saved else None, got[2]
            failed = "gzip member"
        else:
            failed = "version line, length or digest"
        if found is not None:
            if bad is not None:
                yield bad, at - bad, why, {}, b""
                bad = None
            saved.clear()
            for start, length, gap, fields, payload in found:
                yield at, end - at, gap and f"{gap} (bytes {start} to {start + length} of the member's content)", fields, payload
            at = end
        else:
            if bad is None:
                bad, why = at, failed
            following = _NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
    if bad is not None:
        yield bad, len(data) - bad, why, {}, b""


def _records_inside(content: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]] | None:
    """Records and gaps in the content of a gzip member; None if it has content but no record."""
    rows, first = salvage(content, packed=False), []
    for row in rows:
        first.append(row)
        if row[2] is None:
            return chain(first, rows)
    return None if content else iter(())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record and every gap of the archives under ``path``.

    For a gap, ``gap`` names the failed check, and offset and length the quarantined bytes. In a gzip
    member, offset and length are those of the member, and ``gap`` has the place in its content. A record
    saved from a damaged member has length 0. ``record_id`` is the id as written; ``page_id`` and
    ``refers_to`` are set for ids that ``write_archives`` gives.
    """
    def page(reference: str | None) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", reference or "")
        return int(number[1]) if number else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [c.strip().split(" ")[0] for c in RECORD.split(",")]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, size = [], 0
                for offset, length, gap, fields, payload in salvage(content.as_py()):
                    rows.append((name.as_py(), offset, length, gap, fields.get("warc-type"), fields.get("warc-record-id"), page(fields.get("warc-record-id")),
                                 page(fields.get("warc-refers-to")), fields.get("warc-target-uri"), None if gap else payload))
                    size += len(payload) + len(fields.get("warc-target-uri", ""))
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's full payload.

    An archive that was damaged since it was written raises an error, since pages would be missing.
    """
    path = job_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = stored(read_archives(spark, path).select(
        "file", "offset", "gap", "page_id", "record_type", "refers_to", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest")), "archive-index")
    if gap := records.where("gap IS NOT NULL").first():
        raise OSError(f"damaged archive {gap['file']} at byte {gap['offset']}: {gap['gap']}")
    responses = records.where("record_type = 'response'").select("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
    full = responses.where("page_id IS NOT NULL").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.max_by("payload_bytes", "payload_bytes").alias("payload_bytes"), F.max_by("payload_digest", "payload_bytes").alias("payload_digest"))
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(full, "refers_to")
    return responses.unionByName(revisits).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
