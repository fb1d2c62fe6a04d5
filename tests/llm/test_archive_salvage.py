"""Reading archives of other writers, and damaged ones. All records are made up and damaged for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from ledgerlens.llm import archives

PAYLOAD = b"<p>sound"


def plain(headers: dict[str, str], payload: bytes = PAYLOAD) -> bytes:
    lines = ["WARC/1.0", *(f"{name}: {value}" for name, value in headers.items()), f"content-length:{len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def kept(data: bytes) -> list[str]:
    return [fields["warc-record-id"] for _, _, gap, fields, _ in archives.salvage(data) if gap is None]


@pytest.mark.parametrize("name", ["md5", "sha1", "sha-1", "SHA256", "sha-256", "sha512"])
def test_digests_of_other_writers_are_checked(name):
    digest = hashlib.new(name.lower().replace("-", ""), PAYLOAD).digest()
    for value in (digest.hex(), digest.hex().upper(), base64.b32encode(digest).decode(), base64.b32encode(digest).decode().rstrip("=")):
        headers = {"warc-type": "response", "Warc-Record-Id": "<a>", "WARC-PAYLOAD-DIGEST": f"{name}:{value}"}
        assert kept(plain(headers)) == ["<a>"]
        assert kept(plain(headers, b"<p>other")) == []


def test_unknown_and_missing_digests_are_accepted():
    for extra in ({}, {"WARC-Payload-Digest": "xxh3:12ab"}, {"WARC-Payload-Digest": "-"}):
        assert kept(plain({"WARC-Type": "response", "WARC-Record-ID": "<a>"} | extra)) == ["<a>"]


def many(count: int) -> tuple[list[bytes], list[str]]:
    rng = random.Random(1)
    records = [zlib.decompress(archives.record(k, "http://x", rng.randbytes(3000).hex().encode()), 31) for k in range(count)]
    return records, [f"<urn:page:{k}>" for k in range(count)]


@pytest.mark.parametrize("level", [0, 6])
def test_records_before_a_cut_are_kept(level):
    records, names = many(50)
    whole = gzip.compress(b"".join(records), level)
    data = whole[: len(whole) * 95 // 100]
    assert kept(data) == names[:47]
    rows = list(archives.salvage(data + archives.record(99, None, b"next")))
    assert [f["warc-record-id"] for _, _, gap, f, _ in rows if gap is None] == [*names[:47], "<urn:page:99>"]
    assert [(at, n) for at, n, gap, *_ in rows if gap] == [(0, len(data))]


def test_only_proven_records_are_kept_before_broken_bytes():
    records, names = many(50)
    revisit = zlib.decompress(archives.record(70, "http://x", b"", refers_to=1), 31)
    data = bytearray(gzip.compress(revisit + b"".join(records)))
    data[len(data) // 2] ^= 255
    found = kept(bytes(data))
    assert found[:20] == names[:20] and set(found) < set(names)


def test_gaps_and_original_ids_are_reported(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(plain({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>"}) + b"noise" + plain({"WARC-Type": "metadata", "WARC-Record-ID": "<urn:page:5>"}))
    rows = archives.read_archives(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.record_id, r.page_id, r.gap is None, r.length) for r in rows if r.gap is None or r.length == 5] == [
        ("response", "<urn:uuid:1>", None, True, rows[0].length), (None, None, None, False, 5), ("metadata", "<urn:page:5>", 5, True, rows[2].length)]
