from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from histloom.llm import warc


def made_up_record(number, text):
    payload = text.encode()
    return warc._record(number, f"http://host/{number}", payload, hashlib.sha1(payload).hexdigest(), None) + b"\r\n\r\n"


def test_round_trip_with_shared_payloads(spark, scratch):
    big, other = "é\r\n\r\nWARC/1.1\r\n" * 100, "x" * 999
    rows = [(1, "u1", big), (2, "u2", big), (9, None, big), (3, "u3", other), (4, "a\r\nb", other), (5, "", None), (6, "u6", ""), (None, "u7", big),
            (8, "u8", "y" * 1000), (8, "u8", "y" * 1000), (7, "u", "y" * 1000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, f"{scratch}/out")
    got = warc.read_archives(spark, f"{scratch}/out").collect()
    assert not [r.problem for r in got if r.problem]
    digest = {t: hashlib.sha1((t or "").encode()).hexdigest() for _, _, t in rows}
    refers = {1: 9, 2: 9, 7: 8}
    expected = [(f"urn:page:{'' if i is None else i}", len((t or "").encode()), digest[t], "revisit" if i in refers else "response",
                 f"urn:page:{refers[i]}" if i in refers else None, b"" if i in refers else (t or "").encode()) for i, _, t in rows]
    found = [(r.record_id, r.payload_bytes, r.payload_digest, r.type, r.refers_to, bytes(r.payload)) for r in got]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_recovers_records_after_damage(pack):
    # archives damaged on purpose, to test that later records survive
    rng = random.Random(6)
    records = [pack(made_up_record(k, f"page {k} " * 40)) for k in range(12)]
    for kind in ("flip", "cut", "insert", "junk first"):
        for _ in range(25):
            broken = rng.randrange(12)
            parts = list(records)
            r = bytearray(parts[broken])
            at = rng.randrange(len(r) - 1)
            if kind == "flip":
                r[at] ^= 0x55
            elif kind == "cut":
                del r[at : at + 40]
            elif kind == "insert":
                r[at:at] = b"WARC/1.0\r\nnoise"
            else:
                r[0:0] = b"\x1f\x8b\x08 no member"
            parts[broken] = bytes(r)
            data = b"".join(parts)
            found = list(warc.salvage(data))
            assert [f.start for f in found[1:]] == [f.end for f in found[:-1]] and found[0].start == 0 and found[-1].end == len(data)
            good = [f.payload for f in found if not f.problem]
            assert all(f"page {k} ".encode() * 40 in good for k in range(12) if k != broken)


def test_gaps_are_reported(spark, scratch):
    # a made-up archive with noise between two records
    import os

    os.makedirs(f"{scratch}/in")
    first = made_up_record(1, "one")
    with open(f"{scratch}/in/a.warc", "wb") as file:
        file.write(first + b"noise" + made_up_record(2, "two"))
    open(f"{scratch}/in/empty.warc", "wb").close()
    got = sorted((r.start, r.end - r.start, r.problem) for r in warc.read_archives(spark, f"{scratch}/in").collect())
    assert len(got) == 3 and got[1] == (len(first), 5, "no version line")


def test_gaps_are_logged(spark, scratch):
    # a made-up archive whose second record is cut short
    import os

    os.makedirs(f"{scratch}/in")
    records = [made_up_record(k, f"page {k} " * 9) for k in range(3)]
    with open(f"{scratch}/in/a.warc", "wb") as file:
        file.write(records[0] + records[1][:-30] + records[2])
    found = warc.read_archives(spark, f"{scratch}/in")
    for _ in range(2):
        assert sorted(r.record_id for r in warc.without_gaps(found, f"{scratch}/gaps").collect()) == ["urn:page:0", "urn:page:2"]
    logged = spark.read.parquet(f"{scratch}/gaps").collect()
    assert [(r.start, r.end, r.problem) for r in logged] == [(len(records[0]), len(records[0]) + len(records[1]) - 30, "wrong length")] * 2


def test_archives_are_bounded_by_bytes(spark, scratch, monkeypatch):
    import os

    # the tasks keep their own bound for values, so the pages are large enough to reach it
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 24 << 20)
    sizes = [3 << 20] * 12 + [11 << 20] + [10] * 50
    pages = spark.range(len(sizes)).selectExpr("id page_id", "'u' url", f"repeat(char(97 + id % 26), array({','.join(map(str, sizes))})[int(id)]) html").coalesce(1)
    warc.write_archives(pages, f"{scratch}/out")
    written = [os.path.getsize(f"{scratch}/out/{f}") for f in os.listdir(f"{scratch}/out") if f.startswith("part-")]
    assert len(written) > 1 and max(written) <= 24 << 20
    got = warc.read_archives(spark, f"{scratch}/out", with_payload=False).select("problem", "payload_bytes").collect()
    assert not any(r.problem for r in got) and sorted(r.payload_bytes for r in got) == sorted(sizes)


def test_many_damaged_places_take_little_time():
    # made-up damage: thousands of version lines without a record, far from any compressed member
    data = b"WARC/1.1\r\nnothing\r\n\r\n" * 20000 + made_up_record(1, "kept")
    found = list(warc.salvage(data))
    assert [f.payload for f in found if not f.problem] == [b"kept"] and len(found) == 2


def test_empty_table(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
