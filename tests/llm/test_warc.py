"""Archives written, damaged and read again."""

import base64
import hashlib

import pytest
from pyarrow import fs

from ludex.llm import warc

# Made-up pages: copies, an empty and a null payload, control characters in a URL.
PAGES = [(1, "http://a/1", "same"), (2, "http://a/2", "same"), (3, "http://b/\r\nx", "WARC/1.1\r\n\r\nnot a record"), (4, None, ""), (5, "u", None), (6, "u", "é" * 70_000), (None, "u", "same")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 10])
def test_records_come_back_whole(pages, least):
    got = warc.read_archives(warc.write_archives(pages, least)).collect()
    assert len(got) == len(PAGES) and not any(r.problem for r in got)
    by_id = {r.record_id: r for r in got}
    for page_id, _, html in PAGES:
        row = by_id[f"urn:page:{page_id or ''}"]
        first = min(p for p, _, h in PAGES if (h or "") == (html or "") and p)
        revisit = page_id != first and len((html or "").encode()) >= least
        assert (row.payload_digest, row.payload_bytes) == (sha(html), len((html or "").encode()))
        assert (row.record_type, row.refers_to) == (("revisit", f"urn:page:{first}") if revisit else ("response", None))
        assert revisit or row.payload == (html or "").encode()


def test_round_trip_of_no_pages(pages):
    assert warc.archive_round_trip(pages.limit(0)).collect() == []


def entries(tmp_path, data):
    path = tmp_path / "one.warc"
    path.write_bytes(data)
    with fs.LocalFileSystem().open_input_file(str(path)) as file:
        return list(warc.Archive(file, "one").entries())


@pytest.mark.parametrize("packed", [True, False])
def test_later_records_survive_damage(tmp_path, packed):
    plain = [warc.record(f"urn:page:{i}", "u", f"page {i} ".encode() * 200, None, "2020-01-01T00:00:00Z") for i in range(5)]
    parts = [warc.gzip.compress(p, mtime=0) if packed else p for p in plain]
    starts = [sum(map(len, parts[:i])) for i in range(6)]
    data = bytearray(b"".join(parts))
    middle = (starts[1] + starts[2]) // 2
    data[middle : middle + 4] = b"\0\1\2\3"  # deliberately damaged for the test
    got = entries(tmp_path, bytes(data[: starts[5] - 20]))  # and cut short
    assert [e.record_id for e in got if not e.problem] == ["urn:page:0", "urn:page:2", "urn:page:3"]
    assert [(e.start, e.end) for e in got if e.problem] == [(starts[1], starts[2]), (starts[4], starts[5] - 20)]


@pytest.mark.parametrize("size", [20, 300_000])
def test_one_member_with_a_damaged_record_keeps_the_others(tmp_path, size):
    plain = [bytearray(warc.record(f"urn:page:{i}", "u", f"page {i} ".encode() * size, None, "2020-01-01T00:00:00Z")) for i in range(5)]
    plain[2][-30:-26] = b"\0\1\2\3"  # deliberately damaged for the test
    got = entries(tmp_path, warc.gzip.compress(b"".join(plain), mtime=0))
    assert [e.record_id for e in got if not e.problem] == [f"urn:page:{i}" for i in (0, 1, 3, 4)]
    assert [e.problem for e in got if e.problem] == ["block digest differs"]


def test_records_before_a_break_in_a_member_are_kept(tmp_path):
    plain = [warc.record(f"urn:page:{i}", "u", hashlib.sha512(bytes([i])).hexdigest().encode() * 9, None, "2020-01-01T00:00:00Z") for i in range(40)]
    data = warc.gzip.compress(b"".join(plain), mtime=0)
    got = entries(tmp_path, data[: len(data) // 2] + warc.gzip.compress(plain[0], mtime=0))
    kept = [e.record_id for e in got if not e.problem]
    assert len(kept) > 10 and kept[:-1] == [f"urn:page:{i}" for i in range(len(kept) - 1)] and kept[-1] == "urn:page:0"
    assert sum(e.problem is not None for e in got) == 1


def test_junk_and_empty_files(tmp_path):
    assert entries(tmp_path, b"") == []
    assert [(e.start, e.end) for e in entries(tmp_path, b"junk" * 10)] == [(0, 40)]
