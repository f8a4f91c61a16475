import glob
import hashlib
import os

import pytest
import zstandard

from rateflow.llm import web_archive

PAGES = "page_id long, url string, html string, payload string"
DATE = "2024-05-01T12:00:00Z"
SHARED = "<p>the same text on several pages</p>" * 5


@pytest.fixture
def pages(spark):
    rows = [(k, f"https://example.org/{k}", f"<p>{k}</p>" * (k * 37 % 300)) for k in range(10, 60)]
    rows += [(7, None, SHARED), (3, "https://example.org/\r\nWARC-Type: x", SHARED), (9, "", SHARED), (None, "u", SHARED)]
    rows += [(1, "a", None), (2, "b", ""), (4, "c", "é" * 49), (5, "d", "é" * 49), (6, "e", "é\r\n\r\n" * 200_000), (8, "f", "WARC/1.1\r\n\r\n")]
    return spark.createDataFrame([(*r, "unused") for r in rows], PAGES)


def test_pages_come_back_whole(spark, pages, scratch):
    path = os.path.join(scratch, "archives")
    # Made-up text that hardly packs, so that several archives are filled however the rows are dealt.
    digits = lambda k: "".join(hashlib.sha256(f"{k} {i}".encode()).hexdigest() for i in range(40))
    pages = pages.unionByName(pages.sparkSession.createDataFrame([(k, f"https://example.org/{k}", digits(k), "unused") for k in range(100, 116)], PAGES))
    web_archive.write(pages.repartition(3), path, DATE, frame_bytes=5_000, archive_bytes=3_000)
    got = {r.page_id: r for r in web_archive.read(spark, path).collect()}
    assert len(got) == pages.count() and len({r.archive for r in got.values()}) > 3
    for page_id, url, html, _ in pages.collect():
        record, payload = got[page_id], (html or "").encode()
        assert record.payload_bytes == len(payload) and record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.url == (url and url.replace("\r\n", "%0D%0A"))
        revisit = html == SHARED and page_id != 3
        assert (record.record_type, record.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert record.payload == (None if revisit else payload)


def test_any_record_can_be_read_alone(spark, pages, scratch):
    path = os.path.join(scratch, "archives")
    web_archive.write(pages, path, DATE, frame_bytes=2_000)
    places = web_archive.index(spark, path).collect()
    assert len({p.frame for p in places}) > 3
    for page_id, archive, frame, offset in places:
        with open(archive.removeprefix("file:"), "rb") as file:
            assert web_archive.fetch(file, frame, offset).page_id == page_id
            assert file.tell() < os.path.getsize(file.name)


def test_a_plain_decompressor_reads_every_archive(pages, scratch):
    path = os.path.join(scratch, "archives")
    web_archive.write(pages, path, DATE)
    text = b""
    for name in glob.glob(f"{path}/part-*"):
        with open(name, "rb") as file:
            text += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == pages.count()


def test_damage_is_noticed_and_no_pages_give_no_records(spark, pages, scratch):
    record = web_archive.record_bytes(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None, DATE)
    assert web_archive.parse_record(record, 0)[0].payload == b"payload"
    with pytest.raises(ValueError, match="digest"):
        web_archive.parse_record(record.replace(b"payload", b"pay1oad"), 0)
    path = os.path.join(scratch, "none")
    web_archive.write(pages.limit(0), path, DATE)
    assert web_archive.read(spark, path).collect() == []
