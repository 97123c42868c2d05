"""Archives are read back whole, by this reader and by a plain one."""

import glob
import hashlib
import io

import pytest
import zstandard

from flowpanel.llm import warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip_with_revisits(spark, scratch):
    body = "<p>" + "same body " * 200
    rows = [
        (1, "http://a.example/ü x?q=1\r\nHost: b", body), (5, "http://b.example/", body), (3, None, body),
        (7, "http://c.example/", "short"), (8, "http://c.example/", "short"), (9, "http://d.example/", None),
        (None, "http://e.example/", "no id"), (10, "http://f.example/", "x" * 3_000_000), (5, "http://b.example/", body),
    ]
    manifest = warc.write_archives(pages(spark, rows), f"{scratch}/new")
    found = warc.read_archives(manifest).collect()
    assert sum(r.n_records for r in manifest.collect()) == len(rows) == len(found)
    assert {(r.id, r.record_type, r.refers_to) for r in found if r.payload_bytes == len(body)} == {
        (1, "revisit", 5), (3, "revisit", 5), (5, "response", None),
    }
    texts = {i: (html or "").encode() for i, _, html in rows}
    assert all(r.payload_digest == hashlib.sha1(texts[r.id]).hexdigest() for r in found)
    assert all(bytes(r.payload) == texts[r.id] for r in found if r.record_type == "response")


def test_dictionary_leads_the_archive_and_records_stand_alone(spark, scratch):
    rows = [(i, f"http://a.example/{i}", f"<html><body>page {i} of many pages {i * 7}</body>" * 9) for i in range(400)]
    warc.write_archives(pages(spark, rows).coalesce(1), f"{scratch}/new")
    for path in glob.glob(f"{scratch}/new/archives/*"):
        data = open(path, "rb").read()
        assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
        size = int.from_bytes(data[4:8], "little")
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        first = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj().decompress(data[8 + size :])
        assert first.startswith(b"WARC/1.1\r\n") and first.endswith(b"\r\n\r\n")


def test_archives_end_at_their_size():
    records, out = iter([bytes([i % 251]) * 100 for i in range(50_000)]), io.BytesIO()
    n = warc.write_archive(records, out, archive_bytes=1000)
    assert n < 50_000
    assert len(list(warc.read_archive(io.BytesIO(out.getvalue())))) == n


def test_damage_is_noticed():
    good = warc.record(1, None, b"text", warc._sha1(b"text"), 4, None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(good)[-1] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(good.replace(b"text\r\n\r\n", b"tex!\r\n\r\n"))


def test_empty_table(spark, scratch):
    manifest = warc.write_archives(pages(spark, []), f"{scratch}/new")
    assert warc.read_archives(manifest).count() == 0


@pytest.mark.parametrize("cut", [1, 40])
def test_cut_off_archive_raises_an_error(cut):
    out = io.BytesIO()
    warc.write_archive(iter([b"a record " * 50, b"another " * 50]), out, 10**9)
    with pytest.raises(ValueError, match="ends inside a record"):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-cut])))
