import base64
import hashlib

from aforo.llm.warc import read_archives, write_archives

# Made up for the test: repeated, empty and null pages, and one that holds the signs that separate records.
PAGES = [
    (1, "http://a.example/", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://a.example/x y", None), (4, "http://b.example/", ""),
    (5, "http://c.example/", "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"), (6, "http://d.example/", "<p>" + "long " * 50_000),
]


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, payload string")


def test_archives_read_back_whole(spark, scratch_dir):
    write_archives(pages(spark, PAGES), f"{scratch_dir}/warc", records_per_file=2)
    got = {int(r.record_id.rsplit(":")[-1]): r for r in read_archives(spark, f"{scratch_dir}/warc", with_payload=True).collect()}
    first = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record = got.pop(page_id)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in first:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", f"urn:page:{first[payload]}", None)
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("response", None, payload)
            first[payload] = page_id
    assert not got


def test_small_payloads_are_stored_each_time(spark, scratch_dir):
    write_archives(pages(spark, PAGES), f"{scratch_dir}/warc", min_payload=5)
    revisits = read_archives(spark, f"{scratch_dir}/warc").where("record_type = 'revisit'").collect()
    assert [r.record_id for r in revisits] == ["urn:page:2"]


def test_no_pages_make_no_records(spark, scratch_dir):
    write_archives(pages(spark, []), f"{scratch_dir}/warc")
    assert read_archives(spark, f"{scratch_dir}/warc").count() == 0


def test_pages_without_an_id_are_responses(spark, scratch_dir):
    write_archives(pages(spark, [(None, None, "same"), (None, "http://a.example/", "same"), (7, None, "same"), (8, None, "same")]), f"{scratch_dir}/warc")
    got = sorted((r.record_id, r.record_type, r.refers_to or "") for r in read_archives(spark, f"{scratch_dir}/warc").collect())
    assert got == [("urn:page:", "response", "")] * 2 + [("urn:page:7", "response", ""), ("urn:page:8", "revisit", "urn:page:7")]
