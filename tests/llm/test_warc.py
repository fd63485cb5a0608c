import base64
import hashlib

from vintagelake.llm import warc
from vintagelake.session import run_folder

PAGES = [(1, "http://a/", "<p>x</p>", 0), (2, None, "<p>x</p>", 0), (5, "http://b/\r\n", "<p>x</p>", 0),
         (3, "http://c/", None, 0), (4, "http://d/", "", 0), (6, "é", "é\r\n\r\nWARC/1.1" * 9000, 0)]


def test_round_trip(spark):
    folder = run_folder(spark, "warc")
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, holder int"), folder)
    got = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(spark, folder).collect()}
    holder = {}
    for i, _, html, _ in PAGES:
        holder[html or ""] = max(i, holder.get(html or "", 0))
    for i, _, html, _ in PAGES:
        raw, first = (html or "").encode(), holder[html or ""]
        assert got[i] == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                          "response" if i == first else "revisit", None if i == first else first)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    whole = {r["page_id"]: bytes(r["payload"]) for r in warc.restore_records(spark, folder).collect()}
    assert whole == {i: (html or "").encode() for i, _, html, _ in PAGES}


def test_exported_records_parse_by_content_length(spark, tmp_path):
    folder, target = run_folder(spark, "warc"), str(tmp_path / "out")
    warc.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string, holder int"), folder)
    warc.export_warc(spark, folder, target)
    data, seen = b"".join(p.read_bytes() for p in sorted((tmp_path / "out").glob("part-*"))), []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        seen.append((fields["WARC-Type"], rest[:size]))
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
    assert sorted(seen) == sorted([("revisit", b"")] * 3 + [("response", b"<p>x</p>"), ("response", b""),
                                                            ("response", PAGES[5][2].encode())])


def test_no_pages(spark):
    folder = run_folder(spark, "warc")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_records(spark, folder).collect() == []
