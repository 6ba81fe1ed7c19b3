import base64
import hashlib

from placestat.llm.warc import read_captures, write_archives

# Made-up pages; some hold what separates records in an archive.
PAGES = [
    (3, "http://a.example/", "<p>same</p>"),
    (1, "http://b.example/x y", "<p>same</p>"),
    (1, "http://b.example/x y", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (4, "http://c.example/\r\nX: y", None),
    (9, "http://c.example/", ""),
    (5, "http://d.example/", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"),
    (6, "http://e.example/", "é\n\r\n€ " * 40_000),
    (-7, "http://f.example/", "unique"),
]


def archived(spark, rows, path, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string" if rows and len(rows[0]) > 3 else "page_id long, url string, html string")
    write_archives(pages.repartition(2), path, **options)
    return read_captures(spark, path).collect()


def test_captures_come_back_whole(spark, workdir):
    got = []
    for row in archived(spark, PAGES, f"{workdir}/a"):
        fields = row.metadata["fields"]
        got.append((fields.get("page-id"), row.response["type"], fields.get("refers-to-page"), row.response["payload"], row.response["payload_bytes"], row.response["digest"]))
        assert row.request["uri"] == row.response["uri"]
    original = {"<p>same</p>": 1, "": 4}
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        first = original.get(html or "", page)
        again = first != page
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((None if page is None else str(page), "revisit" if again else "response", str(first) if again else None, None if again else html or "", len(data), digest))
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_short_payloads_may_be_stored_each_time_and_no_pages(spark, workdir):
    rows = archived(spark, PAGES, f"{workdir}/a", least_revisit=100)
    assert {r.response["type"] for r in rows} == {"response"} and len(rows) == len(PAGES)
    assert archived(spark, [], f"{workdir}/b") == []
