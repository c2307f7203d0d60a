import gzip
import hashlib
import re
from datetime import datetime, timedelta, timezone

from tablewright.llm import warc


def by_hand(pages):
    seen = {}
    for page, _, html in pages:
        body = (html or "").encode()
        if len(body) >= warc.REVISIT_BYTES:
            seen[body] = min(page, seen.get(body, page))
    out = []
    for page, _, html in pages:
        body = (html or "").encode()
        first = seen.get(body, page)
        out.append((page, len(body), hashlib.sha256(body).hexdigest(), "response" if first == page else "revisit",
                    None if first == page else first))
    return sorted(out, key=str)


def test_pages_survive_the_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\n" + "x" * 200
    inner = f"a page about archives: {warc.VERSION_LINE}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" + "y" * 90
    pages = [(5, "http://a/5", long), (3, "http://a/3\r\nX: 1", long), (4, None, long), (1, "u", None), (2, "u", ""),
             (6, "u", "short"), (7, "u", "short"), (8, "u", inner), (9, "u", inner), (-1, "u", "\n"), (10, "u", warc.VERSION_LINE)]
    folder = str(tmp_path)
    spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, body int").write.parquet(f"{folder}/pages.parquet")
    got = warc.archive_and_read_back(spark, folder)
    assert sorted((tuple(r) for r in got.collect()), key=str) == by_hand(pages)


def test_records_have_the_headers_that_the_standard_requires(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/1", "z" * 300), (2, None, "z" * 300), (3, "http://a/3", None)],
                                  "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "a"))
    text = "".join(gzip.open(f, "rt", newline="").read() for f in sorted((tmp_path / "a").glob("*.gz")))
    records = [dict(line.split(": ", 1) for line in part.split("\r\n\r\n")[0].split("\r\n")) for part in text.split(warc.VERSION_LINE)[1:]]
    assert sorted(r["WARC-Type"] for r in records) == ["metadata"] * 3 + ["request"] * 3 + ["response"] * 2 + ["revisit"]
    for r in records:
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", r["WARC-Record-ID"]) and int(r["Content-Length"]) >= 0
        assert abs(datetime.fromisoformat(r["WARC-Date"]) - datetime.now(timezone.utc)) < timedelta(hours=1)
        assert r["Content-Type"].startswith("application/") and ("WARC-Profile" in r) == (r["WARC-Type"] == "revisit")


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    schema = "page_id long, url string, html string"
    warc.write_archive(spark.createDataFrame([(1, "u", "z" * 300)] * 2 + [(None, None, "z" * 300)], schema), str(tmp_path / "a"))
    records = warc.read_records(spark, str(tmp_path / "a"))
    captures = warc.assemble_captures(records, ["type", "payload"]).collect()
    assert sorted(r.response.type for r in captures) == ["response", "response", "revisit"]
    assert all(r.request and r.metadata for r in captures)
    warc.write_archive(spark.createDataFrame([], schema), str(tmp_path / "b"))
    assert warc.read_records(spark, str(tmp_path / "b")).count() == 0


def test_all_pages(spark, sf001):
    pages = [tuple(r) for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted((tuple(r) for r in warc.archive_and_read_back(spark, sf001).collect()), key=str) == by_hand(pages)
