"""Operators on web pages: archives and URL verdicts."""

from __future__ import annotations

import glob
import gzip

from marketlens.llm import urls, warc
from tests.llm import brute

PAGES = [
    (3, "http://a/1", "<p>one</p>"), (1, "http://a/2", "<p>one</p>"), (2, None, None), (4, "x\r\ny", ""),
    (5, "http://b", "WARC/1.1\r\nWARC-Type: response\r\n\r\nWARC/1.1\r\n"), (6, "é", "\r\n\r\n" * 5),
    (7, "http://c", "é" * 5000), (None, "http://d", "<p>one</p>"), (8, "http://e", "tail\r"), (8, "http://e", "tail\r"),
]


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", chunk_bytes=999)
    segments = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert max(len(s.payload) for s in segments) <= 999
    payloads: dict = {}
    for s in sorted(segments, key=lambda s: (s.record, s.segment)):
        payloads[s.record] = payloads.get(s.record, b"") + s.payload
    rows = warc.verified_records(warc.read_archives(spark, f"{scratch}/warc")).collect()
    assert len(rows) == len(PAGES)
    text = {p: (h or "").encode() for p, _, h in PAGES}
    for r in rows:
        data = text[int(r.page) if r.page else None]
        assert (r.total_bytes, r.payload_digest) == (len(data), brute.payload_digest(data))
        assert payloads[r.record] == (data if r.record_type == "response" else b"")
    assert {(r.page, r.record_type, r.refers_to) for r in rows} == {
        ("3", "revisit", "1"), ("1", "response", None), ("2", "response", None), ("4", "revisit", "2"),
        ("5", "response", None), ("6", "response", None), ("7", "response", None), (None, "revisit", "1"),
        ("8", "response", None)}


def test_archives_hold_whole_records(spark, scratch):
    """Read by the format's own rules: a version line, headers, and as many bytes as they say."""
    pages = spark.createDataFrame(PAGES, "page_id int, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", chunk_bytes=999)
    found = 0
    for name in glob.glob(f"{scratch}/warc/*.gz"):
        with gzip.open(name) as file:
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                fields = dict(x.rstrip(b"\r\n").split(b": ", 1) for x in iter(file.readline, b"\r\n"))
                assert {b"WARC-Type", b"WARC-Record-ID", b"WARC-Date"} <= set(fields)
                file.read(int(fields[b"Content-Length"]))
                assert file.read(4) == b"\r\n\r\n"
                found += 1
    assert found == warc.read_archives(spark, f"{scratch}/warc").count() > len(PAGES)


def test_a_payload_of_many_pages_is_split(spark, scratch):
    """The join finds the pages of one payload in several tasks if joins of large tables may
    be split."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    pages = spark.range(4000).selectExpr("id as page_id", "'u' as url", "if(id % 2 = 0, 'same', 'x' || id) as html")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        warc.write_archives(pages.repartition(16), f"{scratch}/warc")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    sizes = [r["count"] for r in spark.read.option("lineSep", warc.VERSION.decode()).text(f"{scratch}/warc")
             .where("value like '%revisit%'").groupBy("_metadata.file_path").count().collect()]
    assert sum(sizes) == 1999 and max(sizes) < 1000


def test_small_payloads_can_be_stored_each(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id int, url string, html string")
    warc.write_archives(pages, f"{scratch}/warc", least_bytes=3)
    rows = warc.verified_records(warc.read_archives(spark, f"{scratch}/warc")).collect()
    assert {(r.page, r.record_type) for r in rows} == {("1", "response"), ("2", "response")}


def test_url_parts_and_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    cases = {
        "https://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "//example.com/en/": ("", "", None, "allow"), "http://É.com?a://b/c": ("É.com", "", None, "allow"),
        "a\nb://h.com/x\ny#z": ("h.com", "/x\ny", "com/", "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    labels = spark.createDataFrame([], "id int, good boolean")
    rows = sorted(urls.judge_urls(pages, labels, rules).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(cases.values())


def test_learned_templates_block_bad_branches(spark):
    pages = [(i, f"http://h.org/{'offers' if i % 2 else 'news'}/{i}") for i in range(200)]
    pages += [(i, f"http://h.org/{'offers' if i % 2 else 'news'}/page-{i}") for i in range(200, 400)]
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(0, 400, 3)] + [(None, True), (1, None)],
                                   "id int, good boolean")
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), labels, []).collect()
    assert {r.template for r in rows} == {"/offers/*", "/news/*"}
    assert {(r.page_id % 2, r.verdict) for r in rows} == {(0, "allow"), (1, "block")}


def test_bad_branches_are_blocked_deep_down_and_among_many(spark):
    deep = [f"http://deep.org/a/b/c/d/{'offers' if i % 2 else 'news'}/page-{i}" for i in range(80)]
    wide = [f"http://wide.org/section-{chr(97 + i % 25)}/page-{i}" for i in range(1000)]
    few = ["http://few.org/a/b/c/d/e/f", "http://few.org/"]
    pages = list(enumerate(deep + wide + few))
    bad = {i for i, url in pages if "/offers/" in url or "/section-c/" in url}
    labels = spark.createDataFrame([(i, i not in bad) for i, _ in pages], "id int, good boolean")
    rows = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), labels, []).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == bad and len(rows) == len(pages)
    assert {r.template for r in rows} == {"/a/b/c/d/offers/*", "/a/b/c/d/news/*", "/a/b/c/d/e/f", ""} | {
        f"/section-{chr(97 + i)}/*" for i in range(25)}


def test_templates_do_not_change_with_the_size_of_the_crawl(spark):
    templates = []
    for size in (1, 40):
        pages = [(i, f"http://h.org/{'shop' if i % 3 else 'blog'}/{'/'.join('abcdefgh' * 5)}/"
                     f"{'new' if i % 2 else 'old'}/{chr(97 + i % 26)}{'x' * i}/end") for i in range(30 * size)]
        labels = spark.createDataFrame([], "id int, good boolean")
        rows = urls.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), labels, []).collect()
        templates.append({r.template for r in rows})
    deep = "/".join("abcdefgh" * 5)
    assert templates[0] == templates[1] == {f"/{a}/{deep}/{b}/*/*" for a in ("shop", "blog") for b in ("new", "old")}
