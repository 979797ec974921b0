"""URL verdicts against a plain matcher, and the archive round trip."""

import gzip
import io
import random
from base64 import b32encode
from fnmatch import fnmatchcase
from hashlib import sha1

import pytest

from weft.llm import archives
from weft.llm.url_filter import GlobSet, Rule, UrlJudge, judge_urls


def test_globs_match_as_a_plain_matcher_does():
    draw = random.Random(6)
    patterns = ["".join(draw.choices("ab*", k=draw.randrange(1, 12))) for _ in range(60)]
    texts = ["".join(draw.choices("ab", k=draw.randrange(15))) for _ in range(200)]
    found = GlobSet([p.encode() for p in patterns]).match([t.encode() for t in texts])
    assert found.tolist() == [[fnmatchcase(t, p) for p in patterns] for t in texts]


def test_url_rules(spark):
    urls = ["https://WWW.Example.net/en/1?x#y", "http://example.net/fr/", "http://notexample.com/de/1", "http://a.example.com/de/",
            "http://x.org/fr/é", "http://x.org/en/", "http://net", "http://internet/", "no scheme", None, "http://ads-1.org/",
            "http://x.org/p.net/en/", "http://net?x=://a.org/fr/"]
    judge = UrlJudge([Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
                      Rule("allow", "org", "/fr/")])
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), judge).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/", *[None] * 8]
    assert [r["verdict"] for r in rows] == ["allow", "block", "allow", "block", *["allow"] * 6, "block", "allow", "allow"]
    assert (rows[0]["host"], rows[0]["path"]) == ("www.example.net", "/en/1") and rows[8]["host"] == rows[9]["path"] == ""
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), judge).count() == 0


def arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length",
              2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    block = f"{version} 0 test\n{fields}\n".encode()
    more = " 200 - - 0 f" if version == 2 else ""
    parts = [b"filedesc://t 0.0.0.0 20200101000000 text/plain %d\n" % len(block), block]
    for url, date, content in records:
        parts.append(f"{url} 192.0.2.1 {date} text/html{more} {len(content)}\n".encode() + content + b"\n")
    return b"".join(parts)


HTTP = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"


def test_arc_records():
    for version in (1, 2):
        data = arc(version, [("http://a b/", "20200102", HTTP + b"x\n\ny"), ("dns:a", "2020", b""), ("http://c/", "2021", HTTP + b"long")])
        records = list(archives.read_arc(gzip.compress(data)))
        assert [(r.uri, r.header, r.payload, r.truncated) for r in records] == [
            ("http://a b/", HTTP, b"x\n\ny", False), ("dns:a", b"", b"", False), ("http://c/", HTTP, b"long", False)]
        assert list(archives.read_arc(data[:-3]))[-1][4:] == (b"lo", True)
    assert list(archives.read_arc(b"")) == []
    with pytest.raises(ValueError):
        list(archives.read_arc(b"not an archive"))


def test_warc_record_reads_back():
    record = archives.ArcRecord("http://a/", "20200102030405", "text/html", HTTP, b"body\r\n\r\n", False)
    (fields, block), (revisit, short) = archives.read_warc(io.BytesIO(
        archives.warc_record(record, None) + archives.warc_record(record, ("http://b/", "2019"))))
    assert block == HTTP + b"body\r\n\r\n" and fields["WARC-Date"] == "2020-01-02T03:04:05Z" and fields["WARC-Type"] == "response"
    assert short == HTTP and revisit["WARC-Refers-To-Date"] == "2019-01-01T00:00:00Z" and revisit["WARC-Type"] == "revisit"


def test_conversion_keeps_every_record_and_each_payload_once(spark):
    bodies = [b"same", b"", b"other", b"same", b"same", b"", "é".encode()]
    records = [(f"http://x/{i}", "20200101000000", HTTP + body) for i, body in enumerate(bodies)]
    files = spark.createDataFrame([(arc(1, records[:4]),), (arc(2, records[4:]),), (None,), (b"",)], "content binary")
    rows = {r["uri"]: r for r in archives.read_archives(archives.convert(files)).collect()}
    first = {body: f"http://x/{bodies.index(body)}" for body in bodies}
    assert len(rows) == len(bodies)
    for (uri, _, _), body in zip(records, bodies):
        assert rows[uri]["payload_digest"] == b32encode(sha1(body).digest()).decode() and rows[uri]["payload_bytes"] == len(body)
        assert (rows[uri]["record_type"], rows[uri]["refers_to"]) == (
            ("response", None) if first[body] == uri else ("revisit", first[body]))
    kept = archives.read_archives(archives.convert(files, least_bytes=1)).where("record_type = 'response'").count()
    assert kept == len(set(bodies)) + 1
    assert archives.read_archives(archives.convert(files.where("false"))).count() == 0
