"""URL rules against a direct search, and WARC archives read back."""

import base64
import hashlib

from tarmac.llm.url_filter import Rule, judge_urls
from tarmac.llm.warc import assemble_captures, read_records, write_archives
from tarmac.session import new_folder

from .rows import PAGES

RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("allow", "example.org", "/es/ok"), Rule("block", "com", "/de/")]


def test_longest_rule_decides(spark):
    hosts = ["example.org", "a.example.org", "notexample.org", "x.com", "COM", "spam-farm.net", "net", ""]
    paths = ["", "/", "/es/", "/es/ok/1?q=/de/", "/de/x#y", "/de"]
    urls = [None, "", "no scheme", *[f"http://{h}{p}" for h in hosts for p in paths]]
    pages = spark.createDataFrame([(i, url, None, "mine") for i, url in enumerate(urls)], PAGES + ", rule string")
    for row in judge_urls(pages, RULES, ["spam"]).collect():
        rest = (row.url or "").partition("://")[2]
        host = rest.split("/")[0].lower()
        path = rest[len(host) :].split("?")[0].split("#")[0]
        fits = [r for r in RULES if host and (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        want = (best.host + best.path, best.verdict) if best else (None, "block" if "spam" in host else "allow")
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *want), row.url


def test_archives_give_pages_back(spark):
    payloads = ["<p>one</p>", None, "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "<p>one</p>", "", "x" * 300_000, "<p>one</p>"]
    urls = ["http://a.example/", None, "http://b.example/\r\nx", "", "u", "u", "u"]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate(zip(urls, payloads))], PAGES)
    folder = new_folder(spark, "test-warc")
    write_archives(pages, folder)
    captures = {}
    for row in assemble_captures(read_records(spark, folder)).collect():
        fields = dict(line.split(": ") for line in row.metadata.fields.strip().split("\r\n"))
        assert row.request.fields.startswith("GET ")
        captures[int(fields["page-id"])] = (row.type, int(fields["first-page-id"]), row.payload_bytes, row.payload_digest, bytes(row.payload))
    want = {}
    for i, payload in enumerate(payloads):
        data = (payload or "").encode()
        first = min(j for j, other in enumerate(payloads) if (other or "") == (payload or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[i] = ("response" if first == i else "revisit", first, len(data), digest, data if first == i else b"")
    assert captures == want
