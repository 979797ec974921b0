"""Request enrichment with made-up transports: retries, failure, parsing."""

import json
import os
from uuid import uuid4

import pytest

from weft.sources.remote import FetchFailed, fetch_json


def _requests(spark):
    return spark.createDataFrame(
        [(1, "GET", "https://example.invalid/a?x=1", None), (2, "POST", "https://example.invalid/b", '{"v": 2}'),
         (3, "GET", "https://example.invalid/flaky", None)],
        "request_id long, method string, url string, body string")


def flaky_service():
    """Made-up service: /flaky fails on the first call of each task, /broken always fails."""
    seen = set()

    def call(method, url, body):
        if url.endswith("/broken"):
            return 503, "unavailable"
        if url.endswith("/flaky") and url not in seen:
            seen.add(url)
            return 500, "try again"
        return 200, json.dumps({"method": method, "n": len(url), "body": json.loads(body) if body else None})
    return call


def test_enriches_and_retries(spark):
    out = fetch_json(_requests(spark), "method string, n int, body struct<v: int>",
                     make_transport=flaky_service).orderBy("request_id").collect()
    assert [r["status"] for r in out] == [200, 200, 200]
    assert [r["attempts"] for r in out] == [1, 1, 2]
    assert out[0]["data"]["method"] == "GET" and out[0]["data"]["body"] is None
    assert out[1]["data"]["body"]["v"] == 2


def test_fails_on_other_status(spark):
    reqs = _requests(spark).unionByName(spark.createDataFrame(
        [(4, "GET", "https://example.invalid/broken", None)], "request_id long, method string, url string, body string"))
    with pytest.raises(FetchFailed, match="1 requests"):
        fetch_json(reqs, make_transport=flaky_service)


def test_a_rerun_goes_on_from_the_ledger(spark, tmp_path):
    """Made-up service that has mended itself between two runs, and odd requests: repeated, without id, cut-off answers."""
    calls, ledger = str(tmp_path / "calls"), str(tmp_path / "ledger")
    os.mkdir(calls)

    def service(working):
        def make():
            def call(method, url, body, headers):
                with open(f"{calls}/{uuid4().hex}", "w") as log:
                    log.write(f"{headers['key']} {url}")
                if not working and url in ("cut", "down"):
                    return (200, '{"n": 1') if url == "cut" else (0, None)
                return 200, '{"n": 2}'
            return call
        return make

    def sent():
        return sorted(open(f"{calls}/{name}").read() for name in os.listdir(calls))

    rows = [(1, "POST", "fine", "{}", {"key": "a"}), (1, "POST", "fine", "{}", {"key": "a"}), (None, "GET", "fine", None, {"key": "a"}),
            (2, "POST", "cut", None, {"key": "a"}), (3, "GET", "down", None, {"key": "a"})]
    requests = spark.createDataFrame(rows, "request_id long, method string, url string, body string, headers map<string,string>")
    kept = fetch_json(requests, "n int", service(False), ledger=ledger, keep_failed=True).collect()
    assert sorted((r["url"], r["error"], r["data"] and r["data"]["n"]) for r in kept if r["url"] != "fine") == [
        ("cut", "no JSON", None), ("down", "no answer", None)]
    assert len(kept) == 5 and sent() == ["a cut", "a down", "a down", "a fine", "a fine"]
    again = fetch_json(requests, "n int", service(True), ledger=ledger)
    assert [r["data"]["n"] for r in again.collect()] == [2] * 5
    assert sent() == sorted(["a cut", "a down", "a down", "a fine", "a fine"] + ["a cut", "a down"])
    assert fetch_json(requests.where("false"), "n int", service(True)).count() == 0
