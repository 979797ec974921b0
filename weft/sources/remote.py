"""Enrich a table of HTTP requests with the JSON body each call returns.

Requests are rows (``request_id``, ``method``, ``url``, ``body`` and, if the service needs them, ``headers``); the
calls run inside the tasks (``mapInPandas``), each task reusing one transport for its rows, so the number of
concurrent connections is the number of running tasks. Every outcome goes into a ledger, a Parquet folder that
all executors see. A request with an answer in the ledger is never sent again, so after a failed
run the next one sends only what still has none.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable
from uuid import uuid4

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ..session import work_dir

# A transport takes (method, url, body), and the headers where requests have them, and returns (status, response text).
Transport = Callable[..., tuple[int, str | None]]
OUTCOMES = "call string, status int, response string, attempts int, error string"


class FetchFailed(RuntimeError):
    pass


def http_transport(timeout: float = 30.0) -> Transport:
    """Plain HTTP(S) with the standard library; JSON bodies are sent as ``application/json``."""
    def call(method: str, url: str, body: str | None, headers: dict[str, str] | None = None) -> tuple[int, str]:
        data = body.encode("utf-8") if body is not None else None
        sent = {"Content-Type": "application/json"} if data else {}
        req = urllib.request.Request(url, data=data, method=method.upper(), headers=sent | (headers or {}))
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError) as err:
            return 0, str(err)
    return call


def _fault(status: int, text: str | None) -> str | None:
    """What is wrong with an answer; None for status 200 with a JSON body."""
    if status != 200:
        return f"status {status}" if status else "no answer"
    try:
        json.loads(text or "")
    except (ValueError, RecursionError):
        return "no JSON"
    return None


def _caller(make_transport: Callable[[], Transport], retries: int):
    def run(batches):
        transport = make_transport()
        for pdf in batches:
            out = []
            for call, method, url, body, *headers in pdf.itertuples(index=False, name=None):
                body = None if pd.isna(body) else body
                headers = [dict(h or {}) for h in headers]
                for attempt in range(1, 2 + (retries if method == "GET" else 0)):  # a repeated POST could act twice
                    status, text = transport(method, url, body, *headers)
                    error = _fault(status, text)
                    if error is None:
                        break
                out.append((call, status, text, attempt, error))
            yield pd.DataFrame(out, columns=["call", "status", "response", "attempts", "error"])
    return run


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{OUTCOMES}, run string"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def fetch_json(requests: DataFrame, body_schema: StructType | DataType | str | None = None,
               make_transport: Callable[[], Transport] = http_transport, retries: int = 1,
               ledger: str | None = None, keep_failed: bool = False) -> DataFrame:
    """Each request row with ``status``, ``response`` (the raw body), ``attempts``, ``error`` and, given ``body_schema``,
    ``data`` (the body parsed from JSON).

    A call fails on a status other than 200, without an answer (status 0), or when the body isn't JSON. Failed GET calls are
    retried ``retries`` times; others are sent once. If calls still fail, ``FetchFailed`` names how many and one example;
    with ``keep_failed`` their rows are returned instead, with ``error`` set and no ``data``.

    ``ledger`` is the folder of outcomes to go on from; without one, a new folder is used. Equal request rows count as
    one request. Run one fetch at a time on a ledger. ``make_transport`` is called once per task and must be picklable.
    """
    spark, run = requests.sparkSession, uuid4().hex
    ledger = ledger or work_dir(spark, "responses")
    sent = [F.col("method"), F.col("url"), F.col("body").cast("string").alias("body")]
    identity = F.to_json(F.struct(F.col("request_id"), *sent), {"ignoreNullFields": "false"})
    requests = requests.withColumn("call", F.sha2(identity, 256))
    headers = [F.col("headers")] if "headers" in requests.columns else []
    answered = _read_ledger(spark, ledger).where("error IS NULL").select("call")
    open_calls = requests.select("call", *sent, *headers).dropDuplicates(["call"]).join(answered, "call", "left_anti")
    (open_calls.mapInPandas(_caller(make_transport, retries), OUTCOMES).withColumn("run", F.lit(run))
     .write.mode("append").parquet(ledger))

    outcomes = _read_ledger(spark, ledger).where((F.col("run") == run) | F.col("error").isNull()).drop("run")
    enriched = requests.join(outcomes, "call", "left").drop("call")
    if not keep_failed:
        failed = enriched.where("error IS NOT NULL")
        bad = failed.agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("request_id", "error", F.left("response", F.lit(200)))).alias("first")).first()
        if bad["n"]:
            raise FetchFailed("{} requests failed; request {} got {}: {}".format(bad["n"], *bad["first"]))
    if body_schema is not None:
        enriched = enriched.withColumn("data", F.when(F.col("error").isNull(), F.from_json("response", body_schema)))
    return enriched
