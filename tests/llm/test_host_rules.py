"""Rule counts against plain Python, and host verdicts."""

import random
import re
from collections import Counter

from weft.llm import host_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts(spark, odd_documents):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a ", "b ", "cé ", "\n", "a b c d\n", " \t", "#", "🙂|", " "], k=draw.randrange(60)))
             for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frame in (docs, odd_documents.select("doc_id", "text")):
        expected = {r["doc_id"]: plain_counts(r["text"]) for r in frame.collect()}
        for row in host_rules.measure(frame).collect():
            assert tuple(row)[1:] == expected[row["doc_id"]]


def test_small_hosts_are_shrunk_and_bad_hosts_rejected(spark):
    rows = [(host, 100 if i < good else 1, 0) for host, good, n in (("bad", 5, 100), ("fine", 95, 100), ("small", 0, 1), (None, 9, 10))
            for i in range(n)]
    judged = host_rules.judge(spark.createDataFrame(rows, "source string, n_words long, n_repeat_words long"))
    rates = {r["source"]: r["host_failure_rate"] for r in judged.collect()}
    assert rates["bad"] > 0.8 and rates["fine"] < 0.1 and 0.4 < rates["small"] < 1 and rates[None] < 0.4
    assert {r["source"] for r in judged.where("kept").collect()} == {"fine", None}
    assert judged.count() == len(rows)


def test_empty_table(no_documents):
    assert host_rules.judge(host_rules.measure(no_documents.select("doc_id", "source", "text"))).count() == 0
