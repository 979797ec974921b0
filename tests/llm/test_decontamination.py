"""Benchmark leaks planted in made-up documents."""

import random

from weft.llm import decontamination


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_length():
    draw = random.Random(8)
    for _ in range(300):
        a, b = (draw.choices([b"a", b"b", b"c"], k=draw.randrange(20)) for _ in range(2))
        assert decontamination.common_length(a, b) == longest_common(a, b)


def test_copies_and_paraphrases_are_found_and_clean_documents_left(spark, monkeypatch):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=6))
    common = [word() for _ in range(40)]
    prose = lambda n: [draw.choice(common) if draw.random() < 0.5 else word() for _ in range(n)]
    passages = [prose(draw.randrange(12, 60)) for _ in range(50)]
    benchmark = [(i, " ".join(p).capitalize() + ".") for i, p in enumerate(passages)] + [(90, None), (91, "?!")]
    docs, truth = [], set()
    for i in range(300):
        words = prose(draw.randrange(5, 400))
        if i % 3 == 0:
            leak = list(draw.choice(passages))
            truth.add((i, passages.index(leak)))
            if i % 2:  # a paraphrase that keeps its end
                for at in range(0, len(leak) - 6, 6):
                    leak[at] = word()
            cut = draw.randrange(len(words))
            words[cut:cut] = [w.upper() for w in leak]
        docs.append((i, ", ".join(words)))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    for at_once in (2_000, 20):  # one block of passages, and several
        monkeypatch.setattr(decontamination, "PASSAGES_AT_ONCE", at_once)
        found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()}
        assert found == truth


def test_odd_documents(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, "the last boat came in and the lamps along the quay went out")], "item_id long, text string")
    found = decontamination.find_leaks(odd_documents, benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 5, 5]
    assert decontamination.find_leaks(no_documents, benchmark).count() == 0
    assert decontamination.find_leaks(odd_documents, benchmark.where("false")).count() == 0
