"""Toxicity on held-out made-up texts; the harsh words in them are invented for these tests."""

import random

import numpy as np

from weft.llm import toxicity

PLAIN = ["".join(random.Random(i).choices("aeioulnrstmd", k=random.Random(i).randrange(2, 9))) for i in range(800)]
HARSH = ["grobblik", "snivverous", "wretchfang", "plonkeroo"]


def texts(seed, count):
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words, toxic = draw.choices(PLAIN, k=draw.randrange(30, 300)), i % 5 == 0
        for _ in range(toxic * draw.randrange(2, 5)):
            words[draw.randrange(len(words))] = draw.choice(HARSH).capitalize()
        rows.append((seed * 10_000 + i, " ".join(words), int(toxic)))
    return rows


def test_finds_unseen_toxic_texts(spark):
    docs = spark.createDataFrame(texts(1, 500) + texts(2, 300), "doc_id long, text string, toxic int")
    model = toxicity.learn(docs, docs.where("doc_id < 20000").select("doc_id", "toxic"))
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs.repartition(3), model).collect()}
    unseen = [(rows[i]["predicted"], label) for i, _, label in texts(2, 300)]
    assert np.mean([p for p, label in unseen if label]) > 0.95 and np.mean([p for p, label in unseen if not label]) < 0.03


def test_telling_runs_cover_every_text():
    # runs 0 and 1 share their texts, run 3 is common in ordinary texts
    texts = [[0, 1, 3]] * 5 + [[2, 3]] * 4 + [[3]] * 6
    assert toxicity.telling_runs(texts, np.array([1, 1, 1, -2.0]), cover=1, least=2) == [0, 2]
    assert toxicity.telling_runs([], np.zeros(0)) == []


def test_odd_documents(spark, odd_documents, no_documents):
    for labels in ([(1, 1), (2, 0), (3, None), (7, 0)], [(1, 0)], [(1, 1)], []):
        model = toxicity.learn(odd_documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        rows = toxicity.score_toxicity(odd_documents, model).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.score_toxicity(no_documents, model).count() == 0
