"""Base scores against a plain unigram model; the class model must predict unseen text better."""

import random
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from weft.llm import language_model
from weft.llm.frames import text_bytes

TOPICS = [[f"{a}{b}{c}" for a in first for b in "aeiou" for c in "lmnrst"] for first in ("bdfg", "hjkp", "qvwz")]


def model_of(docs, training):
    return language_model.train(docs.select(text_bytes("text").alias("text"), F.coalesce(training, F.lit(False)).alias("training")))


@pytest.mark.parametrize("looked_up", [100_000, 30])
def test_scores(spark, monkeypatch, looked_up):
    monkeypatch.setattr(language_model, "LOOKED_UP_WORDS", looked_up)
    monkeypatch.setattr(language_model, "CLUSTERED_WORDS", 20 if looked_up == 30 else language_model.CLUSTERED_WORDS)
    monkeypatch.setattr(language_model, "END", language_model.CLUSTERED_WORDS + language_model.ENDINGS)
    draw = random.Random(10)
    texts = [" ".join(draw.choices(draw.choice(TOPICS), k=draw.randrange(1, 80))) for _ in range(500)] + ["", None, "New Words new"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = model_of(docs, F.col("doc_id") % 5 > 0)
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = {r["doc_id"]: r for r in language_model.score(docs, model).collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(tokens):
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
    unseen = [rows[i] for i in range(0, 500, 5)]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_rare_words_take_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CLUSTERED_WORDS", 20)
    monkeypatch.setattr(language_model, "END", 20 + language_model.ENDINGS)
    draw = random.Random(3)
    texts = [" ".join(draw.choices(draw.choice(TOPICS), k=40)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    other = docs.withColumn("text", F.when(F.col("doc_id") < 250, F.col("text")).otherwise(F.repeat(F.lit("unseen bam "), F.lit(2_000))))
    scores = []
    for looked_up, source in ((100_000, docs), (30, docs), (100_000, other)):
        monkeypatch.setattr(language_model, "LOOKED_UP_WORDS", looked_up)
        found = language_model.score(docs, model_of(source, F.col("doc_id") < 250)).collect()
        scores.append([r["score"] for r in sorted(found, key=lambda r: r["doc_id"])])
    # neither how a word is looked up nor the texts outside training change what was learned
    assert scores[1] == pytest.approx(scores[0]) and scores[2] == pytest.approx(scores[0])


def test_odd_documents(odd_documents, no_documents):
    model = model_of(odd_documents, F.col("doc_id") != 1)
    rows = language_model.score(odd_documents, model).collect()
    assert len(rows) == odd_documents.count() and all(r["score"] < 0 for r in rows)
    assert language_model.score(no_documents, model).count() == 0
    empty = model_of(no_documents, F.col("doc_id") != 1)
    assert language_model.score(odd_documents, empty).count() == odd_documents.count()
