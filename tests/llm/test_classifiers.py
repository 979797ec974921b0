"""Language and quality on held-out made-up texts, and their odd cases."""

import random

import numpy as np

from weft.llm import language, quality

WORDS = {"en": "the and with that from this there would about which house water".split(),
         "de": "der und nicht ein auch werden schön über haus wasser noch für".split(),
         "fr": "le les avec être pour dans une maison où déjà après vous".split()}


def texts(seed, count):
    draw = random.Random(seed)
    return [(i, " ".join(draw.choices(WORDS[lang], k=draw.randrange(5, 60))), lang)
            for i in range(count) for lang in [draw.choice(list(WORDS))]]


def test_languages_of_unseen_texts(spark):
    model = language.fit(spark.createDataFrame(texts(1, 300), "doc_id long, text string, lang string"))
    unseen = texts(2, 200)
    assert np.mean([model.predict(t)[0] == lang for _, t, lang in unseen]) > 0.97


def test_codewords_differ():
    for classes in (2, 4, 7, 30):
        codes = language.codewords(classes)
        assert len({tuple(row) for row in codes}) == classes


def test_languages_of_odd_documents(odd_documents, no_documents):
    model = language.fit(odd_documents)
    found = {r["doc_id"]: r for r in language.identify(odd_documents, model).collect()}
    assert {i for i, r in found.items() if r["lang_pred"] == "und"} == {2, 3, 4, 6}
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language.identify(no_documents, model).count() == 0
    assert language.fit(no_documents).predict("text") == ("und", 0.0, False)


def test_quality_ranks_unseen_texts(spark):
    draw = random.Random(4)

    def text(good):
        words = draw.choices(WORDS["en"] + [str(draw.random()) for _ in range(40)] * good, k=draw.randrange(20, 200))
        return " ".join(words if good else [w.upper() + "!!" for w in words])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    described = quality.describe(docs).cache()
    ranking = quality.learn(described, docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = {r["doc_id"]: r["s"] for r in described.select("doc_id", ranking.score("features").alias("s")).collect()}
    assert np.mean([(scores[i] >= quality.KEEP_AT) == label for i, _, label in rows[200:]]) > 0.97


def test_quality_of_odd_documents(spark, odd_documents, no_documents):
    described = quality.describe(odd_documents)
    for labels in ([(1, 1), (2, 0), (3, None), (7, 0)], []):
        ranking = quality.learn(described, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r["s"] for r in described.select(ranking.score("features").alias("s")).collect()]
        assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality.describe(no_documents).count() == 0
