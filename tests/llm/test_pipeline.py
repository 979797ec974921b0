"""The corpus pipeline from end to end, and its language stage on a language that it was never shown."""

import random

import numpy as np

import corpus_pipeline
from weft.llm import language

from .test_classifiers import WORDS, texts

UNKNOWN = "kaikki ihmiset syntyvät vapaina tasavertaisina arvoltaan oikeuksiltaan heille annettu järki omatunto".split()


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_language_stage_lets_the_decoder_decide(spark):
    draw = random.Random(6)
    foreign = [(5_000 + i, " ".join(draw.choices(UNKNOWN, k=40)), None) for i in range(100)]
    known = [(i, " ".join(draw.choices(WORDS[lang], k=40)), lang) for i in range(600) for lang in [draw.choice(list(WORDS))]]
    unlabelled = [(2_000 + i, t, None) for i, t, _ in known[:200]]
    kept = {r["doc_id"] for r in language.identified_stage(spark, documents(spark, known + unlabelled + foreign), "").collect()}
    assert np.mean([i in kept for i, *_ in known + unlabelled]) >= 0.99
    assert np.mean([i in kept for i, *_ in foreign]) < 0.1


def test_language_stage_without_labels(spark):
    rows = [(i, t, None) for i, t, _ in texts(3, 30)] + [(100, None, None), (101, "12 !", None), (None, "ein Satz", None)]
    for lang in (None, "en"):
        docs = documents(spark, [(i, t, lang) for i, t, _ in rows])
        assert language.identified_stage(spark, docs, "").count() == 31


def test_pipeline_keeps_an_unlabelled_corpus(spark, tmp_path):
    leaked = "the lamp keeper counted seven boats before the storm reached the outer wall of the harbour that evening"
    rows = [(i, f"{t} number {i}", None) for i, t, _ in texts(8, 40)]
    rows += [(50, rows[3][1], None), (51, "??", None), (52, rows[4][1] + " " + leaked, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(40)) <= set(found) and 50 not in found and 51 not in found
    assert 52 not in found or leaked not in str(found[52])
