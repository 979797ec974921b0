"""The filter audit against filters applied one after the other, on small made-up texts."""

import random
from itertools import permutations

from weft.llm.filter_audit import audit_filters, document_failures, shapley_values

FAILS = {"A": lambda t, w: len(w) < 100, "B": lambda t, w: 100 * len(set(w)) < 80 * len(w),
         "C": lambda t, w: 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t), "D": lambda t, w: any(c in "#$%&*|" for c in t)}


def brute_force(rows, labels):
    """Every order of filters run over the rows: (part, order, step) to counts."""
    failed = {}
    for i, (doc, text, lang) in enumerate(rows):
        words = (text or "").translate(str.maketrans("\t\n\x0b\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        failed[i] = {f for f, test in FAILS.items() if test(text or "", words)}
        if doc is not None and any(o is not None and o < doc and (t or "") == (text or "") for o, t, _ in rows):
            failed[i].add("E")
    out = {}
    for part in {lang or "" for _, _, lang in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                total[f] += len(gone)
                left = [i for i in left if f not in failed[i]]
                marks = [labels.get(rows[i][0], (0, 0)) for i in gone]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failed[i] for i in mine) - len(gone), sum(failed[i] == {f} for i in mine),
                    sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(total[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def found(spark, rows, labels):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    return {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(document_failures(docs, marks)).collect()}


def test_equals_filters_run_one_by_one(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "é" * 50 + " ÀÉ", "no break " * 120]
    for _ in range(40):
        words = [draw.choice(("tide", "Quay", "LAMP")) + str(draw.randrange(400)) for _ in range(draw.randrange(20, 300))]
        texts.append(" ".join(words) + draw.choice(("", "", " #1")))
    rows = [(i, draw.choice(texts), draw.choice(("en", "de", None))) for i in range(150)]
    rows += [rows[5], (None, rows[5][1], "en"), (None, "alone", ""), (5, "another text", "en")]
    labels = {i: (draw.choice((0, 1, None)), draw.choice((0, 1))) for i in range(0, 170, 2)}
    assert found(spark, rows, labels) == brute_force(rows, labels)


def test_odd_documents(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = audit_filters(document_failures(odd_documents, labels)).collect()
    assert len(rows) == 4 * 600 and {r["part"] for r in rows} == {"", "en", "de", "fr"}
    assert audit_filters(document_failures(no_documents, labels)).count() == 0


def test_shapley_values_of_a_known_game():
    # three glove owners, two with a left and one with the right glove: a pair is worth 6
    worth = [6 * int(bool(c & 3) and bool(c & 4)) for c in range(8)]
    assert shapley_values(worth) == [1, 1, 4]
