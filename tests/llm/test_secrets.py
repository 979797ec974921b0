"""Secret spans; all credentials here are made up for the test."""

import itertools
import os
import random
import string

import numpy as np

from weft.llm import secrets

KEY = "AKIA" + "Z9" * 8
HASH = "0123456789abcdef" * 2


def test_fixed_patterns():
    text = f"Secret : 'short' é Password=\"{HASH}\" api_key: abc=def/ghijkl {KEY} akia {'a' * 15}"
    spans = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.pattern_spans(text)]
    assert spans == [("assign", f'Password="{HASH}'), ("hex", HASH), ("assign", "api_key: abc=def/ghijkl"), ("access", KEY)]
    # the first match takes the second keyword as its value and is too short to count
    assert secrets.pattern_spans("token: secret : abcdefghijklmnop") == []


def test_plain_texts_skip_the_slow_steps(monkeypatch):
    slow = {"ASSIGN": secrets.ASSIGN, "SHAPE": secrets.SHAPE}
    for name in slow:
        monkeypatch.setattr(secrets, name, None)
    assert secrets.pattern_spans("The secret: a boat, token = 12345678901 at night") == []
    for word in ("boat", "\"Harbour,\"", "extraordinarily", "\u00e9t\u00e9."):
        quick = secrets._shape_and_role(word)
        core = word.strip('",.')
        assert slow["SHAPE"](core).lastgroup == "plain"
        assert quick == secrets.CODES["plain", sum(len(core) >= n for n in secrets.SIZES), "plain"]


def test_clean_texts_are_cut_like_others():
    for length in range(14):
        tags = [secrets.OUTSIDE] * length
        assert secrets.cuts(tags, True)[-1] == length
        pieces = [list(itertools.pairwise(secrets.cuts(tags, clean))) for clean in (True, False)]
        assert pieces[0] == pieces[1]


def test_viterbi_finds_the_best_sequence():
    draw = np.random.default_rng(1)
    tagger = secrets.SecretTagger(draw.normal(size=(len(secrets.FEATURES), 3)), draw.normal(size=(3, 3)))
    for length in (1, 2, 5):
        rows = draw.integers(len(secrets.FEATURES), size=(length, secrets.WIDTH))

        def score(tags):
            path = [secrets.OUTSIDE, *tags, secrets.OUTSIDE]
            return sum(tagger.weights[r, t].sum() for r, t in zip(rows, tags)) + sum(tagger.steps[a, b] for a, b in zip(path, path[1:]))

        assert score(tagger.tag(rows)) == max(map(score, itertools.product(range(3), repeat=length)))


def test_settled_tokens_are_outside_in_the_best_sequence():
    draw = np.random.default_rng(2)
    for _ in range(200):
        tagger = secrets.SecretTagger(draw.normal(size=(len(secrets.FEATURES), 3)) + [0, 0, 0.7], draw.normal(size=(3, 3)))
        rows = draw.integers(len(secrets.FEATURES), size=(30, secrets.WIDTH))
        tags = [secrets.OUTSIDE] * 30
        for low, high in tagger.open_runs(rows):
            tags[low:high] = tagger.tag(rows[low:high])
        assert tags == tagger.tag(rows)


def test_every_text_is_learnt_from(spark, monkeypatch):
    docs = spark.range(4_000).selectExpr("id AS doc_id", "'1 2 3 4' AS text")  # nothing to make keys of
    learnt = []
    monkeypatch.setattr(secrets, "fit_tagger", lambda examples: learnt.extend(examples) or secrets.SecretTagger())
    secrets.learn_tagger(docs)
    assert [(len(tags), n) for _, tags, n in learnt] == [(4, 4_000)]


def test_model_adds_what_the_patterns_miss(spark):
    draw = random.Random(7)
    code = lambda letters, n: "".join(draw.choices(letters, k=n))
    rows = []
    for i in range(400):
        words = draw.choices("the boat came into harbour at night".split(), k=30)
        words.insert(draw.randrange(30), [f"password={code('0123456789abcdef', 18)}", "AKIA" + code("ABCDEF0123456789", 16),
                                          "10.0.0." + code("123", 2), "room 12"][i % 4])
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = secrets.learn_tagger(docs)
    unseen = "the boat ASIA" + "Q7" * 8 + " came at 10 from 10.0.0.1 into harbour"
    assert [(secrets.KINDS[k], unseen[a:b]) for a, k, b in tagger.spans(unseen)] == [("model", "ASIA" + "Q7" * 8)]
    assert secrets.redact(f"at password={HASH} night", tagger) == "at [secret] night"


def test_model_finds_secrets_of_letters_alone(spark):
    draw = random.Random(8)
    code = lambda: "".join(draw.choice("abcdefghijklmnop") + draw.choice("ABCDEFGHIJKLMNOP") for _ in range(draw.randrange(6, 18)))
    rows = []
    for i in range(400):
        words = draw.choices("the boat came into harbour at night with McGregor and extraordinarily heavy credentials".split(), k=30)
        words.insert(draw.randrange(30), [f"password: {code()}", f"secret: {code()}", "room 12", "late"][i % 4])
        rows.append((i, " ".join(words)))
    tagger = secrets.learn_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    for unseen in ("credential: AbcdEfghIjklMnop", "passphrase CorrectHorseBatteryStaple"):
        assert "".join(secrets.redact(f"the boat came {unseen} into harbour", tagger).split("[secret]")) == "the boat came  into harbour"
    clean = "the extraordinarily heavy boat of McGregor came into harbour"
    assert secrets.redact(clean, tagger) == clean


def test_made_up_keys_in_real_documents(spark):
    """Ten kinds of keys that no fixed pattern matches, all made up, put into documents; and documents without any."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    tagger = secrets.learn_tagger(docs)
    draw, known = random.Random(5), string.ascii_letters + string.digits
    code = lambda n, letters=known: "".join(draw.choices(letters, k=n))
    kinds = [lambda: "sk_live_" + code(24), lambda: "ghp_" + code(36), lambda: "AIza" + code(35), lambda: f"xoxb-{code(11, string.digits)}-{code(24)}",
             lambda: f"eyJ{code(30)}.{code(40)}.{code(40)}", lambda: "auth_key=" + code(16), lambda: "credential: " + code(16, string.ascii_letters),
             lambda: "passphrase CorrectHorseBatteryStaple", lambda: code(43) + "=", lambda: "-".join(code(5, "ABCDEFGHJK23456789") for _ in range(5))]
    texts = [r[0] for r in docs.where("length(text) > 100").select("text").orderBy("doc_id").collect()]
    for make in kinds:
        found = 0
        for text in texts[:100]:
            words, key = text.split(" ")[:40], make()
            start = len(" ".join(words[:20])) + 1
            spans = tagger.spans(" ".join([*words[:20], key, *words[20:]]))
            found += any(a < start + len(key) <= b for a, _, b in spans)
        assert found >= 90, make()
    assert sum(any(k == 3 for _, k, _ in tagger.spans(text)) for text in texts) <= len(texts) / 1000


def test_odd_documents(spark, odd_documents, no_documents):
    tagger = secrets.learn_tagger(odd_documents)
    found = secrets.find_secrets(odd_documents, tagger).collect()
    assert len(found) == odd_documents.count() and not any(r["spans"] for r in found)
    assert secrets.find_secrets(no_documents, secrets.learn_tagger(no_documents)).count() == 0
    assert secrets.redact_stage(spark, odd_documents, "").columns == odd_documents.columns
