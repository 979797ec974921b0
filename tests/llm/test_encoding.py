"""Exact ids and decoded texts, against the tokenizers library."""

import gc
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from weft.llm.bpe import PrefixEncoder, default_tokenizer, encode_documents


@pytest.fixture(scope="module")
def both():
    with open(default_tokenizer(), encoding="utf-8") as file:
        spec = file.read()
    return PrefixEncoder(spec), Tokenizer.from_str(spec)


def same(both, text):
    encoder, library = both
    expected, ids = library.encode(text, add_special_tokens=False).ids, encoder.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
    assert encoder.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_random_text_encodes_as_the_library_does(both):
    draw = random.Random(3)
    pieces = [*"aaabbthein  '\n\t.,!<|>/w", "ing", "tion", "Σς", "é", "é", "İ", "ß", "中", "🙂", "½", "\x1c", "\x85", " ", "'re",
              "<|endoftext|>", "<|startoftext|>", "</w>"]
    for _ in range(3_000):
        same(both, "".join(draw.choice(pieces) for _ in range(draw.randrange(30))))


def test_long_runs(both):
    for text in ("a" * 3_001, "=" * 999, "ha" * 500, "word " * 2_000):
        same(both, text)


def test_odd_documents(both, odd_documents, no_documents):
    rows = encode_documents(odd_documents, default_tokenizer(), decode=True).collect()
    assert len(rows) == odd_documents.count()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_documents.collect()}
    for row in rows:
        assert bytes(row["token_ids"]) == both[0].encode(texts[row["doc_id"]])
    assert encode_documents(no_documents, default_tokenizer()).count() == 0


def test_workers_keep_no_encoder(spark, odd_documents):
    encode_documents(odd_documents, default_tokenizer()).collect()

    def left(batches):
        yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "PrefixEncoder" for x in gc.get_objects())]})

    assert [r["n"] for r in spark.range(0, 8, 1, 8).mapInArrow(left, "n long").collect()] == [0] * 8
