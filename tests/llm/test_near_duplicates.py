"""Fingerprints against a plain computation, and groups against all pairs of fingerprints."""

import random

import numpy as np
from xxhash import xxh64_intdigest

from weft.llm import simhash


def plain_fingerprint(text, k=3):
    words = text.lower().split()
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(values, max_bits):
    """Lowest position reachable over all close pairs, by brute force."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_bits and root[i] > root[j]:
                    root[i], changed = root[j], True
    return root


def test_fingerprint():
    for text in ("", "one", "one two", "one two three", "A a B b " * 40, "x y z " + "q" * 5_000):
        assert simhash.fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text)


def test_trie_walk_links_what_all_pairs_link(monkeypatch):
    monkeypatch.setattr(simhash, "NODE_PAIRS_AT_ONCE", 50)
    draw = random.Random(1)
    for bits in (0, 1, 3, 5):
        centres = [draw.getrandbits(64) & (1 << 48) - 1 for _ in range(6)]
        values = sorted({(c ^ sum(1 << draw.randrange(48) for _ in range(draw.randrange(6)))) % (1 << 48)
                         for c in centres for _ in range(25)})
        root = simhash.link_close(np.array(values, np.uint64), 16, bits)
        assert root.tolist() == groups_of(values, bits)


def test_joined_groups_over_all_blocks(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(40)]
    for value in list(values):  # chains whose ends differ in more bits than the budget
        for _ in range(4):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.append(value)
    values = list(dict.fromkeys(values))
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.close_links(spark.createDataFrame(rows, "fingerprint long, node long"), 3)
    found = {r["id"]: r["root"] for r in simhash.connect(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == groups_of(values, 3)


def test_chain_connects_to_its_lowest_id(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (5, 5)], "a long, b long")
    found = {r["id"]: r["root"] for r in simhash.connect(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_odd_documents(spark, odd_documents, no_documents):
    found = {r["id"]: (r["fingerprint"], r["component"]) for r in simhash.near_duplicates(odd_documents).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6, 7}
    assert found[5] == found[1] and found[1][1] == 1
    assert found[2] == found[3] == found[4] == (0, 2)
    assert simhash.near_duplicates(no_documents).count() == 0
    kept = simhash.deduplicate_stage(spark, odd_documents, "")
    assert kept.columns == odd_documents.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 2, 6, 7, None]
