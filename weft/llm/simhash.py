"""Near-duplicate groups: SimHash fingerprints joined by walking binary tries in pairs.

Two fingerprints within ``max_bits`` differing bits agree fully on one of ``max_bits + 1`` blocks
of bits. Each fingerprint is therefore rotated once per block to put that block in front, and
fingerprints with equal front blocks meet in one sorted run, which is a binary trie. The join
walks pairs of trie nodes from the top, adds up the bits in which the two branches differ, and
drops a pair as soon as the sum exceeds the budget. Within a run only a spanning forest of the
links leaves the task, so a large group of near copies never emits all its pairs, and no link is
lost. Equal fingerprints are one trie leaf, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..sources.tables import read_table
from .frames import text_bytes, written

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 15
NODE_PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: a bit is set when over half the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    total = len(runs[-1])
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*runs)) if len(runs) > 1 else runs[0], repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, ">u8", min(HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row whose id is not null; repeated rows stay repeated."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    rows = docs.where(F.col(id_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), text_bytes(text_column).alias("text")).mapInArrow(
        scan, "id long, fingerprint long")


class Forest:
    """Groups of positions 0 to ``size`` - 1; every group is named by its lowest position."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def link_close(values: np.ndarray, front_bits: int, max_bits: int) -> np.ndarray:
    """For sorted distinct 64-bit ``values``, the lowest position linked to each one.

    Values are linked when their first ``front_bits`` bits are equal and at most ``max_bits`` of
    the others differ. Node pairs wait on a stack in blocks, so memory is bounded whatever the
    run's size.
    """
    forest = Forest(len(values))
    if len(values) < 2:
        return forest.root
    fronts = values >> np.uint64(64 - front_bits)
    starts = np.flatnonzero(np.r_[True, fronts[1:] != fronts[:-1]])
    ends = np.r_[starts[1:], len(values)]
    # A node is a range of positions with an equal beginning; columns: both ranges, bits differing so far.
    stack = [(front_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    ones_before: dict[int, np.ndarray] = {}
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, differing = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        close = (x != y) & (np.bitwise_count(values[x] ^ values[y]) <= max_bits)
        forest.link(x[close], y[close])
        pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > NODE_PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        if depth not in ones_before:
            bits = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones_before[depth] = np.r_[0, np.cumsum(bits, dtype=np.int64)]
        ones = ones_before[depth]
        a, a_end, b, b_end, differing = pairs
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        itself = a == b
        below = np.concatenate([np.stack([a, a_mid, b, b_mid, differing]),
                                np.stack([a_mid, a_end, b_mid, b_end, differing]),
                                np.stack([a, a_mid, b_mid, b_end, differing + 1]),
                                np.stack([a_mid, a_end, b, b_mid, differing + 1])[:, ~itself]], axis=1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)]
        stack.append((depth + 1, below))
    return forest.root


def close_links(values: DataFrame, max_bits: int) -> DataFrame:
    """``(a, b)`` node ids that connect all fingerprints within ``max_bits`` bits of each other.

    ``values`` is ``(fingerprint, node)`` with distinct fingerprints.
    """
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    front = min(b - a for a, b in zip(edges, edges[1:]))
    turned = [F.struct(F.lit(i).alias("block"), (F.shiftleft("fingerprint", at).bitwiseOR(
        F.shiftrightunsigned("fingerprint", 64 - at)) if at else F.col("fingerprint")).alias("value"))
        for i, at in enumerate(edges[:-1])]
    rows = values.select("node", F.explode(F.array(*turned)).alias("t")).select("node", "t.block", "t.value")
    runs = (rows.withColumn("front", F.shiftrightunsigned("value", 64 - front))
            .repartition("block", "front").sortWithinPartitions("block", "front", "value"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> pa.RecordBatch:
            node, value, block = (rows.column(c).to_numpy() for c in ("node", "value", "block"))
            a, b = [], []
            for i in np.unique(block):
                at = np.flatnonzero(block == i)
                order = at[np.argsort(value[at].view(np.uint64))]
                root = link_close(value[order].view(np.uint64), front, max_bits)
                moved = np.flatnonzero(root != np.arange(len(root)))
                a.append(node[order][moved])
                b.append(node[order][root[moved]])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (a, b)], ["a", "b"])

        held: list[pa.RecordBatch] = []  # the run that the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch.column("block").to_numpy().astype(np.int64) << 32 | batch.column("front").to_numpy()
            last = int(np.searchsorted(key, key[-1]))
            if last or held and (held[-1].column("front")[-1], held[-1].column("block")[-1]) != (
                    batch.column("front")[0], batch.column("block")[0]):
                yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield linked(pa.Table.from_batches(held))

    return runs.mapInArrow(join, "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links`` (a, b): the lowest id reachable from it.

    Each round points every id at its lowest neighbour, follows the pointers to their ends, and
    keeps only the links between different ends, until none is left.
    Each step is written out, so the joins on much-linked ids can be split at run time.
    """
    rounds = []
    links = written(links.where("a != b"), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                     .select("id", F.least("id", "low").alias("root")), "pointers")
        while True:
            jump = up.select(F.col("id").alias("root"), F.col("root").alias("end"))
            further = written(up.join(jump, "root").select("id", F.col("end").alias("root"),
                                                           (F.col("end") != F.col("root")).alias("moved")), "pointers")
            up = further.select("id", "root")
            if further.where("moved").isEmpty():
                break
        rounds.append(up)
        a_end = up.select(F.col("id").alias("a"), F.col("root").alias("a_end"))
        b_end = up.select(F.col("id").alias("b"), F.col("root").alias("b_end"))
        links = written(links.join(a_end, "a").join(b_end, "b").where("a_end != b_end")
                        .select(F.col("a_end").alias("a"), F.col("b_end").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    roots = rounds[0]
    for later in rounds[1:]:
        later = later.select(F.col("id").alias("root"), F.col("root").alias("end"))
        roots = roots.join(later, "root", "left").select("id", F.coalesce("end", "root").alias("root"))
    return roots


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``(id, fingerprint, component)`` per row: the component is the lowest id linked to it, directly or not.

    A null text counts as empty; texts without words all have fingerprint zero and are linked
    like any others. Rows with a null id are left out, as no group could name them. Repeated rows
    stay repeated and share a component. An empty table gives an empty result.
    """
    if not 0 <= max_bits <= 15:
        raise ValueError("max_bits must lie between 0 and 15")
    marked = written(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    values = written(marked.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    roots = connect(close_links(values, max_bits)).select(F.col("id").alias("node"), "root")
    components = written(values.join(roots, "node", "left")
                         .select("fingerprint", F.coalesce("root", "node").alias("component")), "components")
    return marked.join(components, "fingerprint").select("id", "fingerprint", "component")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def deduplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with one of each near-duplicate group kept: the one with the lowest id.

    Ids name documents: of rows that share an id one is kept, whatever their texts. Documents
    without an id can't be named in a group, so all of them stay.
    """
    kept = near_duplicates(docs).where("id = component").select(F.col("id").alias("doc_id")).distinct()
    named = docs.join(written(kept, "kept-documents"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return named.unionByName(docs.where("doc_id is null"))
