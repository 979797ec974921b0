"""Text scoring by a class-based bigram model (Brown et al., 1992).

Words are grouped into classes by exchange: each word moves to the class where neighbouring
classes predict each other best, until no word moves. A token's probability is the probability of
its class after the previous token's class, times that of the word within its class.

The most frequent words are exchanged one by one, all others first in groups that share their last
two letters. Then every other training word moves to the class that fits its own neighbours best.
Counts and classes cover every word of the training text, however many it has: frequent words are
looked up inside the scan, the long tail by a join on the word. A word that training never saw
takes the class of its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import bucket_of, text_bytes, written

CLUSTERED_WORDS, ENDINGS, CLASSES = 800, 200, 48
LOOKED_UP_WORDS = 100_000
WORDS_AT_ONCE, BYTES_AT_ONCE = 1 << 21, 4 << 20
SMOOTHING = 0.1
END = CLUSTERED_WORDS + ENDINGS  # the item of the end token, which also precedes the first word


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of a few MB of text, the last column, so that memory does not depend on the batch size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = BYTES_AT_ONCE + (ends[start - 1] if start else 0)
            stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def tokens_of(texts: pa.Array) -> pa.ListArray:
    """Per UTF-8 text its words, with A-Z lower-cased, then an empty word: the text's end."""
    ended = pc.binary_join_element_wise(pc.ascii_lower(texts.view(pa.string())), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(ended))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, trained, held)``: occurrences in training and in other texts, from ``(training, text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[pa.Array]] = {True: [], False: []}

        def flush(training: bool) -> pa.RecordBatch:
            words, counts = pc.value_counts(pa.chunked_array(waiting[training], pa.string())).flatten()
            waiting[training] = []
            none = pa.array(np.zeros(len(words), np.int64))
            return pa.RecordBatch.from_arrays([words.view(pa.binary()), *((counts, none) if training else (none, counts))],
                                              ["word", "trained", "held"])

        for part in in_parts(batches):
            for training in waiting:
                chosen = part.column(0) if training else pc.invert(part.column(0))
                waiting[training].append(tokens_of(part.column(1).filter(chosen)).flatten())
                if sum(map(len, waiting[training])) > WORDS_AT_ONCE:
                    yield flush(training)
        yield from map(flush, waiting)

    return (texts.select("training", "text").mapInArrow(count, "word binary, trained long, held long")
            .where(F.octet_length("word") > 0)
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("held").alias("held")))


def endings_of(words: pa.Array) -> np.ndarray:
    """The number of each word's ending."""
    endings = pc.binary_slice(words.view(pa.binary()), -2).dictionary_encode()
    return np.array([crc32(e) % ENDINGS for e in endings.dictionary.to_pylist()], np.int32)[endings.indices.to_numpy()]


class Lexicon:
    """The looked-up words by falling training count; the first ``CLUSTERED_WORDS`` in training are items of their own."""

    def __init__(self, words: list[bytes], counts: list[int]):
        self.words = pa.array([*words, b""], pa.binary()).view(pa.string())
        self.counts = np.array(counts, np.int64)
        self.clustered = int((self.counts[:CLUSTERED_WORDS] > 0).sum())
        items = [i if i < self.clustered else CLUSTERED_WORDS + crc32(w[-2:]) % ENDINGS for i, w in enumerate(words)]
        # after the words: the end token, then one place per ending for words that are not looked up
        self.item = np.array([*items, END, *range(CLUSTERED_WORDS, END)], np.int32)

    def places(self, tokens: pa.Array) -> np.ndarray:
        """The place of each of ``tokens``, as ``tokens_of`` gives them."""
        found = pc.fill_null(pc.index_in(tokens, value_set=self.words), -1).to_numpy().copy()
        other = found < 0
        found[other] = len(self.words) + endings_of(tokens.filter(pa.array(other)))
        return found


def spread(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Class of each item, given how often item i precedes item j.

    The last item, the end token, keeps a class of its own. Items start out dealt by frequency and
    move one at a time to the class that gives the neighbouring classes the most information about
    each other; the sweeps stop when nothing moves.
    """
    own = classes - 1
    members = np.arange(len(pairs)) % own
    members[-1] = own
    one_hot = np.eye(classes)[members]
    table = one_hot.T @ pairs @ one_hot
    for _ in range(sweeps):
        moved = 0
        for item in range(len(pairs) - 1):
            home, itself = members[item], pairs[item, item]
            after = np.bincount(members, pairs[item], classes)
            before = np.bincount(members, pairs[:, item], classes)
            if not after.any() and not before.any():
                continue
            after[home] -= itself
            before[home] -= itself
            table[home] -= after
            table[:, home] -= before
            table[home, home] -= itself
            gain = (spread(table + after) - spread(table)).sum(axis=1) + (spread(table.T + before) - spread(table.T)).sum(axis=1)
            corner = np.diag(table)
            gain += (spread(corner + after + before + itself) - spread(corner + after)
                     - spread(corner + before) + spread(corner))
            for total, more in ((table.sum(axis=1), after.sum() + itself), (table.sum(axis=0), before.sum() + itself)):
                gain -= spread(total + more) - spread(total)
            gain[own] = -np.inf
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[home] + 1e-6 else home
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
            members[item], moved = best, moved + (best != home)
        if not moved:
            break
    return members


def best_classes(before: np.ndarray, after: np.ndarray, home: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class where each word tells most about its neighbours, with all other words staying where they are.

    ``before`` and ``after`` count each word's neighbours by class, and ``table`` the pairs of classes
    with the word still in ``home``. No word joins the last class, the end token's.
    """
    words, gain = np.arange(len(home)), np.zeros((len(home), len(table)))
    for near, pairs in ((after, table), (before, table.T)):
        word, other = np.nonzero(near)
        n = near[word, other]
        without = pairs[:, other].T.copy()
        without[np.arange(len(word)), home[word]] -= n
        np.add.at(gain, word, spread(without + n[:, None]) - spread(without))
        more, total = near.sum(axis=1), np.tile(pairs.sum(axis=1), (len(home), 1))
        total[words, home] -= more
        gain -= spread(total + more[:, None]) - spread(total)
    gain[:, -1] = -np.inf
    gain[words, home] += 1e-6
    return gain.argmax(axis=1)


@dataclass
class ClassModel:
    """Base-10 logarithms: of a class after a class, and of the divisor of word counts within each class.

    ``classes`` has the class of each place of the lexicon, and ``words`` the count and class of every
    training word that was not clustered one by one. ``tokens`` and ``distinct`` count the training
    tokens, text ends included, and ``ends`` those.
    """

    lexicon: Lexicon
    classes: np.ndarray
    transition: np.ndarray
    divisor: np.ndarray
    tokens: int
    distinct: int
    ends: int
    words: DataFrame


def count_pairs(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each item precedes each other in ``texts``; a table of fixed size."""
    shared, size = texts.sparkSession.sparkContext.broadcast(lexicon), END + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lexicon = np.zeros(size * size, np.int64), shared.value
        for part in in_parts(batches):
            items = lexicon.item[lexicon.places(tokens_of(part.column(0)).flatten())]
            # every text ends with the end token, so that token also precedes the next text
            total += np.bincount(np.r_[np.int32(END), items[:-1]] * size + items, minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["pair", "n"])

    table = texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[table.column("pair").to_numpy()] = table.column("n").to_numpy()
    return pairs.reshape(size, size)


def place_words(texts: DataFrame, lexicon: Lexicon, members: np.ndarray, table: np.ndarray) -> DataFrame:
    """``(word, trained, class)`` of every word in ``texts`` that was not clustered one by one.

    ``members`` has the class of each item and ``table`` the counts of pairs of classes.
    """
    shared = texts.sparkSession.sparkContext.broadcast((lexicon, members[lexicon.item]))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes = shared.value
        for part in in_parts(batches):
            tokens = tokens_of(part.column(0)).flatten()
            places = lexicon.places(tokens)
            in_class = classes[places].astype(np.int64)
            near = np.r_[CLASSES - 1, in_class[:-1]] * CLASSES + np.r_[in_class[1:], CLASSES - 1]
            chosen = lexicon.item[places] >= CLUSTERED_WORDS
            chosen &= places != len(lexicon.counts)
            words = tokens.filter(pa.array(chosen)).dictionary_encode()
            seen, counts = np.unique(words.indices.to_numpy() * np.int64(CLASSES ** 2) + near[chosen], return_counts=True)
            yield pa.RecordBatch.from_arrays([words.dictionary.take(pa.array(seen // CLASSES ** 2)).view(pa.binary()),
                                              pa.array(seen % CLASSES ** 2, pa.int32()), pa.array(counts, pa.int64())],
                                             ["word", "near", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value[1][-ENDINGS:]
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                lists, size = part.column(1), (part.num_rows, CLASSES)
                word = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
                near, n = (x.to_numpy() for x in lists.flatten().flatten())
                before, after = (np.bincount(word * CLASSES + side, n, size[0] * CLASSES).reshape(size)
                                 for side in (near // CLASSES, near % CLASSES))
                chosen = best_classes(before, after, classes[endings_of(part.column(0))], table)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(after.sum(axis=1).astype(np.int64)),
                                                  pa.array(chosen, pa.int32())], ["word", "trained", "class"])

    # More than CLUSTERED_WORDS words are as frequent as any of these, so no word outweighs its task.
    found = (texts.select("text").mapInArrow(neighbours, "word binary, near int, n long").repartition("word")
             .groupBy("word", "near").agg(F.sum("n").alias("n"))
             .groupBy("word").agg(F.collect_list(F.struct("near", "n")).alias("near")))
    return written(found.mapInArrow(choose, "word binary, trained long, class int"), "word-classes")


TAIL = "row long, at int, word binary, ending int, before int, after int"


def tail_of(rows: np.ndarray, tokens: pa.Array, rare: np.ndarray, in_class: np.ndarray) -> list[pa.Array]:
    """The columns of ``TAIL``: tokens that are not looked up, with their neighbours' classes, -1 for such a token."""
    known, end = np.where(rare, -1, in_class), CLASSES - 1
    return [pa.array(rows[rare], pa.int64()), pa.array(np.flatnonzero(rare), pa.int32()),
            tokens.filter(pa.array(rare)).view(pa.binary()),
            *(pa.array(x[rare], pa.int32()) for x in (in_class, np.r_[end, known[:-1]], np.r_[known[1:], end]))]


def with_classes(tail: DataFrame, words: DataFrame) -> DataFrame:
    """``(row, trained, before, class, after)`` of the tokens in ``tail``; ``after`` is -1 where the next row has the pair."""
    found = tail.join(words, "word", "left").select(
        "row", "at", F.coalesce("trained", F.lit(0)).alias("trained"), "before", F.coalesce("class", "ending").alias("class"), "after")
    previous = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    return found.select("row", "trained", F.when(F.col("before") < 0, previous).otherwise(F.col("before")).alias("before"),
                        "class", "after")


def count_class_pairs(texts: DataFrame, lexicon: Lexicon, classes: np.ndarray, words: DataFrame) -> np.ndarray:
    """How often each class precedes each other in ``texts``, with every word in its own class."""
    shared = texts.sparkSession.sparkContext.broadcast((lexicon, classes))

    def known_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, (lexicon, classes) = np.zeros(CLASSES ** 2, np.int64), shared.value
        for part in in_parts(batches):
            places = lexicon.places(tokens_of(part.column(0)).flatten())
            in_class, known = classes[places].astype(np.int64), places < len(lexicon.words)
            pairs = np.r_[CLASSES - 1, in_class[:-1]] * CLASSES + in_class
            total += np.bincount(pairs[known & np.r_[True, known[:-1]]], minlength=CLASSES ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES ** 2), pa.int64()), pa.array(total)], ["pair", "n"])

    def tail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes = shared.value
        for part in in_parts(batches):
            tokens = tokens_of(part.column(1))
            rows, words = np.repeat(part.column(0).to_numpy(), pc.list_value_length(tokens).to_numpy()), tokens.flatten()
            places = lexicon.places(words)
            yield pa.RecordBatch.from_arrays(tail_of(rows, words, places >= len(lexicon.words), classes[places]),
                                             ["row", "at", "word", "ending", "before", "after"])

    rare = with_classes(texts.select(F.monotonically_increasing_id().alias("row"), "text").mapInArrow(tail, TAIL), words)
    pair = lambda a, b: F.when(F.col(b) >= 0, F.col(a) * CLASSES + F.col(b)).cast("long")
    rare = rare.select(F.explode(F.array(pair("before", "class"), pair("class", "after"))).alias("pair")).where("pair is not null")
    found = np.zeros(CLASSES ** 2)
    for part in (texts.select("text").mapInArrow(known_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                 rare.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))):
        table = part.toArrow()
        found[table.column("pair").to_numpy()] += table.column("n").to_numpy()
    return found.reshape(CLASSES, CLASSES)


def train(texts: DataFrame) -> ClassModel:
    """Learn the model from the rows of ``(training, text)`` whose ``training`` is true."""
    top = count_words(texts).orderBy(F.desc("trained"), "word").limit(LOOKED_UP_WORDS).select("word", "trained").toArrow()
    lexicon, training = Lexicon(top.column("word").to_pylist(), top.column("trained").to_pylist()), texts.where("training")
    pairs = count_pairs(training, lexicon)
    members = exchange(pairs, CLASSES)
    one_hot = np.eye(CLASSES)[members]
    words = place_words(training, lexicon, members, one_hot.T @ pairs @ one_hot)

    classes = members[lexicon.item]
    frequent = words.orderBy(F.desc("trained"), "word").limit(LOOKED_UP_WORDS).select("word", "class").toArrow().combine_chunks()
    places = pc.index_in(frequent.column("word"), value_set=lexicon.words.view(pa.binary()))
    found = places.is_valid()
    classes[places.filter(found).to_numpy()] = frequent.column("class").filter(found).to_numpy()
    table = count_class_pairs(training, lexicon, classes, words)

    ends = int(pairs[:, END].sum())
    distinct = np.bincount(classes[:lexicon.clustered], minlength=CLASSES)
    distinct[CLASSES - 1] += ends > 0
    for row in words.groupBy("class").count().collect():
        distinct[row["class"]] += row["count"]
    share = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    transition = (table + 5 * share) / (table.sum(axis=1, keepdims=True) + 5)
    in_class = table.sum(axis=0) + SMOOTHING * (distinct + 1)
    return ClassModel(lexicon, classes, np.log10(transition), np.log10(in_class), int(table.sum()), int(distinct.sum()), ends, words)


def score(docs: DataFrame, model: ClassModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` per row.

    ``base_score`` is the smoothed unigram log-probability of the text, ``score`` the class model's,
    both to base 10 and with the text's end as one token. A null text counts as empty, so it is
    just its end. Repeated rows stay repeated; null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.classes, model.transition, model.divisor, model.ends))
    sums = ["n_tokens", "n_known", "count_log", "class_log"]
    names = ["row", "at", "word", "ending", "before", "after", "id", *sums]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes, transition, divisor, ends = shared.value
        counts = np.r_[lexicon.counts, ends, np.zeros(ENDINGS, np.int64)]
        logs = np.log10(counts + SMOOTHING)
        for part in in_parts(batches):
            row, key, text = part.columns
            tokens = tokens_of(text)
            lengths, words = pc.list_value_length(tokens).to_numpy(), tokens.flatten()
            places, starts = lexicon.places(words), np.cumsum(lengths) - lengths
            in_class, rare = classes[places], places >= len(lexicon.words)
            before = np.r_[CLASSES - 1, in_class[:-1]]
            # what involves a word that is not looked up is added once its class is known
            class_log = np.where(rare | np.r_[False, rare[:-1]], 0, transition[before, in_class]) - np.where(rare, 0, divisor[in_class])
            totals = [np.add.reduceat(x, starts) for x in (
                (counts > 0)[places].astype(np.int64), np.where(rare, 0, logs[places]), class_log)]
            none = [pa.nulls(len(row), t) for t in (pa.int32(), pa.binary(), pa.int32(), pa.int32(), pa.int32())]
            yield pa.RecordBatch.from_arrays([row, *none, key, pa.array(lengths, pa.int64()), *map(pa.array, totals)], names)
            tail = tail_of(np.repeat(row.to_numpy(), lengths), words, rare, in_class)
            yield pa.RecordBatch.from_arrays([*tail, *(
                pa.nulls(len(tail[0]), t) for t in (key.type, pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)

    id_type = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                         text_bytes(text_column).alias("text"))
    # Row numbers are only fixed once written, and the parts of a row meet again by them.
    parts = written(source.mapInArrow(scan, f"{TAIL}, id {id_type}, n_tokens long, n_known long, "
                                            "count_log double, class_log double"), "scored-parts")
    tail = with_classes(parts.where("word is not null").select(*names[:6]), model.words)
    listed = lambda numbers: F.expr(f"array({','.join(f'{float(x)!r}D' for x in numbers.ravel())})")
    step = lambda a, b: F.when(F.col(b) >= 0, F.get(listed(model.transition), F.col(a) * CLASSES + F.col(b))).otherwise(0.0)
    tail = tail.select("row", F.lit(None).cast(id_type).alias("id"), F.lit(0).cast("long").alias("n_tokens"),
                       (F.col("trained") > 0).cast("long").alias("n_known"), F.log10(F.col("trained") + SMOOTHING).alias("count_log"),
                       (step("before", "class") + step("class", "after") - F.get(listed(model.divisor), F.col("class"))).alias("class_log"))
    whole = parts.where("word is null").select(*tail.columns).unionByName(tail).groupBy("row").agg(
        F.max("id").alias("id"), *[F.sum(c).alias(c) for c in sums])
    unigram = float(np.log10(model.tokens + SMOOTHING * (model.distinct + 1)))
    return whole.select(F.col("id").alias(id_column), "n_tokens", "n_known",
                        (F.col("count_log") - F.col("n_tokens") * unigram).alias("base_score"),
                        (F.col("count_log") + F.col("class_log")).alias("score"))


def _held_out() -> Column:
    return bucket_of("doc_id", 10) == 0


def score_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability and perplexity of every document, learned from nine tenths of them."""
    docs = read_table(spark, root, "documents")
    model = train(docs.select(text_bytes("text").alias("text"), F.coalesce(~_held_out(), F.lit(False)).alias("training")))
    return score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
