"""Secret scans: fixed patterns, and a linear-chain conditional random field that adds to them.

The field tags each token as the begin of a secret, inside one, or outside, from the token's shape,
how rare its pairs of letters are, the roles of its neighbours and how many coded tokens the text has. Texts hold few
secrets, and those that the patterns find all look alike. So the field is trained on the patterns' spans and on
copies of short stretches into which made-up keys of many forms are put, and also harmless strings that look
like keys. The best tag sequence is found by Viterbi's algorithm.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import BoundedCache

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
VALUE = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""").search  # every assignment that counts has one, few texts do
KINDS = ("assign", "access", "hex", "model")

KEYWORD = re.compile(r"pass(word|wd|phrase)?|secret|token|api_?key|credential|private_?key|auth", re.I)
LOWER_KEYWORD = re.compile(KEYWORD.pattern).search  # the same for lower-case ASCII, and faster
CODED = re.compile(r"[0-9=]").search
TOKEN = re.compile(r"\S+")
SHAPES = dict((
    ("keyword", rf"(?i:{KEYWORD.pattern})s?"), ("cased", r"[A-Za-z]*[a-z][A-Z][A-Za-z]*"), ("plain", r"[^0-9=]*"), ("pair", r"[^=]+=[^=]{12,}=*"), ("digits", r"\d+"), ("hex", r"[0-9a-f]+"),
    ("capitals", r"[A-Z0-9]+"), ("dotted", r"[\d.,:/+-]+"), ("mail", r".*@.*"), ("mixed", r"[\w+/=-]+"), ("parts", r"[\w-]{12,}(\.[\w-]{12,})+"), ("other", r".*")))
# Its last group is the first shape whose pattern fits a token without its surrounding punctuation.
SHAPE = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern in SHAPES.items())).fullmatch
ROLES = ("keyword", "sign", "coded", "plain", "edge")
FEATURES = {name: i for i, name in enumerate([
    *(f"{shape}{size}" for shape in SHAPES for size in range(5)),
    *(f"{side}-{role}" for side in ("before", "after") for role in ROLES), "few-coded", "many-coded",
    *(f"pairs{rarity}" for rarity in range(6))])}
SIZES = (12, 16, 20, 32)
CODES = {(shape, size, role): FEATURES[f"{shape}{size}"] * 8 + i for shape in SHAPES for size in range(5) for i, role in enumerate(ROLES)}
BEGIN, INSIDE, OUTSIDE = range(3)
WIDTH = 5  # features per token
MADE_UP_WEIGHT = 10  # a made-up example counts as so many others
PIECE = 4  # tokens that training looks at together, or more where a secret goes on


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the fixed patterns' matches, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if VALUE(text) else []
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _shape_and_role(token: str) -> int:
    """Feature number of the token's shape and size, times 8, plus the number of its role for its neighbours."""
    core = token.strip("\"'.,;:!?()[]{}<>")
    size = bisect_right(SIZES, len(core))
    keyword = LOWER_KEYWORD(token.lower()) if token.isascii() else KEYWORD.search(token)
    if not keyword and core.isalpha() and (core.islower() or core.istitle()):  # most tokens
        return CODES["plain", size, "plain"]
    role = ("keyword" if keyword else "sign" if token in ("=", ":", "=>", ":=")
            else "coded" if CODED(token) else "plain")
    return CODES[SHAPE(core).lastgroup, size, role]


_known = BoundedCache(_shape_and_role, 1 << 18)


# Classes of characters for pairs: a to z in either case, other letters, digits, signs, white space.
CLASSES = 30
CLASS = np.array([29 if chr(c).isspace() else 27 if chr(c).isdigit() else ord(chr(c).lower()) - 97 if chr(c).isalpha() else 28
                  for c in range(128)] + [26])


def pairs_of(text: str) -> np.ndarray:
    """The number of each pair of neighbouring characters' classes."""
    kinds = CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    return kinds[:-1] * CLASSES + kinds[1:]


def pair_counts(text: str) -> np.ndarray:
    """How often each class of character follows each other one."""
    return np.bincount(pairs_of(text), minlength=CLASSES ** 2)


def pair_bits(counts: np.ndarray) -> np.ndarray:
    """Surprise in bits of each pair, given its first character; white space aside."""
    table = counts.reshape(CLASSES, CLASSES)[:-1, :-1] + 0.5
    return np.pad(-np.log2(table / table.sum(axis=1, keepdims=True)), (0, 1)).ravel()


def features_of(text: str, bits: np.ndarray) -> np.ndarray:
    """Feature numbers per token: shape and size, the roles before and after it, how coded the text is, how rare its pairs are."""
    tokens = text.split()
    both = np.fromiter(map(_known.__getitem__, tokens), np.int64, len(tokens))
    roles = np.full(len(tokens) + 2, ROLES.index("edge"))
    roles[1:-1] = both & 7
    coded = np.count_nonzero(roles == ROLES.index("coded"))
    columns = np.empty((WIDTH, len(tokens)), np.int64)
    columns[0] = both >> 3
    columns[1] = FEATURES["before-keyword"] + roles[:-2]
    columns[2] = FEATURES["after-keyword"] + roles[2:]
    columns[3] = FEATURES["many-coded" if 10 * coded > len(tokens) else "few-coded"]
    columns[4] = FEATURES["pairs0"]
    long = np.flatnonzero(columns[0] % 5)  # tokens of 12 characters or more
    if len(long):
        chosen = [tokens[i] for i in long.tolist()]
        sizes = np.fromiter(map(len, chosen), np.int64, len(chosen))
        # pairs with the space between two tokens have no bits
        total = np.add.reduceat(bits[pairs_of(" ".join(chosen))], np.cumsum(sizes + 1) - sizes - 1)
        columns[4, long] += 1 + np.clip((total / (sizes - 1)).astype(int) - 3, 0, 4)
    return columns.T


@dataclass
class SecretTagger:
    """Feature weights per tag, and scores of a tag after a tag. Segments begin and end next to outside tokens."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros((len(FEATURES), 3)))
    steps: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))
    bits: np.ndarray = field(default_factory=lambda: pair_bits(np.zeros(CLASSES ** 2)))

    def __post_init__(self):
        self.steps[OUTSIDE, INSIDE] = -1e4  # a secret starts with its begin

    def tag(self, rows: np.ndarray) -> list[int]:
        """Viterbi: the best tag for every token of a segment."""
        scores, came_from, best = self.weights[rows].sum(axis=1), [], self.steps[OUTSIDE]
        for row in scores:
            best = best + row
            options = best[:, None] + self.steps
            came_from.append(options.argmax(axis=0))
            best = options.max(axis=0)
        tags = [OUTSIDE]  # the token after the segment
        for back in reversed(came_from):
            tags.append(int(back[tags[-1]]))
        return tags[:0:-1]

    def open_runs(self, rows: np.ndarray) -> list[tuple[int, int]]:
        """Runs of tokens that may be part of a secret; the best tag sequence has all others outside.

        A secret is only worth tagging if its tokens together gain more over outside than its first and
        last step lose, so a token is settled when no stretch around it can gain that much.
        """
        scores, steps = np.take(self.weights.T, rows.T, axis=1).sum(axis=1), self.steps
        within = steps[:OUTSIDE, :OUTSIDE].max() - steps[OUTSIDE, OUTSIDE]
        loss = steps[OUTSIDE, OUTSIDE] + within - steps[OUTSIDE, BEGIN] - steps[:OUTSIDE, OUTSIDE].max() + steps[OUTSIDE, OUTSIDE]
        gain = np.maximum(scores[BEGIN], scores[INSIDE]) - scores[OUTSIDE] + within
        total = np.r_[0.0, np.cumsum(gain)]
        most = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        may_be = np.r_[False, most >= loss - 1e-6, False]
        edges = np.flatnonzero(may_be[1:] != may_be[:-1]).tolist()
        return list(zip(edges[::2], edges[1::2]))

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """The patterns' spans and those that the model adds where no pattern matched."""
        found = pattern_spans(text)
        taken, added = list(found), []
        rows = features_of(text, self.bits)
        runs = self.open_runs(rows)
        places = [m.span() for m in TOKEN.finditer(text)] if runs else []
        for low, high in runs:
            for (a, b), tag in zip(places[low:high], self.tag(rows[low:high])):
                if tag == INSIDE and added and added[-1][2] < a and not text[added[-1][2]:a].strip():
                    added[-1] = (added[-1][0], 3, b)
                elif tag != OUTSIDE:
                    added.append((a, 3, b))
        ends = np.maximum.accumulate([e for *_, e in taken] or [0])
        starts = [s for s, *_ in taken]
        for start, kind, end in added:
            before = bisect_left(starts, end)  # patterns' spans that start before this one ends
            if not before or ends[before - 1] <= start:
                found.append((start, kind, end))
        return sorted(found)


def fit_tagger(examples: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 300, penalty: float = 1e-5) -> SecretTagger:
    """Maximum likelihood by the forward-backward algorithm over all pieces at once, each with its count."""
    tagger = SecretTagger()
    if not examples:
        tagger.weights[:, OUTSIDE] = 1
    else:
        count, longest = len(examples), max(len(tags) for _, tags, _ in examples)
        rows, tags = np.zeros((count, longest, WIDTH), int), np.full((count, longest), OUTSIDE)
        real = np.zeros((count, longest), bool)
        for i, (r, t, _) in enumerate(examples):
            rows[i, :len(t)], tags[i, :len(t)], real[i, :len(t)] = r, t, True
        times = np.array([n for *_, n in examples], float)[:, None]
        each = (times * real)[real][:, None]
        shown, flat = np.eye(3)[tags] * real[..., None], rows[real]
        before = np.concatenate([np.full((count, 1), OUTSIDE), tags[:, :-1]], axis=1)
        used = np.zeros((3, 3))
        np.add.at(used, (before[real], tags[real]), each[:, 0])
        slopes = np.zeros_like(tagger.weights), np.zeros((3, 3))
        for _ in range(steps):
            local = np.exp(tagger.weights[rows].sum(axis=2).clip(-30, 30))
            move = np.exp(tagger.steps.clip(-50, 30))
            forward, backward = np.zeros((count, longest, 3)), np.ones((count, longest, 3))
            last = np.tile(np.eye(3)[OUTSIDE], (count, 1))
            for t in range(longest):
                last = (last @ move) * local[:, t]
                last = forward[:, t] = last / last.sum(axis=1, keepdims=True)
            for t in range(longest - 2, -1, -1):
                nxt = (backward[:, t + 1] * local[:, t + 1]) @ move.T
                backward[:, t] = np.where(real[:, [t + 1]], nxt / nxt.sum(axis=1, keepdims=True), 1)
            belief = forward * backward
            belief = belief / belief.sum(axis=2, keepdims=True) * real[..., None]
            arrive = local * backward * real[..., None]
            leave = np.concatenate([np.tile(np.eye(3)[OUTSIDE], (count, 1, 1)), forward[:, :-1]], axis=1)
            both = leave[..., :, None] * move * arrive[..., None, :]
            both = (both / np.maximum(both.sum(axis=(2, 3), keepdims=True), 1e-300) * times[..., None, None]).sum(axis=(0, 1))
            gradient = np.zeros_like(tagger.weights)
            surprise = (shown - belief)[real] * each
            for column in flat.T:
                for tag in range(3):
                    gradient[:, tag] += np.bincount(column, surprise[:, tag], len(gradient))
            # each weight has its own step size, so that rare features are learned too
            for values, slope, seen in ((tagger.weights, gradient, slopes[0]), (tagger.steps, used - both, slopes[1])):
                slope = slope / each.sum() - penalty * values
                seen += slope ** 2
                values += 0.5 * slope / np.sqrt(seen + 1e-16)
            tagger.__post_init__()
    return tagger


def made_up(draw: random.Random, words: list[str]) -> tuple[str, bool]:
    """A made-up key with or without a word that announces it, or a harmless string that looks like one; and whether it is a key."""
    code = lambda letters, low, high: "".join(draw.choices(letters, k=draw.randint(low, high)))
    letters, digits, capitals = string.ascii_letters, string.digits, string.ascii_uppercase
    phrase = "".join(w.capitalize() for w in draw.choices(words, k=4))
    keys = [code(letters, 14, 40), code(letters + digits, 14, 48), code(capitals + digits, 14, 40), code("ABCDEF" + digits, 16, 64), code(letters + digits + "+/", 20, 64) + "=" * draw.randint(0, 2),
            "_".join([*(code(string.ascii_lowercase, 2, 5) for _ in range(draw.randint(1, 2))), code(letters + digits, 16, 40)]),
            "-".join(code(capitals + digits, 4, 8) for _ in range(4)), ".".join(code(letters + digits + "_-", 16, 60) for _ in range(draw.randint(2, 3))), phrase]
    harmless = [phrase, f"https://{draw.choice(words)}.example/{'-'.join(draw.choices(words, k=3))}?page={code(digits, 1, 3)}",
                f"20{code(digits, 2, 2)}-0{code(digits, 1, 1)}-1{code(digits, 1, 1)}T12:{code(digits, 2, 2)}:00", "/".join(["", *draw.choices(words, k=4)]),
                "-".join(draw.choices(words, k=4)), "_".join(draw.choices(words, k=4)), f"+{code(digits, 1, 2)} ({code(digits, 3, 3)}) {code(digits, 3, 3)}-{code(digits, 4, 4)}",
                f"{draw.choice(words)}.{code(digits, 1, 4)}@{draw.choice(words)}.example.com", " ".join([max(draw.choices(words, k=20), key=len)] * 12)]
    if draw.random() < 0.4:
        return draw.choice(harmless), False
    key = draw.choice(keys)
    keyword = draw.choice(["credential", "passphrase", "auth_key", "private_key", "password", "secret", "token", "API key"])
    return (keyword if draw.random() < 0.5 else keyword.capitalize()) + draw.choice([": ", " ", "=", " = "]) + key if key == phrase or draw.random() < 0.5 else key, True


def tags_of(text: str, secrets: list[tuple[int, int, int]]) -> list[int]:
    """The tag of every token, given the secrets' ``(start, kind number, end)`` in order."""
    if not secrets:
        return [OUTSIDE] * len(text.split())
    tags, at, last = [], 0, None
    for a, b in (m.span() for m in TOKEN.finditer(text)):
        while at < len(secrets) and secrets[at][2] <= a:
            at += 1
        hit = at if at < len(secrets) and secrets[at][0] < b else None
        tags.append(OUTSIDE if hit is None else INSIDE if hit == last else BEGIN)
        last = hit
    return tags


def cuts(tags: list[int], clean: bool) -> list[int]:
    """Where a text is cut into pieces, ends included; a ``clean`` text has outside tokens only.

    The model takes what surrounds a piece as outside, so a piece ends between two such tokens,
    or between two secrets where they follow each other without end.
    """
    if clean:
        return [*range(0, len(tags), PIECE), len(tags)]
    places = [0]
    while places[-1] < len(tags):
        end = places[-1] + PIECE
        while end < len(tags) and not (tags[end - 1] == tags[end] == OUTSIDE or end - places[-1] >= 10 * PIECE and tags[end] != INSIDE):
            end += 1
        places.append(min(end, len(tags)))
    return places


def training_pieces(text: str, bits: np.ndarray) -> tuple[list[tuple[bytes, bytes]], list[tuple[bytes, bytes]]]:
    """``(features as 16-bit numbers, tags)`` of the text's pieces, and of a copy of one stretch with a made-up string in it."""
    found = pattern_spans(text)
    rows, tags = features_of(text, bits), tags_of(text, found)
    numbers, roles, width = rows.astype(np.int16).tobytes(), bytes(tags), 2 * WIDTH
    pieces = [(numbers[a * width:b * width], roles[a:b]) for a, b in pairwise(cuts(tags, not found))]
    tokens = text.split()
    words = [t for t in tokens if t.isalpha()]
    if words:
        draw = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
        place = draw.randrange(len(tokens) + 1)
        inserted, is_key = made_up(draw, words)
        around = [" ".join(tokens[max(place - 3, 0):place]), inserted, " ".join(tokens[place:place + 3])]
        copy, start = " ".join(around), len(around[0]) + 1
        if not pattern_spans(" ".join(around[::2])):  # a real secret beside it would blur the tags
            rows_of_copy = features_of(copy, bits)
            rows_of_copy[:, 3] = rows[0, 3]
            tags = tags_of(copy, [(start, 3, start + len(inserted))] if is_key else [])
            return pieces, [(rows_of_copy.astype(np.int16).tobytes(), bytes(tags))]
    return pieces, []


def learn_tagger(docs: DataFrame, text_column: str = "text") -> SecretTagger:
    """Train on every text. All texts together also show which pairs of letters are common.

    Pieces with the same features and tags are counted where they are read, so the model's fit gets each kind of piece once.
    """
    texts = docs.select(F.coalesce(text_column, F.lit("")).alias("text"))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 2, int)
        for batch in batches:
            for text in batch.column(0):
                total += pair_counts(text.as_py())
        yield pa.RecordBatch.from_pydict({"pair": np.arange(len(total)), "n": total})

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for text in batch.column(0):
                pieces, new = training_pieces(text.as_py(), bits)
                seen.update(pieces)
                seen.update(new * MADE_UP_WEIGHT)
            yield pa.RecordBatch.from_arrays([pa.array([features for features, _ in seen], pa.binary()), pa.array([tags for _, tags in seen], pa.binary()),
                                              pa.array(seen.values(), pa.int64())], ["features", "tags", "n"])

    counts = np.zeros(CLASSES ** 2)
    for pair, n in texts.mapInArrow(pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    bits = pair_bits(counts)
    table = (texts.mapInArrow(examples, "features binary, tags binary, n long")
             .groupBy("features", "tags").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "features", "tags").collect())
    tagger = fit_tagger([(np.frombuffer(r["features"], np.int16).reshape(-1, WIDTH).astype(int), np.frombuffer(r["tags"], np.uint8), r["n"])
                         for r in table])
    tagger.bits = bits
    return tagger


def find_secrets(docs: DataFrame, tagger: SecretTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)`` per row: structs of kind, start and end in code points, by start, then kind.

    A null text counts as empty and has no spans. Repeated rows stay repeated; null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in shared.value.spans(text or "")]
                    for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["id", "spans"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(scan, f"id {id_type}, spans array<struct<kind:string,start:int,end:int>>")
            .withColumnRenamed("id", id_column))


def find_secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, root, "documents")
    found = find_secrets(docs, learn_tagger(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def redact(text: str | None, tagger: SecretTagger, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping spans count as one."""
    if not text:
        return text
    parts, at = [], 0
    for start, _, end in tagger.spans(text):
        if end > at:
            if start >= at:
                parts += [text[at:start], mark]
            at = end
    return "".join([*parts, text[at:]])


def redact_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their secrets blotted out and ``n_chars``, if there, counted anew."""
    shared = spark.sparkContext.broadcast(learn_tagger(docs))
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # few texts are held twice
                part = batch.slice(start, 256)
                texts = [redact(text.as_py(), shared.value) for text in part.column(at)]
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    redacted = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted
