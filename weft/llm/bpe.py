"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of a prefix ends in exactly one token: among the vocabulary entries that are
suffixes of the prefix, the one that may follow the last token of the shorter prefix before it.
So one pass with a suffix-link automaton stores the last token of every prefix, and following
these tokens back from the end gives the encoding, with no merge loop and no re-scans.

Two neighbouring tokens are compatible when merging their joined text by the vocabulary's rules
never merges across their border.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import read_table
from .frames import BoundedCache

NEVER = 1 << 62
# Letters of word-final symbols are moved by this much, so "x at the end of a word" is one letter.
WORD_END_SHIFT = 0x10000
# Below this letter, text is composed already and lower case is the same in every Unicode version.
LATIN_END = "\u0250"
CHUNK_CACHE, PIECE_CACHE, PAIR_CACHE = 300_000, 500_000, 1_000_000


def _latin_words(config: dict) -> Callable[[str], list[str]] | None:
    """A fast splitter for printable Latin text that gives the words the tokenizer file asks for.

    The tokenizer library's own normaliser and splitter serve all other text, and every text
    when the file has other steps than composition, lower case and one word pattern.
    """
    steps = [s["type"] for s in (config.get("normalizer") or {}).get("normalizers", [])]
    splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    if steps != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in splits] != ["Split", "ByteLevel"]:
        return None
    split, to_bytes = splits
    if split["behavior"] != "Removed" or not split["invert"] or to_bytes["use_regex"] or to_bytes["add_prefix_space"]:
        return None
    pattern = regex.compile(split["pattern"]["Regex"])
    # The byte alphabet: printable Latin-1 bytes stand for themselves, the others follow from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}

    def words(text: str) -> list[str]:
        found = pattern.findall(text.lower())
        return found if text.isascii() else ["".join(map(letters.__getitem__, word.encode())) for word in found]

    return words


class SuffixAutomaton:
    """Finds all vocabulary entries that end at each position of a text.

    A state is the longest suffix read so far that begins some entry. States and steps are built
    when first needed and kept, so a text costs one dictionary look-up per letter.
    """

    def __init__(self, entries: dict[str, int]):
        self.entries = entries
        self.beginnings = {text[:n] for text in entries for n in range(len(text) + 1)}
        self.states: dict[str, tuple[list, dict, str]] = {}
        self.start = self._state("")

    def _state(self, read: str) -> tuple[list, dict, str]:
        """``(entries that are suffixes of read, longest first; steps taken so far; read)``"""
        if read not in self.states:
            ends = [(self.entries[read[i:]], len(read) - i) for i in range(len(read)) if read[i:] in self.entries]
            self.states[read] = (ends, {}, read)
        return self.states[read]

    def step(self, state: tuple[list, dict, str], letter: str) -> tuple[list, dict, str]:
        read = state[2] + letter
        while read not in self.beginnings:
            read = read[1:]
        state[1][letter] = found = self._state(read)
        return found


class PrefixEncoder:
    """Encodes and decodes text for one tokenizer file (byte-level BPE with a word-end suffix).

    Normalisation and word splitting are the tokenizer file's own. ``spec`` is the file's JSON.
    """

    def __init__(self, spec: str):
        config = json.loads(spec)
        model, self.suffix = config["model"], config["model"].get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or config.get("decoder") or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain BPE tokenizer files without a decoder are supported")
        plain = Tokenizer.from_str(spec)
        self.normalizer, self.splitter = plain.normalizer, plain.pre_tokenizer
        self.latin_words = _latin_words(config)
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        if any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
               for t in config["added_tokens"]):
            raise ValueError("added tokens must match literally and hold no space")
        self.special_pattern = re.compile("(" + ("|".join(map(re.escape, self.special)) or r"(?!)") + ")")
        vocabulary = model["vocab"]
        self.texts = {i: t for t, i in (vocabulary | self.special).items()}
        self.edge = functools.lru_cache(maxsize=200_000)(self._edge)  # its own, so that it goes with the encoder
        self._learn_merges(vocabulary, [m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self.compatible = BoundedCache(lambda pair: self._first_crossing(*pair) == NEVER, PAIR_CACHE)
        self.piece_ids = BoundedCache(self._encode_piece, PIECE_CACHE)
        self.chunk_bytes = BoundedCache(self._encode_chunk, CHUNK_CACHE)

    def _learn_merges(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in merges}
        if len(self.parts) != len(merges):
            raise ValueError("two merges give the same token")
        spelled: dict[int, str] = {}
        for text, i in vocabulary.items():
            if i not in self.parts:
                final = len(text) > 1 and self.suffix and text.endswith(self.suffix)
                spelled[i] = chr(ord(text[:-len(self.suffix)]) + WORD_END_SHIFT) if final else text
        for i, (a, b) in self.parts.items():  # in merge order, so both parts are known
            if self._first_crossing(a, b) == self.rank[a, b] and a in spelled and b in spelled:
                spelled[i] = spelled[a] + spelled[b]  # else an earlier merge always prevents this token
        self.automaton = SuffixAutomaton({text: i for i, text in spelled.items()})

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one edge of a token as it is built, each with the rank that consumes it."""
        built = [(token, NEVER)]
        while token in self.parts:
            pair = self.parts[token]
            token = pair[side]
            built.append((token, self.rank[pair]))
        return built[::-1]

    def _first_crossing(self, left: int, right: int) -> int:
        """Rank of the merge that joins the two tokens across their border, or ``NEVER``."""
        ends, starts = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.rank.get((a, b), NEVER)
            # equal ranks are the same pair repeated, and the leftmost one merges first
            if rank < a_until and rank <= b_until or a_until == b_until == NEVER:
                return rank
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> list[int]:
        """Token ids of one word of the splitter."""
        if self.suffix:
            piece = piece[:-1] + chr(ord(piece[-1]) + WORD_END_SHIFT)
        compatible, automaton = self.compatible, self.automaton
        last, begins = [-1] * (len(piece) + 1), [0] * (len(piece) + 1)
        state = automaton.start
        for end, letter in enumerate(piece, 1):
            state = state[1].get(letter) or automaton.step(state, letter)
            for token, length in state[0]:
                start = end - length
                if start == 0 or compatible[last[start], token]:
                    last[end], begins[end] = token, start
                    break
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at = begins[at]
        return ids[::-1]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        line = chunk.replace("\n", " ")
        if self.latin_words and line.isprintable() and max(line, default="") < LATIN_END and not self.special_pattern.search(chunk):
            for piece in self.latin_words(line):
                ids += self.piece_ids[piece]
            return array("I", ids).tobytes()
        for part in self.special_pattern.split(chunk):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    ids += self.piece_ids[piece]
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers. No word spans a space, so chunks are independent."""
        return b"".join(map(self.chunk_bytes.__getitem__, text.split(" ")))

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, special ones included, joined by spaces."""
        return " ".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text",
                     decode: bool = False) -> DataFrame:
    """``(id, token_ids)`` per row, and ``decoded`` text when asked for.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers. A null text counts as
    empty and gives no ids. Repeated rows stay repeated; other columns are ignored. The
    tokenizer file is read once, by the driver, and its text (a few MB) goes to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = pa.schema([("id", pa.string()), ("token_ids", pa.binary())] + [("decoded", pa.string())] * decode)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or PrefixEncoder(spec.value)
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(t.as_py()) for t in part.column(1)]
                columns = [part.column(0), pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(encoder.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
        encoder = None
        gc.collect()  # a worker goes on to other jobs, which need the memory; the encoder's caches refer back to it

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    encoded = rows.mapInArrow(encode, f"id {id_type}, token_ids binary" + ", decoded string" * decode)
    return encoded.withColumnRenamed("id", id_column)


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoding_digests_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text for every document.

    The digests let two runs, or two tokenizer implementations, be compared without the ids.
    """
    encoded = encode_documents(read_table(spark, root, "documents"), default_tokenizer(), decode=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its packed token ids, ready for training."""
    return encode_documents(docs, default_tokenizer())
