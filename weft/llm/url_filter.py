"""URL filtering with all wildcard patterns matched at once.

Patterns are laid end to end in a row of 64-bit words, one bit per pattern position. A set bit
means that the URL read so far matches the pattern up to there. Reading a letter moves all bits one
place on, keeps those whose next pattern letter is the one read, and leaves bits that stand at a
wildcard where they are. So the cost per letter depends on the words, not on the patterns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

# Stands between host and path; it never occurs in UTF-8, so no wildcard can mistake one for the other.
BORDER = b"\xff"


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the URL's path starts with ``path``."""

    action: str
    host: str
    path: str = "/"


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
         Rule("allow", "org", "/fr/"))
# (host, path) patterns of advertising and tracking addresses, for URLs that no rule names.
TRACKERS = (("ads-*", "*"), ("*.ads-*", "*"), ("ads.*", "*"), ("*.ads.*", "*"), ("*doubleclick*", "*"), ("*", "*/pixel.gif"))


class GlobSet:
    """Patterns of literal text and ``*`` (any run, also none), matched against whole byte strings."""

    def __init__(self, patterns: Sequence[bytes]):
        literals = [p.replace(b"*", b"") for p in patterns]
        starts = np.cumsum([0, *(len(x) + 1 for x in literals)])
        self.words = int(starts[-1]) // 64 + 1
        self.begin, self.stay = np.zeros(self.words, np.uint64), np.zeros(self.words, np.uint64)
        self.reads = np.zeros((256, self.words), np.uint64)
        self.ends = [(int(s + len(x)) // 64, np.uint64(int(s + len(x)) % 64)) for s, x in zip(starts, literals)]
        for start, pattern in zip(starts, patterns):
            self._set(self.begin, at := int(start))
            for letter in pattern:
                if letter == ord("*"):
                    self._set(self.stay, at)
                else:
                    at += 1
                    self._set(self.reads[letter], at)

    @staticmethod
    def _set(row: np.ndarray, bit: int) -> None:
        row[bit // 64] |= np.uint64(1 << bit % 64)

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A boolean per text and pattern."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")  # texts that have ended drop off the end
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        state = np.tile(self.begin, (len(texts), 1))
        for at in range(int(lengths[0]) if len(texts) else 0):
            active = int(np.searchsorted(-lengths, -at))
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = moved & self.reads[data[offsets[:active] + at]] | now & self.stay
        found = np.zeros((len(texts), len(self.ends)), bool)
        for i, (word, bit) in enumerate(self.ends):
            found[order, i] = (state[:, word] >> bit & np.uint64(1)).astype(bool)
        return found


class UrlJudge:
    """Finds the longest rule that fits, else asks the tracker patterns."""

    def __init__(self, rules: Sequence[Rule] = RULES, trackers: Sequence[tuple[str, str]] = TRACKERS):
        if any("*" in r.host + r.path for r in rules):
            raise ValueError("rules are literal; only tracker patterns may hold wildcards")
        self.rules = sorted(rules, key=lambda r: -len(r.host + r.path))
        patterns = [p.encode() + BORDER + r.path.encode() + b"*" for r in self.rules for p in (r.host, "*." + r.host)]
        self.globs = GlobSet(patterns + [h.encode() + BORDER + p.encode() for h, p in trackers])

    def judge(self, hosts: Sequence[str], paths: Sequence[str]) -> tuple[list[str | None], list[str]]:
        """``(rule as text or None, "allow" or "block")`` per URL."""
        found = self.globs.match([h.encode() + BORDER + p.encode() for h, p in zip(hosts, paths)])
        by_rule = found[:, :2 * len(self.rules)].reshape(len(hosts), -1, 2).any(axis=2)
        tracked = found[:, 2 * len(self.rules):].any(axis=1)
        first = [int(np.argmax(row)) if row.any() else None for row in by_rule]
        return ([None if i is None else self.rules[i].host + self.rules[i].path for i in first],
                [self.rules[i].action if i is not None else "block" if t else "allow" for i, t in zip(first, tracked)])


def judge_urls(pages: DataFrame, judge: UrlJudge, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` per row.

    The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path follows up to ``?``, ``#`` or the end. Both are empty for a null URL or
    one without ``://``; no rule fits those, so they are allowed. Repeated rows stay repeated.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    url = F.coalesce(url_column, F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            rules, actions = judge.judge(hosts.tolist(), paths.tolist())
            yield pd.DataFrame({"rule": pd.Series(rules, dtype=object), "verdict": pd.Series(actions, dtype=object)})

    verdict = F.pandas_udf(verdicts, "rule string, verdict string")
    split = pages.select(id_column, host.alias("host"), F.regexp_extract(url, parts, 2).alias("path"))
    return split.withColumn("v", verdict("host", "path")).select(id_column, "host", "path", "v.rule", "v.verdict")


def filter_urls_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the address of every page."""
    return judge_urls(read_table(spark, root, "pages"), UrlJudge())
