"""Quality rules judged per host.

Each document is measured by simple text rules. A host's rate of failing documents is shrunk
towards the rate of all hosts by a beta prior fitted to the hosts themselves, so a host with three
documents is not judged on those three alone. Documents of hosts whose shrunk rate is too high are
rejected with their host. Everything here is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import WORD_BREAKS, written

SYMBOLS = "#*$%&|<>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_positions(words: Column) -> Column:
    """How many words lie in a three-word window whose words occur in the text at least twice.

    Windows are compared by a 64-bit hash: sorted by hash, a repeated window stands next to its equal.
    """
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return ((x["hash"] == F.get(ordered, i - 1)["hash"]) | (x["hash"] == F.get(ordered, i + 1)["hash"]))
        spans = F.transform(F.filter(ordered, same), lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2))
        return F.size(F.array_distinct(F.flatten(spans)))

    return F.when(F.size(words) < 4, 0).otherwise(_with(F.sort_array(windows), covered))


def measure(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text and with the counts the rules use; a null text counts as empty.

    ``n_words``, ``word_chars`` (letters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in repeated three-word windows).
    """
    text = F.coalesce(text_column, F.lit(""))
    breaks = f"[{WORD_BREAKS}]+"
    words = F.filter(F.split(text, breaks), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WORD_BREAKS, "") != "")
    counts = _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                             _repeated_positions(w).cast("long").alias("n_repeat_words")))
    measured = docs.withColumn("_counts", counts).withColumn("_dup_lines", _with(
        lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))
    return measured.select(
        *[c for c in docs.columns if c != text_column], F.col("_counts.n_words").alias("n_words"),
        F.length(F.translate(text, WORD_BREAKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.col("_dup_lines").cast("long").alias("n_dup_lines"), F.col("_counts.n_repeat_words").alias("n_repeat_words"))


def host_rates(rows: DataFrame, host_column: str, failed: Column) -> DataFrame:
    """``(host, documents, failures, failure_rate)``: the rate is the mean of each host's beta posterior.

    The prior has the mean and spread of the hosts' own rates (method of moments), and at least
    the weight of two documents. Null hosts count as one host.
    """
    hosts = rows.groupBy(F.col(host_column).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(failed).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    prior = hosts.agg((F.sum("failures") / F.sum("documents")).alias("mean"), F.var_pop(rate).alias("spread")).first()
    mean, spread = prior["mean"] or 0.0, prior["spread"] or 0.0
    weight = max(2.0, mean * (1 - mean) / max(spread, 1e-6) - 1)
    shrunk = (F.col("failures") + mean * weight) / (F.col("documents") + weight)
    return hosts.select("host", "documents", "failures", shrunk.alias("failure_rate"))


def judge(measured: DataFrame, host_column: str = "source", highest_rate: float = 0.5, least_words: int = 50,
          most_repeated_percent: int = 50) -> DataFrame:
    """Add ``base_failed`` (too few words or too many repeated ones), ``host_failure_rate`` and ``kept``.

    A document is kept when it passes and its host's shrunk failure rate is at most ``highest_rate``.
    ``measured`` is read twice, so it should be stored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    rows = measured.withColumn("base_failed", failed)
    hosts = written(host_rates(rows, host_column, F.col("base_failed")), "host-rates")
    hosts = hosts.select(F.col("host").alias("_host"), F.col("failure_rate").alias("host_failure_rate"))
    return (rows.join(hosts, rows[host_column].eqNullSafe(F.col("_host"))).drop("_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= highest_rate)))


def host_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and the verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return judge(written(measure(docs), "rule-counts")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate")
