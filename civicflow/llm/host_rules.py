"""Quality rules judged by host: documents of a host go when its pages keep breaking the rules.

Each document is first held against base rules (too short, too repetitive), which decide on it alone, and against
looser ones (many symbols, repeated lines), which only count towards its host (its ``source``). The share of failures
of a whole host says more than one page, but small hosts have noisy shares, so each share is shrunk towards that of the
other hosts with a beta prior fitted to how much hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.beta_prior import discounted, inherited, sibling_weight, surely
from civicflow.sources.staging import staged
from civicflow.llm.text import BLANKS, WORD, bind, words

SYMBOLS = "#*$%&|<>"


def _repeated_words(tokens: Column) -> Column:
    """Words lying in a three-word window that the text holds at least twice."""
    windows = F.when(
        F.size(tokens) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - 3),
            lambda i: F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(ordered: Column) -> Column:
        alike = lambda s, i: F.coalesce(F.get(ordered, i)["h"] == s["h"], F.lit(False))
        twice = F.filter(ordered, lambda s, i: alike(s, i - 1) | alike(s, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda s: F.array(s["i"], s["i"] + 1, s["i"] + 2)))))

    def count(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        # Most texts repeat no window; only the others pay for sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bind(F.sort_array(placed), covered))

    return bind(windows, count)


def rule_counts(docs: DataFrame) -> DataFrame:
    """Per document the figures that the rules use, with ``host`` (the source), ``base_failed`` and ``failed``.

    ``failed`` also holds for texts with more than one symbol in ten words, or with over 30 % repeated lines. A NULL or blank text has no words and fails. Texts are read whole.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = bind(
        words(F.col("text")),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words")),
    )
    measured = docs.select(
        "doc_id",
        F.col("source").alias("host"),
        counts.alias("of_words"),
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("lines"),
    )
    n, repeated = F.col("of_words.n_words"), F.col("of_words.n_repeat_words")
    base_failed = (n < 50) | (100 * repeated > 50 * n)
    untidy = (10 * F.col("n_symbols") > n) | (10 * F.col("lines.again") > 3 * F.col("lines.n"))
    return measured.select(
        "doc_id", "host", n, "word_chars", "n_symbols", F.col("lines.again").alias("n_dup_lines"), repeated,
        base_failed.alias("base_failed"), (base_failed | untidy).alias("failed"),
    )


def host_verdicts(judged: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, and whether the host is kept.

    ``judged`` has host and failed. A host's prior has the mean of the other hosts, each a single example however large.
    A host goes if its rate is above ``max_rate`` even at the lower end of its posterior.
    """
    hosts = staged(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("hits")))
    weight = sibling_weight(hosts)
    n, hits, worth = F.col("n"), F.col("hits"), discounted(F.col("n"), weight)
    total = hosts.agg(F.sum(worth).alias("n"), F.sum(worth * hits / n).alias("hits")).first()
    # Before any document is seen, a rate is as likely as its opposite; that counts for one document.
    known = (total["n"] or 0.0) + 1 - worth
    mean = ((total["hits"] or 0.0) + 0.5 - worth * hits / n) / known
    prior = inherited(known, weight)
    rate = (hits + prior * mean) / (n + prior)
    return hosts.select("host", "n", hits.alias("failed"), rate.alias("rate"), (surely(rate, n + prior) <= max_rate).alias("host_kept"))


def judge_by_host(docs: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Rule figures per document with ``kept``: false if a base rule fails or the host's shrunk rate is surely too high.

    Documents without a source share one host. A repeated row is judged each time it stands in ``docs``.
    Only doc_id, text and source are read, so other columns never clash. No documents, no rows.
    """
    judged = staged(rule_counts(docs))
    hosts = host_verdicts(judged, max_rate).select(F.col("host").alias("of_host"), "rate", "host_kept")
    return judged.join(hosts, F.col("host").eqNullSafe(F.col("of_host"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"), F.col("rate").alias("host_rate"),
    )
