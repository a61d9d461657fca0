"""Quality by perplexity under a Kneser-Ney model of trusted text.

The model covers runs of three words, so that words in senseless order show as well as odd ones. A word that trusted text
lacks is spelled by a second model, of runs of four characters, learned from the trusted words. Both are interpolated,
modified Kneser-Ney models.

The bits of a text are a plain sum: each run of one, two or three words that the model knows adds or saves some bits over
what shorter runs tell, and so does each context. The model grows with the trusted text and is never broadcast. It is dealt
into ranges of keys; each range gets the keys of all texts that fall into it and returns its part of their sums. So neither
texts nor probabilities travel, and documents take turns to keep the keys on disk few.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.sources.staging import discard, staged

WORDS, CHARACTERS = 3, 4  # the longest runs
# Tells the keys of the two models apart.
_SPELLING = 8
# About as many characters are assigned in Unicode.
_ANY_CHARACTER = 1 / 150_000
# Text counted or scored at once, unless a single document is longer.
CHARS_AT_ONCE = 2_000_000
# Documents are scored in up to so many turns, of at least so many characters.
TURNS, CHARS_A_TURN = 6, 20_000_000
# Unknown words spelled at once.
WORDS_AT_ONCE = 100_000
# Of a key's 64 bits, the upper ones tell its range. The lower 39 are sent, in 5 bytes with a mark for runs that are no context.
KEY_BYTES, NO_CONTEXT = 5, np.uint64(1 << 39)
RUNS_A_RANGE = 2_000_000


def _hashes(names: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(names, categorize=False).view(np.int64) if len(names) else np.empty(0, np.int64)


def _runs(parts: Sequence[Sequence[str]], order: int) -> np.ndarray:
    """Every run of ``order`` units as a column of hashes, each part starting after blanks."""
    start = [""] * (order - 1)
    codes, names = pd.factorize(np.array([*start, *(u for part in parts for u in (*part, *start))], object))
    ids = _hashes(names)[codes]
    last = np.flatnonzero(codes != 0)  # the first name is the blank
    return np.stack([ids[last - i] for i in range(order - 1, -1, -1)])


def _spelled(names: np.ndarray) -> np.ndarray:
    """The runs of characters of some words, each of which ends with a blank."""
    return _runs([f"{name} " for name in names], CHARACTERS)


def _key(units: np.ndarray, model: int) -> np.ndarray | np.int64:
    """Table keys of runs, given as one row per place."""
    key = np.uint64(model + len(units))
    for i, unit in enumerate(units[::-1].view(np.uint64)):
        key = key ^ (unit << np.uint64(13 * i + 1) | unit >> np.uint64(63 - 13 * i))
    return key.view(np.int64)


def _key_column(units: list[str], model: int) -> Column:
    """The same as :func:`_key`, for columns."""
    key = F.lit(model + len(units)).cast("long")
    for i, unit in enumerate(reversed(units)):
        key = key.bitwiseXOR(F.shiftleft(unit, 13 * i + 1).bitwiseOR(F.shiftrightunsigned(unit, 63 - 13 * i)))
    return key


def _parts(texts: pd.Series) -> Iterator[pd.Series]:
    """Texts in parts of about CHARS_AT_ONCE."""
    part = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
    return (rows for _, rows in texts.groupby(part.to_numpy()))


def run_counts(frames: DataFrame, runs: Callable[[pd.Series], np.ndarray], order: int) -> DataFrame:
    """How often each run stands in the only column of ``frames``; each task sends one row per distinct run and batch."""
    names = [f"u{i}" for i in range(order)]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for frame in frames for part in _parts(frame.iloc[:, 0])):
            found = runs(part)
            _, first, n = np.unique(_key(found, 0), return_index=True, return_counts=True)
            yield pd.DataFrame(found[:, first].T, columns=names).assign(n=n)

    return frames.mapInPandas(count, ", ".join(f"{u} long" for u in [*names, "n"])).groupBy(*names).agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, two and more, from how many sequences have small counts."""
    n = counts.agg(*[F.sum((F.col("n") == i).cast("long")) for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (float(x or 0) for x in n)
    if not (n1 and n2):
        return [0.5, 0.5, 0.5]
    share = n1 / (n1 + 2 * n2)
    found = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3 if n3 else 1.5]
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def kneser_ney_tables(counts: DataFrame, order: int, model: int, base: float) -> tuple[float, list[DataFrame]]:
    """One model: the bits of an unknown unit, and tables of ``key``, ``context`` and ``bits``, that of single units first.

    A single unit costs its ``bits``. Each longer run adds its own, mostly below zero, to what shorter ones tell of the last
    unit. With ``context``, they are what a run adds to the unit after it. The longest order uses counts; shorter ones count
    the distinct units that come before a run. ``base`` is the probability of a unit about which nothing is known; at 0,
    unknown units cost what is returned and whatever the caller adds.
    """
    units = [f"u{i}" for i in range(order)]
    by_order = {order: staged(counts)}
    for k in range(order - 1, 0, -1):
        by_order[k] = staged(by_order[k + 1].groupBy(*units[-k:]).agg(F.count("*").alias("n")))
    one, two, more = _discounts(by_order[1])
    less = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    total, rest = by_order[1].agg(F.sum("n"), F.sum(less) / F.sum("n")).first()
    total, rest = total or 1, rest or 1.0
    p = (F.col("n") - less) / F.lit(total) + F.lit(rest * base)
    found = staged(by_order[1].select(_key_column(units[-1:], model).alias("key"), F.lit(False).alias("context"), _bits_column(p), p.alias("p")))
    discard(by_order[1])
    tables = [found]
    for k in range(2, order + 1):
        one, two, more = _discounts(by_order[k])
        less = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        key, of, below = (_key_column(part, model) for part in (units[-k:], units[-k:-1], units[len(units) - k + 1 :]))
        alike = Window.partitionBy("of")
        shares = staged(by_order[k].select(key.alias("key"), of.alias("of"), below.alias("below"), "n", less.alias("less")).select(
            "key", "below", ((F.col("n") - F.col("less")) / F.sum("n").over(alike)).alias("own"),
            (F.sum("less").over(alike) / F.sum("n").over(alike)).alias("rest"),
            F.when(F.col("key") == F.max("key").over(alike), F.col("of")).alias("of"),  # names each context once
        ))
        discard(by_order[k])
        tables.append(staged(shares.filter("of is not null").select(F.col("of").alias("key"), F.lit(True).alias("context"), _bits_column(F.col("rest")))))
        lower = found.select(F.col("key").alias("below"), F.col("p").alias("p_below"))
        guess = F.col("rest") * F.col("p_below")
        p = F.col("own") + guess
        found = staged(shares.join(lower, "below").select("key", F.lit(False).alias("context"), _bits_column(p / guess), p.alias("p")))
        discard(shares)
        tables.append(found)
    return -math.log2(rest * (base or 1.0)), tables


def _bits_column(probability: Column) -> Column:
    return (-F.log2(probability)).alias("bits")


def _vocabulary(texts: DataFrame) -> DataFrame:
    """The distinct words of the column ``text``, with their keys."""

    def each(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for frame in frames for part in _parts(frame["text"])):
            names = np.array(list({w for text in part for w in (text or "").split()}), object)
            yield pd.DataFrame({"word": names, "key": _key(_hashes(names)[None], 0)})

    return texts.select("text").mapInPandas(each, "word string, key long").distinct()


def _find(keys: np.ndarray, bits: np.ndarray, wanted: np.ndarray, missing: float = 0.0) -> np.ndarray:
    """The bits of the wanted keys; ``keys`` are sorted."""
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[at] == wanted, bits[at], missing)


def spelling_bits(words: DataFrame, unknown: float, letters: DataFrame) -> DataFrame:
    """Per row of ``words``: its key and the bits that its spelling takes. ``letters`` and ``unknown`` are the model of characters."""
    block = F.pmod(F.xxhash64("word"), F.lit(words.count() // WORDS_AT_ONCE + 1))
    dealt = words.select(block.alias("block"), "word", "key").repartition("block")

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, part in frame.groupby("block"):
                runs = _spelled(part["word"])
                yield pd.DataFrame({"key": np.unique([_key(runs[-k:], _SPELLING) for k in range(1, CHARACTERS + 1)])}).assign(block=number)
                yield pd.DataFrame({"key": np.unique([_key(runs[-k:-1], _SPELLING) for k in range(2, CHARACTERS + 1)])}).assign(block=number)

    # A block may ask for the same key several times, which does no harm.
    answers = dealt.mapInPandas(ask, "key long, block long").distinct().join(letters, "key")

    def score(part: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("key")
        after, ends = (known[known["context"].astype(bool) == c] for c in (True, False))
        after, ends = ((x["key"].to_numpy(np.int64), x["bits"].to_numpy(float)) for x in (after, ends))
        runs = _spelled(part["word"])
        bits = _find(*ends, _key(runs[-1:], _SPELLING), unknown)
        for k in range(2, CHARACTERS + 1):
            bits += _find(*after, _key(runs[-k:-1], _SPELLING)) + _find(*ends, _key(runs[-k:], _SPELLING))
        of_word = np.repeat(np.arange(len(part)), part["word"].str.len() + 1)
        return part[["key"]].assign(bits=np.bincount(of_word, bits, len(part)))

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, "key long, bits double")


def _dealt(table: DataFrame, ranges: int) -> DataFrame:
    """A table of the model with one row per range: what remains of the keys, and their bits."""

    def pack(group: tuple, part: pd.DataFrame) -> pd.DataFrame:
        keys = part["key"].to_numpy(np.int64).view(np.uint64) & (NO_CONTEXT - np.uint64(1))
        return pd.DataFrame({"range": [group[0]], "context": [group[1]], "known": [keys.tobytes()], "bits": [part["bits"].to_numpy(np.float64).tobytes()]})

    number = F.pmod(F.shiftrightunsigned("key", 39), F.lit(ranges)).cast("int").alias("range")
    return table.select("key", "context", "bits").groupBy(number, "context").applyInPandas(pack, "range int, context boolean, known binary, bits binary")


def language_model(texts: DataFrame, docs: DataFrame) -> tuple[int, DataFrame]:
    """What the column ``text`` of ``texts`` tells about that of ``docs``: how many ranges of keys there are, and their tables."""
    texts = staged(texts.select("text"))
    unknown_word, words = kneser_ney_tables(run_counts(texts, lambda part: _runs([(t or "").split() for t in part], WORDS), WORDS), WORDS, 0, 0.0)
    unknown_letter, letters = kneser_ney_tables(run_counts(_vocabulary(texts).select("word"), _spelled, CHARACTERS), CHARACTERS, _SPELLING, _ANY_CHARACTER)
    discard(texts)
    # What the discounts leave of single words goes to unknown ones, by their spelling.
    new = staged(_vocabulary(docs).join(words[0].select("key"), "key", "left_anti"))
    all_letters = functools.reduce(DataFrame.union, [t.select("key", "context", "bits") for t in letters])
    spelled = spelling_bits(new, unknown_letter, all_letters)
    words.append(staged(spelled.select("key", F.lit(False).alias("context"), (F.col("bits") + unknown_word).alias("bits"))))
    discard(new, *letters)
    ranges, dealt = sum(t.count() for t in words) // RUNS_A_RANGE + 12, []
    for table in words:
        dealt.append(staged(_dealt(table, ranges)))
        discard(table)
    return ranges, functools.reduce(DataFrame.union, dealt)


def _asked(texts: pd.Series, ids: np.ndarray, ranges: int) -> Iterator[dict]:
    """The keys of all runs in some texts, by range, with the ids of their texts and how many keys each has there."""
    parts = [(text or "").split() for text in texts]
    hashes = _hashes(np.array(["", *(w for part in parts for w in ("", "", *part))], object))
    of_text = np.repeat(np.arange(len(parts)), [len(part) + 1 for part in parts])
    # From the second blank before each text on, which is the context of its first word.
    at = np.arange(len(of_text)) + of_text + 2
    units = np.stack([hashes[at - 2], hashes[at - 1], hashes[at]])
    keys = np.stack([_key(units[-k:], 0).view(np.uint64) for k in range(1, WORDS + 1)], axis=1)
    place = ((keys >> np.uint64(39)) % np.uint64(ranges)).astype(np.uint16 if ranges < 65536 else np.int64).ravel()
    keys &= NO_CONTEXT - np.uint64(1)
    keys[np.append(of_text[1:] != of_text[:-1], True)] |= NO_CONTEXT
    keys[:, -1] |= NO_CONTEXT
    order = np.argsort(place, kind="stable")
    packed = keys.ravel()[order].view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    of_key, ends = np.repeat(of_text, WORDS)[order], np.cumsum(np.bincount(place, minlength=ranges))
    for number, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
        n = np.bincount(of_key[start:end], minlength=len(parts)).astype(np.int32)
        # The first range hears of every text, and so can tell how often a text stands.
        here = np.flatnonzero((n > 0) | (number == 0))
        if len(here):
            yield {"range": number, "ids": ids[here].tobytes(), "n": n[here].tobytes(), "keys": packed[start:end].tobytes()}


def _joined(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _sums(group: tuple, asked: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """One range's part of the bits of each text."""
    raw = np.zeros((sum(map(len, asked["keys"])) // KEY_BYTES, 8), np.uint8)
    raw[:, :KEY_BYTES] = _joined(asked["keys"], np.uint8).reshape(-1, KEY_BYTES)
    keys = raw.view(np.uint64).ravel()
    known, place = np.unique(_joined(model["known"], np.uint64), return_inverse=True)
    after = np.repeat(model["context"].to_numpy(bool), model["known"].map(len).to_numpy(int) // 8)
    values = _joined(model["bits"], np.float64)
    # One more place at the end, with no bits, is for keys that the model lacks.
    own, rest = (np.bincount(place[of], values[of], len(known) + 1) for of in (~after, after))
    at = pd.Index(known).get_indexer(keys & (NO_CONTEXT - np.uint64(1)))
    bits = own[at] + np.where(keys < NO_CONTEXT, rest[at], 0.0)
    ids, n = _joined(asked["ids"], np.int64), _joined(asked["n"], np.int32)
    return pd.DataFrame({"id": ids, "bits": np.bincount(np.repeat(np.arange(len(ids)), n), bits, len(ids)), "times": int(group[0] == 0)})


def document_bits(docs: DataFrame, ranges: int, model: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, n_chars and the bits that the model needs for the whole text."""
    row_id = F.xxhash64("doc_id", "text").alias("id")

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (part for frame in frames for part in _parts(frame.set_index("id")["text"])):
            yield pd.DataFrame(_asked(part, part.index.to_numpy(np.int64), ranges), columns=["range", "ids", "n", "keys"])

    turns, sums = min(TURNS, (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_A_TURN + 1), []
    for turn in range(turns):
        now = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(turns)) == turn).select(row_id, "text")
        asked = now.mapInPandas(ask, "range int, ids binary, n binary, keys binary")
        parts = asked.groupBy("range").cogroup(model.groupBy("range")).applyInPandas(_sums, "id long, bits double, times int")
        # Rows that are equal have one id and share its sum.
        sums.append(staged(parts.groupBy("id").agg((F.sum("bits") / F.sum("times")).alias("bits"))))
    rows = docs.select(row_id, "doc_id", "lang", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    return rows.join(functools.reduce(DataFrame.union, sums), "id").drop("id")


def judge_by_perplexity(
    docs: DataFrame, trusted: DataFrame, tail: float = 0.001, margin: float = 1.5, prior_chars: int = 200
) -> DataFrame:
    """Per row of ``docs``: doc_id, lang, n_chars, perplexity (per character) and kept.

    ``trusted`` lists the doc_id of trusted documents. The model learns from all text of half of them; the other half,
    which it has not seen, tells how good text scores in each language. A document goes if its bits per character lie ``margin``
    times as far from the median as those of all but a ``tail`` of these, on either side, since endless repetition is
    too easy to foresee. Short texts vary more, so ``prior_chars`` characters of average text are added to each.
    Text that the model learned from is foreseen too well to be judged; it is trusted and stays.
    Languages without trusted text, and documents without a language, use the limits of all. A NULL or empty text is
    not kept. Without trusted text every other document is kept.
    """
    half = F.xxhash64(F.lit("half"), "doc_id") % 2 == 0
    learned = docs.select("doc_id", "text").join(trusted.select("doc_id").filter(half), "doc_id", "left_semi")
    known = trusted.select("doc_id").filter("doc_id is not null").distinct().withColumn("learned", half)
    scored = staged(document_bits(docs, *language_model(learned, docs))).join(known, "doc_id", "left")
    unseen = ~F.col("learned") & (F.col("n_chars") > 0)
    mean = scored.filter(unseen).agg(F.sum("bits") / F.sum("n_chars")).first()[0] or 0.0
    rate = (F.col("bits") + prior_chars * mean) / (F.col("n_chars") + prior_chars)
    rated = staged(scored.withColumn("rate", rate))
    low, middle, high = (F.get(F.percentile_approx("rate", [tail, 0.5, 1 - tail], 100_000), F.lit(i)) for i in range(3))
    limits = [(middle - margin * (middle - low)).alias("low"), (middle + margin * (high - middle)).alias("high")]
    overall = rated.filter(unseen).agg(*limits).first()
    by_lang = rated.filter(unseen & F.col("lang").isNotNull()).groupBy(F.col("lang").alias("of_lang")).agg(*limits)
    # Without any trusted text there is no limit.
    least = F.coalesce("low", F.lit(overall["low"]), F.lit(float("-inf")))
    most = F.coalesce("high", F.lit(overall["high"]), F.lit(float("inf")))
    return rated.join(by_lang, F.col("lang") == F.col("of_lang"), "left").select(
        "doc_id", "lang", "n_chars", F.pow(F.lit(2.0), F.try_divide("bits", "n_chars")).alias("perplexity"),
        ((F.col("n_chars") > 0) & (F.coalesce("learned", F.lit(False)) | F.col("rate").between(least, most))).alias("kept"),
    )
