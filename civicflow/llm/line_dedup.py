"""Removing lines and passages that stand earlier in the corpus, word for word or with one word edited.

Long lines are compared in pieces of a sentence or a few, so that a passage is also found within other text, or with an
edit here and there. Pieces end where the words around say so, and thus alike wherever a passage stands.

Lines at most one word apart share a variant: what is left when one word is deleted. Written out for every line, the
variants would outweigh the corpus. An edit leaves one half of a line untouched, though, so only lines that share a half
with another line get variants, and only for words of the other half. Equal variants with the word missing at the same
place are one substitution apart; a line that equals a variant of another is one insertion apart. Each group of equal
variants needs only its earliest line, so no pairs are written out, however common a line is.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.sources.staging import staged
from civicflow.llm.text import bind, words

_CHUNK = 256
# Lines of more characters are compared in pieces.
_LONG = 300
# Pieces of more characters without the end of a sentence are cut again.
_ENDLESS = 600
# A piece ends with a sentence, if the next one has at least 8 words; shorter sentences stay with the one before. Ends of
# sentences are marked by line feeds first, which is much faster than one pattern for all.
_STOPS = (". ", "! ", "? ")
_BEFORE_SHORT = r"\n(?!(?:[^ \n]*+ ){7}[^\n])"
# Without sentences, a piece ends with a word that repeats its first letter, if none of the next seven does. That is as
# good as random, but the same everywhere.
_WORD_END = r"((?<!\S)(\S)\S*?\2\S*+) (?=(?:(?!(\S)\S*?\3)\S++\s++){7}\S)"


def _running_xor(hashes: Column) -> Column:
    """Each prefix's exclusive or, from the empty one to the whole array. Chunks keep long arrays cheap to build."""

    def short(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1).bitwiseXOR(x))))

    starts = F.sequence(F.lit(0), F.size(hashes), F.lit(_CHUNK))
    parts = F.transform(starts, lambda at: short(F.slice(hashes, at + 1, _CHUNK)))

    def joined(inner: Column) -> Column:
        return bind(
            short(F.transform(inner, lambda p: F.element_at(p, -1))),
            lambda before: F.flatten(F.transform(inner, lambda p, i: F.transform(
                F.when(i == F.size(inner) - 1, p).otherwise(F.slice(p, 1, _CHUNK)), lambda x: x.bitwiseXOR(F.get(before, i))))),
        )

    return bind(parts, joined)


def _pieces(line: Column) -> Column:
    """A line's pieces in order; joined by blanks, they make up the whole line."""
    marked = line
    for stop in _STOPS:
        marked = F.replace(marked, F.lit(stop), F.lit(stop[0] + "\n"))

    def cut(pieces: Column) -> Column:
        again = F.transform(pieces, lambda p: F.when(F.length(p) > _ENDLESS, F.split(F.regexp_replace(p, _WORD_END, "$1\n"), "\n")).otherwise(F.array(p)))
        return F.when(F.exists(pieces, lambda p: F.length(p) > _ENDLESS), F.flatten(again)).otherwise(pieces)

    def joined(pieces: Column) -> Column:
        """A first piece of fewer than 8 words is joined to the next."""
        short = (F.size(pieces) > 1) & (F.size(F.split(F.get(pieces, F.lit(0)), " ")) < 8)
        return F.when(short, F.concat(F.array(F.array_join(F.slice(pieces, 1, 2), " ")), F.slice(pieces, 3, F.size(pieces)))).otherwise(pieces)

    sentences = F.split(F.regexp_replace(marked, _BEFORE_SHORT, " "), "\n")
    return F.when(F.length(line) > _LONG, bind(bind(sentences, cut), joined)).otherwise(F.array(line))


def _words(line: Column) -> Column:
    """As :func:`words`, but faster for lines without other white space than blanks."""
    return F.when(line.rlike("[\t\x0b\f\r]"), words(line)).otherwise(F.array_remove(F.split(line, " "), ""))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Pieces of lines long enough to compare, with their place, a hash of their words and those of their halves."""
    numbered = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "whole"))
    pieces = numbered.select("doc_id", "line_no", F.posexplode(_pieces(F.col("whole"))).alias("piece", "line"))
    # An array of one or none: as a filter, Spark would split each line into words a second time.
    hashed = bind(_words(F.col("line")), lambda w: F.when(
        F.size(w) >= min_words, F.array(F.struct(F.xxhash64(w).alias("line_hash"), _halves(w, min_words).alias("halves")))))
    return pieces.select("doc_id", "line_no", (F.col("piece") + 1).alias("piece"), "line", F.inline(hashed))


def _halves(line: Column, min_words: int) -> Column:
    """Hashes of about half a line's words, from its start and from its end, and where an edit outside them can lie.

    The number of words hashed changes with every fourth word of length. Lines at such a step also have the hashes of
    the next shorter ones, so lines at most one word apart in length always have halves of a common length.
    """
    n = F.size(line)

    def both(half: Column) -> list[Column]:
        return [
            F.struct(F.xxhash64(half, F.lit(0), F.slice(line, 1, half)).alias("key"), half.alias("start"), n.alias("end")),
            F.struct(F.xxhash64(half, F.lit(1), F.slice(line, n - half + 1, half)).alias("key"), F.lit(0).alias("start"), (n - half).alias("end")),
        ]

    half = (F.floor(n / 4) * 2).cast("int")
    step = (n % 4 == 0) & (n > min_words)
    return F.when(step, F.array(*both(half), *both(half - 2))).otherwise(F.array(*both(half)))


def _variants(line: Column, start: Column, end: Column) -> Column:
    """The whole line (gap -1) and the line without each word from ``start`` to before ``end``, as hashes.

    A word counts with its place, so the hash without one word combines a prefix with a suffix moved by one.
    """
    here = F.transform(line, lambda w, i: F.xxhash64(w, i))
    moved = F.transform(line, lambda w, i: F.xxhash64(w, i - 1))

    def build(left: Column, right: Column) -> Column:
        cut = F.transform(F.sequence(start, end - 1), lambda i: F.struct(
            F.get(left, i).bitwiseXOR(F.element_at(right, -1)).bitwiseXOR(F.get(right, i + 1)).alias("variant"), i.alias("gap")))
        return F.concat(F.array(F.struct(F.element_at(left, -1).alias("variant"), F.lit(-1).alias("gap"))), cut)

    return bind(_running_xor(here), lambda left: bind(_running_xor(moved), lambda right: build(left, right)))


def _candidates(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that share a half with another line, and the part of each in which an edit can lie."""
    keyed = lines.select("line_hash", F.inline("halves"))
    common = keyed.groupBy("key").agg(F.min("line_hash").alias("x"), F.max("line_hash").alias("y")).filter("x != y").select("key")
    return keyed.join(common, "key", "left_semi").groupBy("line_hash").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def _earlier(cut: DataFrame, near: DataFrame) -> DataFrame:
    """For variants that ask: line_hash and ``other``, an earlier line one word apart among those that tell."""
    line = F.struct("first", "line_hash")
    by_gap = cut.groupBy("variant", "gap").agg(F.min(F.when(F.col("tells"), line)).alias("one"))
    by_variant = by_gap.groupBy(F.col("variant").alias("of")).agg(
        F.min(F.when(F.col("gap") < 0, F.col("one"))).alias("whole"), F.min(F.when(F.col("gap") >= 0, F.col("one"))).alias("cut")
    )
    # A cut line is near to those cut at the same place and to the whole one; a whole line to all that are cut.
    earliest = by_gap.join(by_variant, F.col("variant") == F.col("of")).select(
        "variant", "gap", F.when(F.col("gap") < 0, F.col("cut")).otherwise(F.least("one", "whole")).alias("earlier")
    )
    found = cut.filter("asks").join(earliest, ["variant", "gap"]).filter(F.col("earlier.first") < F.col("first"))
    pairs = found.groupBy("line_hash").agg(F.min("earlier").alias("e")).select("line_hash", F.col("e.line_hash").alias("other"))
    checked = staged(_compared(pairs, near))
    right, wrong = checked.filter("near").select("line_hash", "other"), checked.filter("not near").select("line_hash")
    if wrong.isEmpty():
        return right
    # Different words had equal hashes: these few lines are compared with every earlier one that shares a variant.
    others = cut.filter("tells").select("variant", F.col("line_hash").alias("other"), F.col("first").alias("before"), F.col("gap").alias("other_gap"))
    shared = cut.join(wrong, "line_hash", "left_semi").join(others, "variant").filter("before < first and (gap = other_gap or least(gap, other_gap) < 0)")
    again = _compared(shared.select("line_hash", "other", "before").distinct(), near).filter("near")
    return staged(right.union(again.groupBy("line_hash").agg(F.min_by("other", "before").alias("other"))))


def _edited(near: DataFrame) -> DataFrame:
    """Hashes of the lines that are one word apart from an earlier line that stays.

    A line without an earlier near one stays, and those near to it go. What is left was near only to lines that went or
    are left too, and is judged again by itself. That ends, as the earliest line left always stays; most often at once.
    """
    variants = F.inline(bind(words(F.col("line")), lambda w: _variants(w, F.col("start"), F.col("end"))))
    cut = staged(near.select("line_hash", "first", variants))
    gone, left = [], cut.withColumns({"asks": F.lit(True), "tells": F.lit(True)})
    while True:
        found = _earlier(left, near)
        later = found.select("line_hash")
        by_stayer = found.join(later.withColumnRenamed("line_hash", "other"), "other", "left_anti").select("line_hash")
        gone.append(by_stayer)
        unsure = staged(later.join(by_stayer, "line_hash", "left_anti").distinct())
        if unsure.isEmpty():
            break
        # The earliest near line of these went or is unsure itself; a later one may stay.
        is_unsure, is_later = unsure.withColumn("asks", F.lit(True)), later.distinct().withColumn("late", F.lit(True))
        roles = left.drop("asks", "tells").join(is_unsure, "line_hash", "left").join(is_later, "line_hash", "left")
        roles = roles.select("line_hash", "first", "variant", "gap", F.col("asks").isNotNull().alias("asks"), F.col("late").isNull().alias("tells"))
        by_others = _earlier(staged(roles), near).select("line_hash")
        gone.append(by_others)
        still = unsure.join(by_others, "line_hash", "left_anti")
        left = staged(cut.join(still, "line_hash", "left_semi")).withColumns({"asks": F.lit(True), "tells": F.lit(True)})
    return functools.reduce(DataFrame.union, gone)


def _compared(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``pairs`` with ``near``, whether the words of the two lines are at most one edit apart."""
    own = lines.select("line_hash", F.col("line").alias("a"))
    both = pairs.join(own, "line_hash").join(own.select(F.col("line_hash").alias("other"), F.col("a").alias("b")), "other")
    near = bind(words(F.col("a")), lambda a: bind(words(F.col("b")), lambda b: _one_word_apart(a, b)))
    return both.select(*pairs.columns, near.alias("near"))


def _one_word_apart(a: Column, b: Column) -> Column:
    """Whether the edit distance of two lines, counted in words, is at most one."""
    gap = F.greatest(F.size(a), F.size(b))
    differs = F.filter(F.sequence(F.lit(0), gap - 1), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))

    def rest(x: Column, at: Column, skip: Column) -> Column:
        return F.slice(x, at + 1 + skip.cast("int"), F.size(x))

    return bind(F.coalesce(F.get(differs, F.lit(0)), gap), lambda at: rest(a, at, F.size(a) >= F.size(b)) == rest(b, at, F.size(b) >= F.size(a)))


def repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Per document with text to remove: doc_id and ``removed``, a sorted array of ``line_no`` (from 0) and ``pieces``.

    A line goes if an equal one stands earlier, in a document with a smaller doc_id or higher up in its own; also if an
    earlier line that stays differs by one inserted, deleted or replaced word. Long lines are judged piece by piece.
    ``pieces`` lists the numbers of those that go, from 1; most lines have one. Pieces of fewer than ``min_words``
    words stay.
    """
    lines = staged(_lines(docs, min_words))
    place = F.struct("doc_id", "line_no", "piece")
    copied = lines.groupBy("line_hash").count().filter("count > 1").select("line_hash", F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))
    judged = staged(_candidates(lines).union(copied).groupBy("line_hash").agg(F.max("start").alias("start"), F.max("end").alias("end")))
    found = lines.select("doc_id", "line_no", "piece", "line_hash", "line").join(judged, "line_hash")
    firsts = staged(found.groupBy("line_hash", "start", "end").agg(F.min(place).alias("first"), F.first(F.when(F.col("start").isNotNull(), F.col("line"))).alias("line")))
    edited = staged(_edited(firsts.filter("start is not null"))).withColumn("edited", F.lit(True))
    verdicts = firsts.select("line_hash", "first").join(edited, "line_hash", "left")
    later = lines.select("doc_id", "line_no", "piece", "line_hash").join(verdicts, "line_hash").filter(F.col("edited") | (place > F.col("first")))
    by_line = later.groupBy("doc_id", "line_no").agg(F.collect_set("piece").alias("pieces"))
    return by_line.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("line_no", "pieces"))).alias("removed"))


def _without(text: Column, removed: Column) -> Column:
    """A text without the lines and pieces in ``removed``; a line that loses all its pieces goes as a whole."""

    def shorter(line: Column, gone: Column) -> Column:
        kept = lambda pieces: F.transform(F.array_except(F.sequence(F.lit(1), F.size(pieces)), gone), lambda i: F.get(pieces, i - 1))
        left = bind(_pieces(line), kept)
        return bind(left, lambda x: F.when(F.size(x) > 0, F.array(F.array_join(x, " "))).otherwise(F.array().cast("array<string>")))

    def build(lines: Column) -> Column:
        # Before each changed line, and after the last, the lines in between stay as they are.
        def span(i: Column) -> Column:
            start = F.coalesce(F.when(i > 0, F.get(removed, i - 1)["line_no"] + 1), F.lit(0))
            end = F.coalesce(F.get(removed, i)["line_no"], F.size(lines))
            gone = F.get(removed, i)["pieces"]
            changed = F.when(gone.isNull(), F.array().cast("array<string>")).otherwise(shorter(F.get(lines, end), gone))
            return F.concat(F.slice(lines, start + 1, end - start), changed)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), span)), "\n")

    return bind(F.split(text, "\n"), build)


def without_repeated_lines(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` with its own columns, its texts without the lines and pieces that :func:`repeated_lines` finds.

    Every document stays, if need be with an empty text. NULL texts and rows without a doc_id are left as they are;
    rows that repeat a doc_id lose the same lines.
    """
    removed = repeated_lines(docs, min_words).select(F.col("doc_id").alias("__of"), F.col("removed").alias("__removed"))
    joined = docs.join(removed, docs["doc_id"] == removed["__of"], "left")
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("__removed")))
    return joined.withColumn("text", text).select(*[f"`{c}`" for c in docs.columns])
