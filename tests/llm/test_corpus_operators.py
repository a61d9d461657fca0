"""Corpus operators on small documents, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import elias_fano, host_reputation, host_rules, language_vectors, line_dedup, near_duplicates
from civicflow.llm import perplexity, projection_forest, sequence_packing, source_mixing, token_store
from civicflow.llm.components import components
from civicflow.llm.token_ids import WordCachingTokenizer

# n_words and kept clash with columns that operators make themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words int, kept string, block int"
WORDS = "river stone carries light over the old bridge where people gather each morning to sell bread and talk".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1, 80)
    texts = [base, base.upper(), base.replace("bridge", "tower", 1), sentence(2, 90), None, "", " \n\t ", "word", "$$$ ***", sentence(3, 30_000)]
    texts += [sentence(i, 60) + "\n" + sentence(99, 12) for i in range(10, 20)]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, None, 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_elias_fano_round_trip_and_select():
    random_ = np.random.default_rng(0)
    for values in ([], [7], [-5, -5, 3], np.sort(random_.integers(0, 10**12, 3000)), np.cumsum(random_.integers(0, 5, 5000))):
        coded = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.int64)))
        assert coded.values().tolist() == list(values)
        assert [coded.select(i) for i in range(0, len(values), 37)] == list(values)[::37]


def test_word_by_word_ids_equal_whole_text_ids(tokenizer):
    texts = ["", " ", "  a  b ", "a\t b\n\n c", "It's  'S don't", "x \x1c! y", "é ́a", "<|endoftext|> a", "a\xa0b", "\nA.\nB, c", "Été. 123"]
    own = WordCachingTokenizer(tokenizer, max_cached=3)
    for text in texts:
        assert np.frombuffer(own.encode(text), own.dtype).tolist() == own._tokenizer.encode(text, add_special_tokens=False).ids


def test_token_store_round_trip(spark, docs, tokenizer, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "t"), tokenizer, 2)
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    whole, start = WordCachingTokenizer(tokenizer)._tokenizer, 0
    assert [r.doc_id for r in rows] == sorted([*texts, 3])
    for r in rows:
        assert (r.start, r.ids) == (start, [*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, 2])
        start += r.n_tokens


def test_packing_fills_sequences_without_gaps(docs, tokenizer):
    rows = sequence_packing.pack_documents(docs, tokenizer, 2, length=128, max_documents=3).collect()
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        assert sum(p.length for p in pieces) <= 128 and len(pieces) <= 3
    empty = [r for r in rows if r.doc_id == 4]
    assert [(r.length, r.ids_crc32) for r in empty] == [(1, zlib.crc32(b"\x02\0\0\0"))]


def test_packing_keeps_to_a_limit_of_attention(docs, tokenizer):
    by_sequence: dict = {}
    for r in sequence_packing.pack_documents(docs, tokenizer, 2, length=128, max_attention=5000).collect():
        by_sequence.setdefault(r.sequence_id, []).append(r.length)
    assert all(sum(n * n for n in lengths) <= 5000 and sum(lengths) <= 128 for lengths in by_sequence.values())


def test_short_pieces_fill_all_sequences_that_long_ones_left_open():
    open_ = sequence_packing.OpenSequences((1024, 1024, 1024**2), (1.0, 0.01, 0.01), 0)
    assert len({open_.place(n)[0] for n in [600] * 10_000 + [400] * 10_000}) == 10_000


def test_each_piece_goes_where_the_weighted_norm_is_least():
    limits, weights, pick = np.array([100, 4, 5000]), np.array([1.0, 0.5, 0.5]), random.Random(6)
    open_, rooms = sequence_packing.OpenSequences(tuple(limits.tolist()), tuple(weights), 0), {}
    norm = lambda left: (weights * np.square(left / limits)).sum()
    for _ in range(3000):
        n = pick.randint(1, 70)
        need = np.array([n, 1, n * n])
        best = min((norm(room - need) for room in rooms.values() if (room >= need).all()), default=None)
        found, offset = open_.place(n)
        assert (found in rooms) == (best is not None)
        room = rooms.get(found, limits)
        assert offset == 100 - room[0] and (room >= need).all() and (best is None or norm(room - need) == pytest.approx(best))
        rooms[found] = room - need
        if not rooms[found].all():
            del rooms[found]


@pytest.fixture(scope="module")
def near_the_limit(spark):
    """Copies of one text with two or three words changed in each: about half of all pairs are similar enough."""
    pick, rows = random.Random(8), []
    for i in range(80):
        words = sentence(5, 150).split()
        for at in pick.sample(range(150), 2 + i % 2):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("table", ["docs", "near_the_limit"])
def test_near_duplicates_equal_brute_force(request, table):
    docs = request.getfixturevalue(table)

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_lines_go_if_one_word_apart_from_an_earlier_one(spark):
    line = "one two three four five six seven eight nine ten"
    texts = [line, line.replace("four ", ""), line.replace("ten", "x"), line + " more", line.replace("two", "x").replace("six", "y"), f"short one\n{line}", None, "a b c\na b c"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, removed int")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: line, 1: "", 2: "", 3: "", 4: texts[4], 5: "short one", 6: None, 7: texts[7]}


def test_passages_go_from_within_other_text_and_despite_several_edits(spark):
    name = lambda who, i: " ".join(f"{who}{i}x{j}" for j in range(10)) + "."
    passage = [name("p", i) for i in range(8)]
    edited = " ".join(passage).replace("p1x4", "new").replace("p6x2 ", "")
    texts = ["head\n" + " ".join(passage), f"{name('a', 0)} {' '.join(passage)} {name('a', 1)}\nlast", edited, " ".join(name("b", i) for i in range(8))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: f"{name('a', 0)} {name('a', 1)}\nlast", 2: "", 3: texts[3]}


def test_lines_of_one_template_with_two_new_words_stay(spark):
    texts = [f"the order {i} was sent to customer c{i} on the same day" for i in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0


def test_equal_hashes_of_different_lines_change_nothing(spark, monkeypatch):
    pick, texts = random.Random(4), []
    for i in range(60):
        words = sentence(i % 6, 10).split()
        for at in pick.sample(range(10), i % 3):
            words[at] = f"new{i}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    exact = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    variants = line_dedup._variants
    few = lambda v: F.struct(F.pmod(v["variant"], F.lit(5)).alias("variant"), v["gap"].alias("gap"))
    monkeypatch.setattr(line_dedup, "_variants", lambda *line: F.transform(variants(*line), few))
    assert exact and {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == exact


def test_host_rules_count_whole_texts(spark):
    text = "a b c d a b c #1 |\nsame line\nsame line\n\n\n"
    rows = [(1, text, "h"), (2, None, None), (3, sentence(5, 200), "h")]
    got = {r.doc_id: r for r in host_rules.judge_by_host(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words) == (13, 26, 2, 1, 6)
    assert got[2].n_words == 0 and got[2].base_failed and got[3].n_words == 200


def test_longest_rule_wins_for_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    urls = ["http://A.example.NET/en/1?x", "http://a.example.net/de/", "https://x.org/fr/2#t", "http://x.org/de", "no scheme", None, "http://notnet/", "http://x.net"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = [(r.host, r.path, r.rule) for r in sorted(host_reputation.judge_urls(pages, rules).collect())]
    assert got == [("a.example.net", "/en/1", "example.net/en/"), ("a.example.net", "/de/", "net/"), ("x.org", "/fr/2", "org/fr/"), ("x.org", "/de", None), ("", "", None), ("", "", None), ("notnet", "/", None), ("x.net", "", None)]


def test_sources_fill_to_their_weights_and_caps(spark):
    sizes = {"a": 100, "b": 4000, "c": 6000}
    rows = [(1000 * k + i, "w " * 10, s) for k, s in enumerate(sizes) for i in range(sizes[s] // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mixing.mix_sources(docs).toPandas()
    targets = got.groupby("source_size")["target"].first().to_dict()
    assert targets == pytest.approx({100: 300, 4000: 9800 * 2 / 3, 6000: 9800 / 3})  # a stops at three epochs
    assert all(abs(part["taken"].sum() - part["target"].iloc[0]) <= 10 for _, part in got.groupby("source_size"))
    assert (got["taken"] <= 3 * got["size"]).all()


def test_languages_are_told_apart(spark):
    german = "der alte fluss und die kleine stadt zwischen den bergen liegt still".split()
    make = lambda i: " ".join(random.Random(i).choices(german if i % 2 else WORDS, k=30))
    rows = [(i, make(i), "de" if i % 2 else "en") for i in range(120)] + [(500, None, "en"), (501, "12 34", "de")]
    got = {r.doc_id: r for r in language_vectors.predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].lang_pred == ("de" if i % 2 else "en") for i in range(120))
    assert got[500].lang_pred == got[501].lang_pred == "und"


def test_odd_text_is_perplexing(spark):
    rows = [(i, sentence(i, 60), "en") for i in range(80)] + [(100, "@@ ## %% ^^ " * 30, "en"), (101, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted = docs.filter("doc_id < 60").select("doc_id")
    kept = {r.doc_id: r.kept for r in perplexity.judge_by_perplexity(docs, trusted).collect()}
    assert not kept[100] and not kept[101] and sum(kept[i] for i in range(60, 80)) >= 19


def test_known_words_in_senseless_order_are_perplexing(spark):
    phrases = [sentence(i, 12) for i in range(40)]
    texts = [" ".join(random.Random(i).choices(phrases, k=12)) for i in range(200)]
    shuffled = [" ".join(random.Random(i).sample(t.split(), 144)) for i, t in enumerate(texts[:20])]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + shuffled)], "doc_id long, text string, lang string")
    trusted = docs.filter("doc_id < 150").select("doc_id")
    kept = {r.doc_id: r.kept for r in perplexity.judge_by_perplexity(docs, trusted).collect()}
    assert sum(kept[i] for i in range(150, 200)) >= 48 and not any(kept[i] for i in range(200, 220))


def test_the_model_learns_from_all_of_much_trusted_text(spark):
    # Each document repeats two words of its own, so it is foreseen only if the model has learned from it; 23 million characters.
    own_words = F.concat_ws(" ", F.sha2(F.col("id").cast("string"), 256), F.sha2(F.concat("id", F.lit("b")), 256), F.lit(""))
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(own_words, 3000).alias("text"), F.lit("en").alias("lang"))
    learned = {r.doc_id for r in docs.filter(F.xxhash64(F.lit("half"), "doc_id") % 2 == 0).collect()}
    got = perplexity.judge_by_perplexity(docs, docs.select("doc_id")).collect()
    assert {r.doc_id for r in got if r.perplexity < 1.5} == learned and len(got) == 60


def test_neighbours_are_exact_on_few_vectors(spark):
    random_ = np.random.default_rng(1)
    vectors = random_.normal(size=(300, 8))
    vectors[50:90] = vectors[0]  # many copies of one vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000, None, 1), (1100, [0.0] * 8, 1), (1200, [float("nan")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    exact = np.array([r.embedding for r in table.collect()[:300]])
    got = projection_forest.nearest_vectors(table, recall=1.0).collect()
    assert {r.query_id for r in got} == {0, 100, 200}
    for query in (0, 100, 200):
        away = np.sqrt(np.square(exact - exact[query]).sum(axis=1))
        away[query] = np.inf
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == query] == np.lexsort((np.arange(300), away))[:10].tolist()


def test_empty_tables_give_empty_results(spark, none, tokenizer, tmp_path):
    assert perplexity.judge_by_perplexity(none, none.select("doc_id")).count() == 0
    assert language_vectors.predict_languages(none).count() == 0
    assert host_rules.judge_by_host(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert line_dedup.without_repeated_lines(none).count() == 0
    assert source_mixing.mix_sources(none).count() == 0
    assert sequence_packing.pack_documents(none, tokenizer, 2).count() == 0
    token_store.write_tokens(none, str(tmp_path / "t"), tokenizer, 2)
    assert token_store.token_digests(spark, str(tmp_path / "t")).count() == 0
    assert host_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), {"net/": "block"}).count() == 0
    assert projection_forest.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
