"""Removal of repeated lines against a plain version that goes through the lines in order. All texts are made up."""

from __future__ import annotations

import random

from civicflow.llm import line_dedup

WORDS = "river stone carries light over the old bridge where people gather each morning to sell bread and talk".split()


def one_apart(a: list[str], b: list[str]) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[at + 1 :] == b[at + (len(a) == len(b)) :]


def in_order(texts: dict[int, str | None]) -> dict[int, str | None]:
    """Each line of at least 8 words stays unless it equals an earlier one or is one word from an earlier one that stays."""
    seen, stay, left = set(), [], {}
    for doc_id, text in sorted(texts.items()):
        lines = []
        for line in text.split("\n") if text is not None else []:
            words = line.split()
            if len(words) >= 8:
                if line in seen or any(one_apart(words, other) for other in stay):
                    seen.add(line)
                    continue
                seen.add(line)
                stay.append(words)
            lines.append(line)
        left[doc_id] = None if text is None else "\n".join(lines)
    return left


def edited(line: str, pick: random.Random) -> str:
    words, at = line.split(), pick.randrange(len(line.split()))
    words[at : at + pick.randint(0, 1)] = [pick.choice(WORDS)] * pick.randint(0, 1)
    return " ".join(words)


def test_lines_equal_those_judged_in_order(spark):
    pick, lines = random.Random(3), []
    for _ in range(12):  # chains in which each line is an edit of one before
        chain = [" ".join(pick.choices(WORDS, k=pick.randint(8, 20)))]
        for _ in range(25):
            chain.append(edited(pick.choice(chain[-3:]), pick))
        lines += chain
    pick.shuffle(lines)
    texts = {i: "\n".join(lines[3 * i : 3 * i + 3]) for i in range(len(lines) // 3)} | {1000: None, 1001: "", 1002: "too short\ntoo short"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()} == in_order(texts)


def test_a_chain_of_edits_does_not_empty_itself(spark):
    words = [f"w{i}" for i in range(10)]
    texts = [" ".join([f"new{i}" for i in range(n)] + words[n:]) for n in range(11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.without_repeated_lines(docs).collect() if r.text} == {0, 2, 4, 6, 8, 10}


def test_pieces_make_up_the_whole_line(spark):
    pick = random.Random(5)
    lines = ["", " ", "a. " * 400, "word " * 300, "x" * 5000, " ".join(pick.choices([*WORDS, "end.", "so,"], k=900)), " ".join(pick.choices([*WORDS, "aha"], k=900))]
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", line_dedup._pieces(line_dedup.F.col("line")).alias("p")).collect()
    assert all(" ".join(r.p) == r.line for r in rows) and all(len(r.p) > 10 for r in rows[-2:])
