"""The whole corpus pipeline over a small table with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone carries light over the old bridge where people gather each morning to sell bread and talk".split()


def test_all_stages_keep_clean_documents_once(spark, tmp_path):
    make = lambda i, n=70: " ".join(random.Random(i).choices(WORDS, k=n))
    texts = {i: make(i) for i in range(150)}
    texts |= {200: texts[3], 201: texts[4] + " more", 202: make(5, 70) + "\n" + make(202), 203: None, 204: "", 205: "@# %^ &* " * 60}
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 2}" if i % 7 else None, len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    kept, before = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.staged(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns and kept.count() <= before, name
        before = kept.count()
    found = {r.doc_id: r for r in kept.collect()}
    assert len(set(range(150)) & set(found)) >= 145
    assert not {200, 201, 203, 204, 205} & set(found)
    assert found[202].text == texts[202].split("\n")[1] and found[202].n_chars == len(found[202].text)

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= set(found) and all(r.length > 1 for r in packed)
    used: dict = {}
    for r in packed:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 1024
