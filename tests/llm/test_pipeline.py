"""The corpus pipeline over made-up tables: each stage does its work and hands on whole documents."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    pick = random.Random(2)
    text = lambda n: " ".join(f"w{pick.randrange(400)}" for _ in range(n))
    item = text(30) + "."
    rows = [(k, text(40 + k), "en", f"s{k % 3}", 0) for k in range(30)]
    rows += [(100, rows[5][1], "en", "s1", 0), (101, f"{text(20)} {item} {text(20)}", "en", "s0", 0), (102, None, "en", None, 0)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, counts = docs.union(docs.where("doc_id IN (7, 8)")), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append({r.doc_id for r in docs.collect()})
        assert docs.count() == len(counts[-1]) + (2 if len(counts) == 1 else 0)
    assert counts == [{*range(30), 100, 101}, {*range(30), 101}, {*range(30)}]
    written = corpus_pipeline.run(spark, folder)
    assert {i for r in written.collect() for i in r.doc_ids} <= set(range(30)) and written.count() > 0


def test_texts_in_unlearned_languages_go(spark):
    # made-up vocabularies stand for languages; "z" is in no lang column
    words = {"x": ["bane", "tilo", "rumi", "bato", "nela"], "y": ["scht", "kron", "pfer", "tzak", "wulg"], "z": ["qyvv", "xohj", "zuuk", "jixq", "vyzh"]}
    pick = random.Random(4)
    text = lambda lang, n: " ".join(pick.choice(words[lang]) for _ in range(n))
    rows = [(k, text("xy"[k % 2], 3 + k), "xy"[k % 2]) for k in range(80)]
    rows += [(100 + k, text("z", 3 + 20 * k), None) for k in range(20)] + [(200, text("x", 4), None), (201, text("y", 5000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {*range(80), 200, 201}
