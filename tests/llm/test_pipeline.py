"""The five stages on a small folder of made-up documents."""

import random

import corpus_pipeline
from tests.llm.test_operators import words


def test_stages(spark, tmp_path):
    # Texts and the insult are made up for this test.
    item = " ".join(words(40, 5000))
    rows = [(i, " ".join(words(100, i)), "en", f"s{i % 3}", 1) for i in range(120)]
    for i in range(0, 40, 2):
        text = rows[i][1].split()
        text[7] = text[70] = "zonker"
        rows[i] = (i, " ".join(text), *rows[i][2:])
    rows += [(200, rows[51][1] + " more", "en", "s0", 1), (201, "start " + item + " end", "en", "s1", 1), (202, None, None, None, None), (203, "", "en", "s1", 0)]
    random.Random(1).shuffle(rows)
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i < 40 and i % 2 == 0)) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    want = {r[0] for r in rows}
    gone = [{i for i in range(0, 40, 2)}, {200}, {201}]
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if n < 4:
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if n < 3:
            want -= gone[n]
            assert sorted(r.doc_id for r in docs.collect()) == sorted(want), name
    assert 0 < docs.count() and {r.doc_id for r in docs.select("doc_id").collect()} <= want


def test_leaks_without_an_id_are_dropped(spark, tmp_path):
    item = " ".join(words(40, 5000))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "start " + item), (None, "clean"), (7, item + " end"), (7, "clean too"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (7, "clean too"), (8, None)}
