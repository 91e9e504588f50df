"""Column names that operators use themselves, missing ids, empty training data, and edited copies."""

import random

import numpy as np
import pyarrow as pa

from shelfwise.llm import decontaminate, near_dedup, sharding, toxicity, url_filter
from shelfwise.llm.words import word_codes
from tests.llm.test_operators import words


def test_carried_columns_keep_their_values(spark):
    rows = [(i, " ".join(words(30, i % 20)), f"id{i}", i, -i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _place int, _rows int")
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:20]
    dealt = sharding.shard_documents(docs, 3)
    assert sorted(tuple(r)[:5] for r in dealt.collect()) == rows


def test_url_filter_without_training_rows_and_with_feature_names(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "kept", 5.0), (2, None, "too", None)], "page_id long, url string, length string, depth double")
    none = url_filter.UrlClassifier.fit(spark.createDataFrame([], "url string, label int"))
    assert [(r.length, r._unwanted) for r in none.unwanted(pages).orderBy("page_id").collect()] == [("kept", 0.5), ("too", 0.5)]
    labelled = [(f"http://{'win' if i % 2 else 'news'}{i}.com/{i}", i % 2) for i in range(200)]
    model = url_filter.UrlClassifier.fit(spark.createDataFrame(labelled, "url string, label int"))
    got = model.unwanted(pages)
    assert got.columns == [*pages.columns, "_unwanted"] and sorted(r.length for r in got.collect()) == ["kept", "too"]


def test_benchmark_items_without_an_id_are_found(spark):
    item, other = " ".join(words(20, 1)), " ".join(words(20, 2))
    benchmark = spark.createDataFrame([(None, item), (2**60 + 1, other), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(None, "x " + item), (7, other + " y"), (8, None)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == {(None, None), (7, 2**60 + 1)}


def test_picked_texts_have_their_own_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i % 30}" if i % 7 else None) for i in range(60)] + [(None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60, 3)] + [(61, 1), (1, None)], "doc_id long, toxic int")
    got = {(r.text, r.toxic) for r in toxicity.pick_labelled(docs, labels).collect()}
    assert got == {(f"text {i % 30}", i % 2) for i in range(0, 60, 3) if i % 7}
    few = toxicity.pick_labelled(docs, labels, most=2).collect()
    assert len({r.text for r in few if r.toxic == 0}) == len({r.text for r in few if r.toxic == 1}) == 2
    assert toxicity.pick_labelled(docs, labels.limit(0)).count() == 0


def test_copies_with_one_word_in_twenty_edited_share_a_group(spark):
    """Recall against all pairs: every pair of the original and an edited copy is known."""
    r = random.Random(6)
    vocabulary = [f"{w}{i}" for i, w in enumerate(words(3000, 9))]
    rows, pairs = [], 300
    for i in range(pairs):
        text = r.choices(vocabulary, k=r.randrange(60, 300))
        copy = list(text)
        for at in r.sample(range(len(copy)), len(copy) // 20):
            copy[at] = r.choice(vocabulary)
        del copy[r.randrange(len(copy))]
        half = text[: len(text) // 2] + r.choices(vocabulary, k=len(text) // 2)
        rows += [(4 * i, " ".join(text)), (4 * i + 1, " ".join(copy)), (4 * i + 2, " ".join(half))]
    groups = {x.doc_id: x.group for x in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(groups[4 * i + 1] == 4 * i for i in range(pairs)) >= 0.9 * pairs
    assert all(groups[4 * i + 2] == 4 * i + 2 for i in range(pairs))


def test_words_in_matched_runs():
    a = words(40, 3)
    b = a[:20] + ["edited"] + a[21:]
    runs = [near_dedup.labelled_runs(*word_codes(pa.array([" ".join(t)])))[0] for t in (a, b, a[:4], b[:3])]
    assert near_dedup.similarity(runs[0], runs[1], 0.8) == 39 / 41
    assert near_dedup.similarity(runs[0], runs[0], 0.8) == near_dedup.similarity(runs[2], runs[2], 0.8) == 1
    assert near_dedup.similarity(runs[2], runs[3], 0.8) == 0
    one, other = near_dedup.in_order(np.array([1, 2, 3, 4, 5]), np.array([2, 1, 3, 5, 4]), 9)
    assert len(one) == 3 and (np.diff(one) > 0).all() and (np.diff(other) > 0).all()
