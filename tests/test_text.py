"""Segmentation, stop words, rendering and tokenising."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.bayes import add_words
from shelfwise.operators.segment import Segmenter, class_table, flat_trie, segment_texts
from shelfwise.operators.term_counts import count_terms, count_text_terms
from shelfwise.plans import inputs

WORDS = ["今天", "不是", "一个", "好天气", "天气", "因为", "下了", "暴雨", "蓝河", "羊奶粉", "奶粉", "婴幼儿",
         "幼儿", "1段", "1-3", "1-3岁", "ray", "blue river"]
STOPS = ["the", "of", "了"]

EXPECTED = [
    ("今天不是一个好天气，因为下了暴雨", ["今天", "不是", "一个", "好天气", "因为", "下了", "暴雨"]),
    ("蓝河绵羊奶粉800g", ["蓝河", "绵", "羊奶粉", "800g"]),
    ("婴幼儿1段奶粉1-3岁", ["婴幼儿", "1段", "奶粉", "1-3岁"]),
    ("The Rayon of Ray了", ["rayon", "ray"]),
    ("Blue River奶粉1-36", ["blue river", "奶粉", "1", "36"]),
    ("ＢＬＵＥ　ＲＩＶＥＲ奶粉", ["blue river", "奶粉"]),
    ("，！", []),
    ("   ", []),
    (None, []),
]


@pytest.mark.parametrize("method", ["regex", "python"])
def test_forward_maximum_matching(spark, method):
    seg = Segmenter(WORDS, STOPS, method)
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(EXPECTED)], "i int, t string")
    got = {r.i: list(r.tok) for r in df.select("i", seg.tokens("t").alias("tok")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(EXPECTED)}


def test_stop_removal_keeps_repeats_and_order(spark):
    seg = Segmenter(["奶粉", "the"], ["the"], "regex")
    df = spark.createDataFrame([("奶粉 the 奶粉 x the x",)], "t string")
    assert df.select(seg.tokens("t")).collect()[0][0] == ["奶粉", "奶粉", "x", "x"]


def test_regex_terms_are_plain_strings(spark):
    # Terms holding regex metacharacters and a lone quote must match literally.
    words = ["c++", "x.*", 'a"b', "(ok)"]
    seg = Segmenter(words, [], "regex")
    df = spark.createDataFrame([('c++ xyz x.* a"b (ok)',)], "t string")
    tokens = df.select(seg.tokens("t")).collect()[0][0]
    assert tokens == ["c++", "xyz", "x.*", 'a"b', "(ok)"]


def test_both_paths_agree_on_the_corpus(spark, sf001):
    lexicon = inputs.lexicon(spark, sf001)
    rows = inputs.labeled_corpus(spark, sf001)
    regex_seg = Segmenter.from_lexicon(lexicon, method="regex")
    py_seg = Segmenter.from_lexicon(lexicon, method="python")
    both = rows.select(regex_seg.tokens("text").alias("a"), py_seg.tokens("text").alias("b"))
    assert both.where(F.col("a") != F.col("b")).count() == 0
    assert both.count() > 0


def test_python_segmenter_on_its_own():
    trie = flat_trie(["ray", "1-3"])
    assert segment_texts(["rayon ray 1-36 1-3", "", "ray"], *trie, class_table()) == [["rayon", "ray", "1", "36", "1-3"], [], ["ray"]]


def test_full_width_text_is_folded_by_the_matcher(spark):
    assert segment_texts(["ｒａｙ　1－3，奶粉"], *flat_trie(["ray", "1-3"]), class_table()) == [["ray", "1-3", "奶", "粉"]]
    rows = spark.createDataFrame([("　ＲＡＹ １－３\t",), ("ΟΔΟΣ．ΑΣ Σ",), ("ΑΣＡ ΑΣ，",), (" \x01　",), (None,)], "text string")
    regex, python = (Segmenter(["ray", "1-3", " a"], method=m) for m in ("regex", "python"))
    assert rows.select(regex.raw_tokens("text").alias("a"), python.raw_tokens("text").alias("b")).where("a != b").count() == 0


def test_a_million_words_fit_one_worker(spark):
    words = [f"词{i:x}奶{i % 977}" for i in range(1_000_000)]
    keys, ends = flat_trie(words)
    assert keys.nbytes + ends.nbytes < 100_000_000 and ends.sum() == len(words)
    assert segment_texts(["x词f423f奶528，词zz奶"], keys, ends, class_table()) == [["x", "词f423f奶528", "词", "zz", "奶"]]


def test_both_paths_class_every_character_alike(spark):
    every = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)]]
    lines = [("a" + " a".join(every[i : i + 5000]),) for i in range(0, len(every), 5000)]
    rows = spark.createDataFrame(lines, "text string")
    regex, python = (Segmenter(["ab", "\u0870"], method=m) for m in ("regex", "python"))
    assert rows.select("text", regex.raw_tokens("text").alias("a"), python.raw_tokens("text").alias("b")).where("a != b").count() == 0


def test_more_than_ten_thousand_labels(spark):
    from shelfwise.operators.bayes import class_labels

    assert class_labels(spark.range(10_001).withColumnRenamed("id", "label")) == list(range(10_001))


def test_overlapping_words_in_a_long_text(spark):
    # Every character could start a word, so the tokens follow from the first one alone.
    trie = flat_trie(["奶粉", "粉奶", "𠮷é", "a b"])
    assert segment_texts(["奶粉" * 3000 + "奶", "x粉奶粉!𠮷é a b"], *trie, class_table()) == [["奶粉"] * 3000 + ["奶"], ["x", "粉奶", "粉", "𠮷é", "a b"]]


def test_words_of_tokens_with_white_space(spark):
    rows = spark.createDataFrame([(["a b", "奶粉"],), (["奶粉", "x"],), ([],)], "tokens array<string>")
    assert [r.words for r in add_words(rows).collect()] == [["a", "b", "奶粉"], ["奶粉", "x"], [""]]


@pytest.mark.parametrize("method", ["regex", "python"])
def test_terms_of_texts_are_counted_like_words(spark, method):
    texts = [t for t, _ in EXPECTED] + ["ＲＡＹ ray İx ΑΣ 𠮷é", "了 the", "x" * 5001 + " blue river Blue\tRiver", *(f"w{'y' * i}" for i in range(9))]
    rows = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, label int")
    seg = Segmenter([*WORDS, "blue\triver"], STOPS, method)
    for buckets in (7, 1 << 18):
        want = count_terms(add_words(seg.segment_nonempty(rows)), num_features=buckets)
        got = count_text_terms(rows, seg, num_features=buckets)
        assert got.dtypes == want.dtypes
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert count_text_terms(rows.where("false"), seg).count() == 0
    assert count_text_terms(rows.where("text = '了 the'"), seg).count() == 0
