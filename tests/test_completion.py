"""Category paths, completed catalogs and new dictionary words against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from shelfwise.operators.bayes import fit_text_model
from shelfwise.operators.many_classes import best_classes
from shelfwise.operators.new_words import count_strings, discover_words
from shelfwise.operators.paths import suggest_paths
from shelfwise.operators.segment import Segmenter
from shelfwise.operators.term_counts import count_terms
from shelfwise.plans import completion_jobs
from shelfwise.sources.catalog import CATALOG_FIELDS, parse_catalog
from shelfwise.sources.sinks import write_catalog

PRODUCT = ", ".join(f"{c} string" for c in CATALOG_FIELDS)


@pytest.mark.parametrize("gains_at_once", [5, 1000])
def test_many_classes_score_like_the_dense_model(spark, gains_at_once):
    r = random.Random(2)
    words = [f"w{i}" for i in range(30)] + [""]
    rows = [(label, r.choices(words[label : label + 12], k=r.randrange(1, 9))) for label in r.choices(range(15), k=150)]
    training = spark.createDataFrame(rows, "label int, words array<string>")
    texts = [(str(i), r.choices([*words, "unseen"], k=r.randrange(1, 9))) for i in range(80)] + [("none", [])]
    texts = spark.createDataFrame(texts, "id string, words array<string>")
    want = fit_text_model(training, Segmenter([])).predict_words(texts).collect()
    got = {x.id: x for x in best_classes(texts, count_terms(training), gains_at_once=gains_at_once).collect()}
    assert len(got) == len(want) == 81
    for x in want:
        assert got[x.id].label == x.predicted_label
        assert got[x.id].probability == pytest.approx(x.probability, rel=1e-9)


def test_equal_classes_go_to_the_smallest_name(spark):
    rows = [(c, ["milk", "cow"]) for c in ("b", "𠮷", "～", "a")]
    counts = count_terms(spark.createDataFrame(rows, "label string, words array<string>"))
    texts = spark.createDataFrame([("1", ["cow"]), ("2", ["new"])], "id string, words array<string>")
    for gains_at_once in (2, 1000):
        got = best_classes(texts, counts, gains_at_once=gains_at_once).collect()
        assert {x.id: (x.label, round(x.probability, 9)) for x in got} == {"1": ("a", 0.25), "2": ("a", 0.25)}
    assert best_classes(texts, counts.limit(0)).count() == 0


def test_paths_are_the_usual_ones_of_the_likeliest_leaf(spark):
    def product(i, title, *path):
        return (i, title, "b", *path, "null")

    lines = [
        product("1", "cow milk", "food", "dairy", "x", "Milk"),
        product("2", "cow milk", "food", "dairy", "x", " ＭＩＬＫ "),
        product("2", "cow milk", "food", "dairy", "x", " ＭＩＬＫ "),
        product("3", "picture book", "media", "b", "x", "Book"),
        product("4", "picture book", "media", "a", "x", "Book"),
        product("5", "!!", "never", "", "x", "Book"),
        product("6", "cow milk", "food", "dairy", "null", "Cheese"),
        product("7", "book", "", "", "x", "NULL"),
        product("8", "cow", "", "", "x", ""),
        product("9", "!", "", "", "null", ""),
        product("10", None, None, None, None, None),
    ]
    lines = spark.createDataFrame(lines, PRODUCT)
    seg = Segmenter(["cow", "milk", "picture", "book"])
    got = suggest_paths(lines.dropDuplicates(["id"]), lines, seg).collect()
    milk, book = ("food", "dairy", "x", " ＭＩＬＫ "), ("media", "a", "x", "Book")
    assert {x.id: tuple(x)[1:5] for x in got} == {"6": milk, "7": book, "8": milk}
    assert all(0.5 < x.probability <= 1 for x in got)
    assert suggest_paths(lines, lines.where("cat3 = 'null'"), seg).count() == 0


def test_gaps_are_filled_and_written_lines_are_accepted(spark, tmp_path):
    products = [
        ("1", "a\rb", "null", "", "", "null", "", ""),
        ("2", "t", "", "p", "q", "r", "s", "text\n"),
        ("3", "", "own", "p", "q", "r", "s", "  "),
        ("4", None, "own", "p", "q", "null", "s", None),
    ]
    products = spark.createDataFrame(products, PRODUCT)
    paths = spark.createDataFrame([("1", "A", "B", "C", "D", 0.9), ("4", "A", None, "C", "D", 0.5)], "id string, cat1 string, cat2 string, cat3 string, cat4 string, probability double")
    brands = spark.createDataFrame([("1", "fill", "x"), ("2", "fill", "y"), ("3", "fix", "z")], "id string, status string, suggested_brand string")
    done = completion_jobs.fill_gaps(products, paths, brands)
    assert {tuple(x)[:-1] + tuple(x.filled) for x in done.collect()} == {
        ("1", "a\rb", "x", "A", "B", "C", "D", "", "category", "brand"),
        ("2", "t", "y", "p", "q", "r", "s", "text\n", "brand"),
        ("3", "", "own", "p", "q", "r", "s", "  "),
        ("4", None, "own", "A", None, "C", "D", None, "category"),
    }
    write_catalog(done, f"{tmp_path}/export")
    assert {tuple(x) for x in parse_catalog(spark.read.text(f"{tmp_path}/export")).collect()} == {
        ("1", "a b", "x", "A", "B", "C", "D", "null"),
        ("2", "t", "y", "p", "q", "r", "s", "text "),
        ("3", "", "own", "p", "q", "r", "s", "  "),
        ("4", "", "own", "A", "", "C", "D", "null"),
    }


def words_in(texts, known, least, cohesion, freedom):
    """All strings of two to six Han characters, judged one by one."""
    n, sides = Counter(), (defaultdict(Counter), defaultdict(Counter))
    for text in filter(None, texts):
        for i in range(len(text)):
            for j in range(i + 1, min(i + 6, len(text)) + 1):
                if not regex.fullmatch(r"\p{Han}+", text[i:j]):
                    break
                n[text[i:j]] += 1
                for side, at in zip(sides, (i - 1, j)):
                    inside = 0 <= at < len(text) and regex.match(r"\p{Han}", text[at])
                    side[text[i:j]][text[at] if inside else (len(side[text[i:j]]), at)] += 1
    total = sum(k for s, k in n.items() if len(s) == 1)
    found = {}
    for s, k in n.items():
        if len(s) > 1 and k >= least and s not in known:
            c = min(total * k / (n[s[:i]] * n[s[i:]]) for i in range(1, len(s)))
            f = min(-sum(x / k * math.log(x / k) for x in side[s].values()) for side in sides)
            if c >= cohesion and f >= freedom:
                found[s] = (k, round(c, 6), round(f, 6))
    return found


def test_words_are_found_like_one_by_one(spark):
    r = random.Random(3)
    parts = ["奶粉", "婴儿", "有机", "𠮷野家", "巧克力", "的", "大", "小", "米", "a", " ", "１", "々", "水果糖", "奶"]
    texts = ["".join(r.choices(parts, k=r.randrange(0, 14))) for _ in range(300)] + ["巧" * 40, "", None, "abc", "米" * 7]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    known = spark.createDataFrame([("奶粉",), ("a",)], "term string")
    for least, cohesion, freedom in ((5, 10.0, 1.0), (1, 0.0, 0.0), (3, 3.0, 0.5)):
        got = discover_words(table, known, least, cohesion, freedom - 1e-12).collect()
        want = words_in(texts, {"奶粉", "a"}, least, cohesion, freedom - 1e-12)
        assert len(got) == len(want) > 0
        assert {x.term: (x.occurrences, round(x.cohesion, 6), round(abs(x.freedom), 6)) for x in got} == {s: (k, c, abs(f)) for s, (k, c, f) in want.items()}
    assert discover_words(table.limit(0), known).count() == 0
    assert {tuple(x) for x in count_strings(spark.createDataFrame([("𠮷米米x米",)], "text string"), 2).collect()} == {("𠮷", 1), ("米", 3), ("𠮷米", 1), ("米米", 1)}


def test_completed_catalog_of_the_tables(spark, sf0001):
    done = completion_jobs.complete_catalog(spark, sf0001)
    products = completion_jobs.latest_catalog_snapshot(spark, sf0001)
    assert done.count() == products.count() == done.select("id").distinct().count()
    same = ["id", "title", "description"]
    assert done.select(same).exceptAll(products.select(same)).count() == 0
    filled = done.where(F.array_contains("filled", "category"))
    assert filled.count() > 0 and filled.where("cat3 = 'null'").count() == 0
    assert done.where("size(filled) = 0").select(CATALOG_FIELDS).exceptAll(products.select(CATALOG_FIELDS)).count() == 0
