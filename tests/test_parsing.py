"""Catalog, corpus and brand parsing on hand-built rows, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.operators.brands import brand_dictionary, brand_terms, split_brand_aliases
from shelfwise.operators.catalog import coarse_corpus, compose_text, label_leaf, leaf_corpus
from shelfwise.sources.catalog import catalog_rejects, parse_catalog
from shelfwise.sources.corpus import parse_label_first, parse_labeled, parse_unlabeled

T = "\t"
# Catalog rows made up for the test: a normal row, padded keys, upper-case
# NULL, a book with "null" inside a word, extra fields, an empty last field
# and a short row.
CATALOG = [
    "1\t蓝河绵羊奶粉800g\tblue river/蓝河\t食品\t儿童奶粉\t儿童羊奶粉\t儿童羊奶粉\tnull",
    "2\tAcme金装1段\tAcme\t食品\t婴幼奶粉\t牛奶粉\t 1段牛奶粉 \t高钙DHA",
    "3\t中老年奶粉\tAcme\t食品\t孕妇成人奶粉\tnull\tnull\tNULL",
    "4\t绘本\tAcme\t图书\t童书\t绘本\tnull\tAnnulled",
    "5\t骆驼奶粉\tAcme\t食品\t 孕妇成人奶粉\tNULL\t骆驼奶粉\t\textra",
    "6\t羊奶粉\tAcme\t食品\t儿童奶粉\t儿童羊奶粉\t儿童羊奶粉\t",
    "7\tshort",
    "",
    "   ",
]
TAXONOMY = [
    ("1段牛奶粉", 1, "leaf"), ("骆驼奶粉", 17, "leaf"), ("儿童羊奶粉", 19, "leaf"),
    ("儿童奶粉", 1, "coarse"), ("婴幼奶粉", 2, "coarse"), ("孕妇成人奶粉", 3, "coarse"),
]


def _lines(spark, values, prefix="exports/a.tsv"):
    return spark.createDataFrame([(prefix, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def test_filters_do_not_split_catalog_lines_again(spark):
    categorized = parse_catalog(_lines(spark, CATALOG)).where("cat3 != 'null'")
    plan = categorized._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("split(") == 1


def test_catalog_accept_reject_partition(spark):
    lines = _lines(spark, CATALOG)
    accepted = parse_catalog(lines)
    rejected = catalog_rejects(lines)
    assert sorted(r.id for r in accepted.collect()) == ["1", "2", "3", "4", "5"]
    assert sorted(r.line_no for r in rejected.collect()) == [6, 7, 8, 9]
    assert accepted.count() + rejected.count() == lines.count()
    assert rejected.where(F.col("line_no") == 6).collect()[0].value == CATALOG[5]


def test_leaf_and_coarse_labels_and_text(spark):
    lines = _lines(spark, CATALOG)
    tax = spark.createDataFrame(TAXONOMY, "category string, label int, level string")
    accepted = parse_catalog(lines)
    leaf = {r.id: (r.text, r.label) for r in leaf_corpus(accepted, tax).collect()}
    assert leaf == {
        "1": ("蓝河绵羊奶粉800g", 19),
        "2": ("Acme金装1段高钙dha", 1),
        "4": ("绘本aned", 0),
        "5": ("骆驼奶粉", 17),
    }
    coarse = {r.id: r.label for r in coarse_corpus(accepted, tax).collect()}
    assert coarse == {"1": 1, "2": 2, "3": 3, "4": 0, "5": 0}
    texts = {r.id: r.text for r in compose_text(accepted).collect()}
    assert texts["3"] == "中老年奶粉"
    keys = {r.id: r.category for r in label_leaf(accepted, tax).collect()}
    assert keys["2"] == "1段牛奶粉"


def test_labeled_lines(spark):
    # Corpus lines made up for the test, with odd labels.
    values = ["羊奶粉\t19", " book \t0", "cow\t+2\textra", "cow\t-1", "cow\t 2", "cow\t2.0",
              "cow\t99999999999", "cow", "\t2", "cow\t２", "  \t3", "x\t7\t\t"]
    got = sorted((r.line_no, r.text, r.label) for r in parse_labeled(_lines(spark, values, "corpus/leaf/a")).collect())
    assert got == [(1, "羊奶粉", 19), (2, "book", 0), (3, "cow", 2), (4, "cow", -1), (12, "x", 7)]


def test_label_first_layouts(spark):
    lines = spark.createDataFrame(
        [("corpus/label_first/a", 1, "19\t羊奶粉"), ("corpus/al/b", 1, "19AL:羊奶粉"), ("corpus/al/b", 2, "x AL:y"),
         ("corpus/al/b", 3, "3AL:AL:"), ("corpus/al/b", 4, "4AL:  z  AL:w")],
        "file_name string, line_no bigint, value string",
    )
    got = sorted((r.file_name, r.line_no, r.text, r.label) for r in parse_label_first(lines).collect())
    assert got == [("corpus/al/b", 1, "羊奶粉", 19), ("corpus/al/b", 4, "z", 4),
                   ("corpus/label_first/a", 1, "羊奶粉", 19)]


def test_unlabeled_lines(spark):
    values = ["婴幼儿1段奶粉\t100", " 奶粉 ", "\t200", "", "a\tb\tc", "  \t "]
    got = sorted((r.line_no, r.text, r.product_id) for r in parse_unlabeled(_lines(spark, values)).collect())
    assert got == [(1, "婴幼儿1段奶粉", "100"), (2, "奶粉", None), (5, "a", "b")]


def test_brand_aliases(spark):
    # Brand values made up for the test.
    values = ["blue river/蓝河", "甲、乙/丙", "Acme/ acme/", "/丁", "蓝河", "", "///", "、、"]
    df = _lines(spark, values, "brands/a.csv")
    got = {r.line_no: list(r.aliases) for r in split_brand_aliases(df).collect()}
    assert got == {1: ["blue river", "蓝河"], 2: ["甲", "乙/丙"], 3: ["Acme", " acme"], 4: ["", "丁"],
                   5: ["蓝河"], 6: [""], 7: [], 8: []}
    terms = {r.term for r in brand_dictionary(df).collect()}
    assert terms == {"blue river", "蓝河", "甲", "乙/丙", "Acme", " acme", "", "丁"}
    counts = {r.term: r.lines for r in brand_terms(df).collect()}
    assert counts["蓝河"] == 2 and counts[""] == 2


def test_previous_value_matches_plain_lag_across_blocks(spark):
    from pyspark.sql import Window

    from shelfwise.operators.sequence import previous_value

    # One hot key spread over many blocks and files, plus small keys.
    rows = [("hot", f"f{f}", i, (i * 7 + f) % 3) for f in range(3) for i in range(1, 40)]
    rows += [("a", "f0", 1, 1), ("a", "f1", 5, 2), ("b", "f2", 3, 0)]
    df = spark.createDataFrame(rows, "id string, file_name string, line_no bigint, label int")
    got = previous_value(df, "id", ["file_name", "line_no"], "label", "prev", block_size=4)
    want = df.withColumn("prev", F.lag("label").over(Window.partitionBy("id").orderBy("file_name", "line_no")))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
