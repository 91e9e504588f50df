"""Term counts that add up, models kept current, whole-catalog audits and training from text files."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.bayes import TextCategoryModel, fit_text_model, naive_bayes_table
from shelfwise.operators.segment import Segmenter
from shelfwise.operators.term_counts import add_counts, count_terms
from shelfwise.plans import new_products, upkeep_jobs
from shelfwise.sources.serving import serve_model, served_models, serving_model

TAXONOMY = [("1段牛奶粉", 1, "leaf"), ("2段牛奶粉", 2, "leaf"), ("牛奶粉", 9, "coarse")]


def parameters(table):
    return {(r.label, r.bucket): (round(r.log_prior, 9), round(r.log_likelihood, 9)) for r in table.collect()}


def line(i, title, leaf, cat3="x"):
    return f"{i}\t{title}\tbrand\tfood\tmilk\t{cat3}\t{leaf}\tsome text"


def test_counts_of_parts_add_up_to_those_of_the_whole(spark):
    r = random.Random(1)
    rows = [(r.choice([0, 2, 19]), r.choices(["cow", "goat", "milk", "book", "a"], k=r.randrange(1, 9)), i % 4) for i in range(200)]
    texts = spark.createDataFrame(rows, "label int, words array<string>, part int")
    whole = {tuple(x) for x in count_terms(texts).select("label", "bucket", "tf", "df").collect()}
    parts = count_terms(texts, ["part"])
    assert {tuple(x) for x in add_counts(parts).select("label", "bucket", "tf", "df").collect()} == whole
    # A model without one part equals a model of the other texts.
    rest = naive_bayes_table(add_counts(parts.where("part != 3")))
    assert parameters(rest) == parameters(naive_bayes_table(count_terms(texts.where("part != 3"))))
    assert naive_bayes_table(count_terms(texts.limit(0))).count() == 0


@pytest.fixture(scope="module")
def exports(spark):
    files = {
        "b.tsv": [line(1, "cow one", "1段牛奶粉"), line(2, "cow two", " 2段牛奶粉 "), "broken", line(3, "cow", "null", "null")],
        "a.tsv": [line(4, "goat book", "picture books"), line(4, "goat book", "picture books"), line(5, "cow one one", "1段牛奶粉")],
        "empty.tsv": ["", "no\tlabel"],
    }
    rows = [(f, n + 1, v) for f, lines in files.items() for n, v in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string"), spark.createDataFrame(TAXONOMY, "category string, label int, level string")


def test_files_can_be_added_in_any_order_and_again(spark, exports, tmp_path):
    lines, taxonomy = exports
    seg = Segmenter(["cow", "goat"])

    def learned(name, *groups):
        for files in groups:
            counts = upkeep_jobs.learn_catalog_files(lines.where(F.col("file_name").isin(files)), taxonomy, seg, f"{tmp_path}/{name}")
        return parameters(naive_bayes_table(counts))

    at_once = learned("at_once", ["a.tsv", "b.tsv", "empty.tsv"])
    assert {label for label, _ in at_once} == {0, 1, 2}
    assert learned("singly", ["empty.tsv"], ["b.tsv"], ["a.tsv"]) == at_once
    assert learned("singly", ["a.tsv", "empty.tsv"], ["b.tsv"]) == at_once
    assert {label for label, _ in learned("part", ["b.tsv"])} == {1, 2}
    model = TextCategoryModel.load(spark, f"{tmp_path}/singly/model")
    assert model.params["texts"] == 5
    assert model.transform(spark.createDataFrame([("goat book",)], "text string")).first().predicted_label == 0


def test_only_a_better_model_replaces_the_serving_one(spark, tmp_path):
    seg, log = Segmenter([]), f"{tmp_path}/serving"
    train = spark.createDataFrame([(1, ["cow"]), (1, ["cow"]), (2, ["goat"])], "label int, words array<string>")
    upkeep_jobs.save_with_counts(count_terms(train), seg, f"{tmp_path}/first")
    assert serving_model(spark, log) is None
    serve_model(spark, log, f"{tmp_path}/first")
    test = spark.createDataFrame([(1, ["cow"]), (2, ["kid"]), (2, ["goat"])], "label int, words array<string>")
    new = spark.createDataFrame([("kid kid", 2), ("kid", 2), ("!", 2)], "text string, label int")

    won = {r.model: r for r in upkeep_jobs.promote_if_better(spark, log, new, test, f"{tmp_path}/second").collect()}
    assert (won["current"].serving, won["candidate"].serving) == (False, True)
    assert (won["current"].train_rows, won["candidate"].train_rows, won["candidate"].test_rows) == (3, 5, 3)
    # To the first model, a single goat weighs less than its two texts of cows.
    assert math.isclose(won["current"].accuracy, 1 / 3) and won["candidate"].accuracy == won["candidate"].weighted_f1 == 1
    assert serving_model(spark, log) == f"{tmp_path}/second"

    again = {r.model: r for r in upkeep_jobs.promote_if_better(spark, log, new.limit(0), test, f"{tmp_path}/third").collect()}
    assert (again["current"].serving, again["candidate"].serving) == (True, False)
    assert serving_model(spark, log) == f"{tmp_path}/second" and served_models(spark, log).count() == 2
    for name in ("first", "third"):
        assert TextCategoryModel.load(spark, f"{tmp_path}/{name}").labels == [1, 2]


def write(path, lines):
    path.write_text("".join(f"{v}\n" for v in lines), encoding="utf-8", newline="")
    return str(path)


def test_new_products_are_categorised_from_text_files(spark, exports, tmp_path, monkeypatch):
    lines, taxonomy = exports
    files = new_products.TrainingFiles(
        catalog=[write(tmp_path / "a.tsv", [r.value for r in lines.collect()]), write(tmp_path / "b.tsv", [line(7, "毛毛虫绘本", "books\r")])],
        brands=write(tmp_path / "brands.txt", ["毛毛虫/Caterpillar", '"odd']),
        words=[write(tmp_path / "words.dic", ["绘本", "cow\r"])],
        stops=[write(tmp_path / "stops.dic", ["some", "text"])],
    )
    paths = [str(tmp_path / n) for n in ("model", "brand_terms", "corpus")]
    new_products.train_on_files(spark, files, taxonomy, *paths, grid=[0.5, 1.0], train_percent=50)
    assert sorted(r.value for r in spark.read.text(paths[1]).collect()) == ['"odd', "Caterpillar", "毛毛虫"]
    assert spark.read.text(paths[2]).count() == 6

    incoming = write(tmp_path / "new.txt", ["毛毛虫绘本\t77", "cow one", "cow one", "cow\rone one\t8\tmore", "", "！\t9"])
    (tmp_path / "words.dic").write_text("changed\n")
    monkeypatch.setattr(new_products, "tune_smoothing_on", None)
    got = new_products.categorize_files(spark, incoming, taxonomy, paths[0], str(tmp_path / "results")).collect()
    assert sorted((r.product_id or "", r.predicted_label, r.category, r.segmented) for r in got) == [
        ("", 1, "1段牛奶粉", "cow one"),
        ("", 1, "1段牛奶粉", "cow one"),
        ("77", 0, None, "毛毛虫 绘本"),
        ("8", 1, "1段牛奶粉", "cow one one"),
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        new_products.categorize_files(spark, incoming, taxonomy, paths[0], str(tmp_path / "results"))
