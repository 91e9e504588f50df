"""Writers, the text-file reader and the streaming jobs on hand-built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.bayes import fit_text_model_on_text
from shelfwise.operators.catalog import leaf_corpus
from shelfwise.operators.segment import Segmenter
from shelfwise.sources.catalog import catalog_rejects, parse_catalog
from shelfwise.sources.corpus import parse_labeled
from shelfwise.sources.lines import read_text_lines
from shelfwise.sources.sinks import read_results, read_text, write_labeled, write_results, write_term_list
from shelfwise.streaming.exports import StreamTargets, await_all, start_categorize_stream, start_leaf_corpus_stream

TAXONOMY = [("1段牛奶粉", 1, "leaf"), ("儿童羊奶粉", 19, "leaf"), ("儿童奶粉", 1, "coarse")]


def test_labeled_corpus_round_trip(spark, tmp_path):
    # Texts made up for the test, with tabs and line breaks inside.
    rows = [("a\tb", 1), ("line\nbreak\r", 2), ("  padded ", 0), ("plain", -1)]
    df = spark.createDataFrame(rows, "text string, label int")
    path = str(tmp_path / "corpus")
    write_labeled(df, path)
    write_labeled(df, path)  # replaces, never appends
    back = read_text(spark, path)
    assert back.count() == 4
    parsed = parse_labeled(back.select(F.lit("f").alias("file_name"), F.lit(1).alias("line_no"), "value"))
    assert sorted((r.text, r.label) for r in parsed.collect()) == [
        ("a b", 1), ("line break", 2), ("padded", 0), ("plain", -1)
    ]


def test_term_list_round_trip(spark, tmp_path):
    terms = spark.createDataFrame([("x",), ("",), (" y ",)], "term string")
    path = str(tmp_path / "terms")
    write_term_list(terms, path)
    assert sorted(r.value for r in read_text(spark, path).collect()) == ["", " y ", "x"]


def test_results_csv_refuses_overwrite_and_reads_back(spark, tmp_path):
    # Values made up for the test: commas, quotes, a line break, padding.
    rows = [("1", 2, 3, 'a,b "c"'), ("2", 0, 2, "x\ny"), (" 3", 19, 19, " pad ")]
    schema = "id string, label int, predicted_label int, segmented string"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    write_results(df, path)
    with pytest.raises(Exception):
        write_results(df, path)
    back = read_results(spark, path, schema)
    assert sorted(back.collect()) == sorted(df.collect())
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "2.0" not in raw


def test_read_text_lines_numbers_lines_per_file(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.tsv").write_text("one\n\n  three\n", encoding="utf-8")
    (folder / "b.tsv").write_text("x\ny\n", encoding="utf-8")
    got = sorted(
        (os.path.basename(r.file_name), r.line_no, r.value) for r in read_text_lines(spark, str(folder)).collect()
    )
    assert got == [("a.tsv", 1, "one"), ("a.tsv", 2, ""), ("a.tsv", 3, "  three"), ("b.tsv", 1, "x"), ("b.tsv", 2, "y")]


def _export_rows(n_files=4, per_file=6):
    rows = []
    for f in range(n_files):
        when = dt.datetime(2026, 1, 1 + f, 12, 0, 0)
        name = f"exports/catalog-2026010{f + 1}.tsv"
        for i in range(per_file):
            cat4 = ["1段牛奶粉", "儿童羊奶粉", "other"][i % 3]
            cat3 = "null" if i == 4 else "x"
            value = f"{f}{i}\t奶粉{i}\tAcme\t食品\t儿童奶粉\t{cat3}\t{cat4}\tdesc {i}"
            if i == 5:
                value = "broken\tline"
            rows.append((name, i + 1, when, value))
    return rows


def test_stream_prepare_leaf_corpus_equals_batch_across_restarts(spark, tmp_path):
    schema = "file_name string, line_no bigint, exported_at timestamp, value string"
    rows = _export_rows()
    tax = spark.createDataFrame(TAXONOMY, "category string, label int, level string")
    staging = tmp_path / "staging"
    targets = StreamTargets(str(tmp_path / "out"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    files = sorted({r[0] for r in rows}, reverse=True)  # arrive newest first
    for wave in (files[:1], files[1:]):
        for name in wave:
            part = spark.createDataFrame([r for r in rows if r[0] == name], schema)
            part.write.parquet(str(staging / name.replace("/", "_")))
        await_all(start_leaf_corpus_stream(spark, str(staging / "*"), tax, targets, max_files_per_trigger=1))
    # A restart with no new files adds nothing.
    await_all(start_leaf_corpus_stream(spark, str(staging / "*"), tax, targets))
    batch_lines = spark.createDataFrame(rows, schema)
    want = leaf_corpus(parse_catalog(batch_lines), tax).select("file_name", "line_no", "id", "text", "label")
    got = spark.read.parquet(targets.output)
    assert sorted(got.collect()) == sorted(want.collect())
    assert spark.read.parquet(targets.quarantine).count() == catalog_rejects(batch_lines).count()


def test_stream_categorize_exports(spark, tmp_path):
    schema = "file_name string, line_no bigint, exported_at timestamp, value string"
    rows = _export_rows(n_files=2)
    tax = spark.createDataFrame(TAXONOMY, "category string, label int, level string")
    train = spark.createDataFrame([("奶粉1 desc", 1), ("奶粉2 desc", 19), ("other things", 0)], "text string, label int")
    model = fit_text_model_on_text(train, Segmenter(["奶粉"], []))
    staging = tmp_path / "staging"
    for name in sorted({r[0] for r in rows}):
        spark.createDataFrame([r for r in rows if r[0] == name], schema).write.parquet(
            str(staging / name.replace("/", "_"))
        )
    targets = StreamTargets(str(tmp_path / "out"), str(tmp_path / "quarantine"), str(tmp_path / "ckpt"))
    await_all(start_categorize_stream(spark, str(staging / "*"), tax, model, targets))
    got = spark.read.parquet(targets.output)
    accepted = parse_catalog(spark.createDataFrame(rows, schema))
    assert got.count() == accepted.count()
    assert got.where(~F.col("categorized")).count() == accepted.where(F.col("cat3") == "null").count()
    assert set(got.columns) == {"file_name", "line_no", "id", "label", "predicted_label", "categorized"}


def test_dictionary_files_load_as_plain_text(spark, tmp_path):
    from shelfwise.sources.lexicon import load_dictionary_files

    words = tmp_path / "words.dic"
    stops = tmp_path / "stop.dic"
    # Dictionary lines made up for the test: duplicates, padding, full-width
    # letters, regex characters and a lone quote.
    words.write_text("奶粉\n奶粉\n\tＡｃｍｅ \nc++\nx.*\n\"quoted\n\n  \nBlue River\n", encoding="utf-8")
    stops.write_text("the\n了\n", encoding="utf-8")
    got = {(r.term, r.kind) for r in load_dictionary_files(spark, [str(words)], [str(stops)]).collect()}
    assert got == {("奶粉", "word"), ("acme", "word"), ("c++", "word"), ("x.*", "word"), ('"quoted', "word"),
                   ("blue river", "word"), ("the", "stop"), ("了", "stop")}


def test_result_csv_keeps_null_empty_quoted_and_padded_values(spark, tmp_path):
    from shelfwise.sources.sinks import read_results, write_results

    values = [None, "", " padded ", 'a "quoted", value', "two\nlines", "back\\slash", '"', "null"]
    rows = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "i int, a string, b string")
    write_results(rows, f"{tmp_path}/out")
    back = read_results(spark, f"{tmp_path}/out", "i int, a string, b string").orderBy("i").collect()
    assert [tuple(r) for r in back] == [(i, v, v) for i, v in enumerate(values)]
