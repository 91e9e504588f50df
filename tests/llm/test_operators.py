"""Every operator on small rows, with nulls, empty texts, repeated rows, empty tables and odd column names."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, importance, jobs, knn_join, licenses, near_dedup, sharding, source_mix, token_files, toxicity, url_filter
from shelfwise.llm.words import word_codes

SCHEMA = "doc_id long, text string, lang string, source string, id string, _source string"
WORDS = [a + b + c for a in "bdfgkmprtv" for b in "aeiou" for c in ("n", "rk", "st", "mo")]


def words(n, seed):
    return random.Random(seed).choices(WORDS, k=n)


def docs_of(spark, rows, schema=SCHEMA):
    """Rows of (doc_id, text, source), with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, "x", "y") for i, t, s in rows], schema).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_codes_ignore_case_and_punctuation():
    codes, starts = word_codes(pa.array(["The cat, SAT.", None, "", "... the  cat\nsat"]))
    assert starts.tolist() == [0, 3, 3, 3, 6]
    assert codes[:3].tolist() == codes[3:].tolist()


def edited(text, at):
    return text[:at] + ["changed"] + text[at + 1 :]


def test_near_duplicates_group_copies_and_edits(spark, empty):
    base, other = words(200, 1), words(200, 2)
    swapped = base[100:] + base[:100]
    shared = base[:120] + words(120, 3)
    rows = [(5, " ".join(base)), (3, " ".join(edited(base, 50))), (9, " ".join(base).upper()), (4, " ".join(base)), (4, " ".join(base))]
    rows += [(10, " ".join(other)), (11, " ".join(shared)), (12, None), (13, None), (14, ""), (15, ""), (16, "two words"), (17, "Two words!"), (None, "alone here")]
    docs = docs_of(spark, [(i, t, "s") for i, t in rows])
    got = {(r.doc_id, r.group, r.members) for r in near_dedup.near_duplicates(docs).collect()}
    want = {(i, 3, 5) for i in (3, 4, 5, 9)} | {(i, i, 1) for i in (10, 11, 12, 13)} | {(14, 14, 2), (15, 14, 2), (16, 16, 2), (17, 16, 2), (None, None, 1)}
    assert got == want
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 3, 10, 11, 12, 13, 14, 16]
    assert near_dedup.near_duplicates(empty).count() == near_dedup.one_of_each(empty).count() == 0
    a, b = (near_dedup.labelled_runs(*word_codes(pa.array([" ".join(t)])))[0] for t in (base, swapped))
    assert near_dedup.similarity(a, b, 0.8) < 0.8 < len(np.intersect1d(a, b)) / len(np.union1d(a, b))


def test_fewer_sketches_must_agree_at_lower_similarity():
    assert [near_dedup.least_agreeing(x) for x in (0.5, 0.6, 0.8, 1.0)] == [6, 9, 17, 32]


def test_pairs_in_a_widespread_passage_are_found(spark):
    # All texts mostly consist of one passage, which makes them alike to 0.77; 60 also have a copy with edits in the rest.
    passage, rows = words(170, 1), []
    for i in range(150):
        own = words(26, 100 + i)
        rows.append((i, " ".join(passage + own), "s"))
        if i < 60:
            for at in (5, 11, 17, 22):
                own[at] = "other"
            rows.append((1000 + i, " ".join(passage + own), "s"))
    groups = {r.doc_id: r.group for r in near_dedup.near_duplicates(docs_of(spark, rows)).collect()}
    assert groups == {i: i % 1000 for i, _, _ in rows}


def test_components_follow_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (50, 61)], "a long, b long")
    roots = {r.id: r.root for r in near_dedup.components(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {50: 50, 60: 50, 61: 50}


def test_shards_are_even_and_gapless(spark, empty):
    docs = docs_of(spark, [(i % 190 if i else None, None if i % 7 == 0 else "t", "s") for i in range(203)])
    rows = sharding.shard_documents(docs, 8).collect()
    slots = {s: sorted(r._slot for r in rows if r._shard == s) for s in range(8)}
    assert sorted(map(len, slots.values())) == [25] * 5 + [26] * 3
    assert all(x == list(range(len(x))) for x in slots.values())
    assert sharding.shard_documents(empty, 8).count() == 0


def test_headroom_limits_moves_when_a_shard_is_added(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"))
    before, after = ({r.doc_id: r._shard for r in sharding.shard_documents(docs, n, headroom=0.3).collect()} for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 800


def test_full_shards_pass_documents_clockwise():
    assert sharding.fill([5, 1, 0], [0, 1, 2], [2, 2, 2]) == [(0, 0, 2, 0, 0), (1, 0, 1, 1, 0), (0, 2, 3, 1, 1), (0, 3, 5, 2, 0)]


def test_url_parts_and_rules(spark):
    rules = ["org/", "example.org/es/", "com/fr/"]
    cases = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/"),
        "http://example.org": ("example.org", "", None),
        "https://b.org/x#/y": ("b.org", "/x", "org/"),
        "http://borg/": ("borg", "/", None),
        "x.com/fr/": ("", "", None),
        "u://c.com/fr/://d": ("c.com", "/fr/://d", "com/fr/"),
        None: ("", "", None),
    }
    rows = spark.createDataFrame([(u,) for u in cases], "url string").select("url", url_filter.host_of(F.col("url")).alias("h"), url_filter.path_of(F.col("url")).alias("p"))
    got = {r.url: (r.h, r.p, r.r) for r in rows.withColumn("r", url_filter.matching_rule(F.col("h"), F.col("p"), rules)).collect()}
    assert got == cases


def test_url_classifier_on_held_out_addresses(spark):
    # Addresses made up for this test.
    good = [f"https://www.site{i % 9}.example.com/en/{i}" for i in range(150)]
    bad = [f"http://win-big-{i % 9}-now.example.net/a/{i}?id={i}&ref={i}&c=1" for i in range(150)]
    rows = spark.createDataFrame([(u, int(u in bad), i) for i, u in enumerate(good + bad)], "url string, label int, length int")
    model = url_filter.UrlClassifier.fit(rows.where("length % 3 > 0"))
    scored = model.unwanted(rows.where("length % 3 = 0").drop("length")).collect()
    assert np.mean([(r._unwanted >= 0.5) == r.label for r in scored]) > 0.95
    assert 0 <= model.unwanted(spark.createDataFrame([(None,)], "url string")).first()._unwanted <= 1


def test_unwanted_hosts_of_all_categories_are_blocked(spark, tmp_path):
    # Addresses made up for this test.
    good = [f"https://www.site{i % 9}.example.net/en/{i}" for i in range(200)]
    bad = [f"https://{('poker', 'porn', 'malware')[i % 3]}-{i % 2}.example.net/en/{i}" for i in range(90)]
    unsure = ["https://pokernight.example.net/en/1"]
    spark.createDataFrame(list(enumerate(good + bad + unsure)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.url for r in jobs.label_hosts(jobs.table(spark, str(tmp_path), "pages")).where("label is null").collect()} == set(unsure)
    blocked = {r.page_id for r in jobs.judge_urls(spark, str(tmp_path)).where("verdict = 'block'").collect()}
    assert blocked - {290} == set(range(200, 290))
    own = spark.createDataFrame([(u, int(u in good)) for u in good + bad], "url string, label int")
    blocked = {r.page_id for r in jobs.judge_urls(spark, str(tmp_path), own).where("verdict = 'block'").collect()}
    assert blocked - {290} == set(range(200))


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_round_trip(spark, empty, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer)
    texts = ["", None, "a", " two  spaces", "tab\t\tx \n y\n\n\nz  ", "it's 12, <|endoftext|>!", "x\u00a0 y\u3000\u3000 z", "\x00 n", "end \n", " ".join(words(5000, 4)), "é\r\n\r\nß"]
    texts += ["".join(random.Random(i).choices(" \n\tab.'s\u00a0", k=40)) for i in range(60)]
    docs = docs_of(spark, [(100 - i, t, "s") for i, t in enumerate(texts)])
    index = token_files.write_tokens(docs, tokenizer, length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_tokens(index).collect()}
    want, start = {}, 0
    for i in reversed(range(len(texts))):
        ids = [*whole.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        want[100 - i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == want
    ids, mask = token_files.sequence(index.orderBy("file").first().file, 0)
    assert len(ids) == len(mask) == 64
    assert token_files.read_tokens(token_files.write_tokens(empty, tokenizer)).count() == 0


@pytest.mark.parametrize("pivots", [1, 6])
def test_nearest_equals_brute_force(spark, pivots):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(120, 5)) + 6 * rng.integers(0, 3, (120, 1))
    x[40:60] = x[40]
    rows = [(i, [float(v) for v in r], i) for i, r in enumerate(x)]
    odd = [(200, None, 0), (205, [1.0, None, 1.0, 1.0, 1.0], 0), (210, [float("nan")] * 5, 0), (215, [float("inf")] * 5, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x int")
    got = {tuple(r) for r in knn_join.nearest(table, F.col("vec_id") % 5 == 0, 4, pivots=pivots).collect()}
    q = np.floor(256 * x).astype(np.int64)
    want = set()
    for i in range(0, 120, 5):
        best = sorted((-int(q[i] @ q[j]), j) for j in range(120) if j != i)[:4]
        want |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(best)}
    assert got == want
    assert knn_join.nearest(table.limit(0), F.lit(True), 4).count() == 0


def test_mix_meets_targets(spark, empty):
    rows = [(i, None if i % 11 == 0 else " ".join(words(1 + i % 90, i)) + "\n", [None, "a", "b", "b"][i % 4]) for i in range(400)] + [(7, "same row", "b")] * 3
    docs = docs_of(spark, rows)
    mix = source_mix.mix_sources(docs, (3, 1, 2), block=16, carry=("doc_id", "source"))
    taken = mix.words_taken().collect()
    assert len(taken) == len(rows) and all(r._taken <= 2 * r._size for r in taken)
    for source in ("a", "b", None):
        own = [r for r in taken if r.source == source]
        assert sum(r._size for r in own) == own[0]._source_size
        assert abs(sum(r._taken for r in own) - own[0]._target) <= 16
    again = source_mix.mix_sources(docs.repartition(5), (3, 1, 2), block=16, carry=("doc_id", "source")).words_taken().collect()
    assert sorted(map(repr, taken)) == sorted(map(repr, again))
    passages = source_mix.mix_sources(docs, (3, 1, 2), block=16, carry=docs.columns).passages()
    texts = {}
    for i, t, _ in rows:
        texts.setdefault(i, t)
    cut = passages.collect()
    assert all(r.text in texts[r.doc_id] or r.text == "same row" for r in cut)
    assert sum(len(re.findall(source_mix.WORD, r.text)) for r in cut) == sum(r._taken for r in taken)
    assert source_mix.mix_sources(empty, (3, 1, 2)).words_taken().count() == 0
    assert source_mix.mix_sources(empty, (3, 1, 2), carry=empty.columns).passages().count() == 0


def test_share_out_reshares_what_small_sources_cannot_give():
    assert source_mix.share_out([100, 10, 0, 100], [1, 5, 9, 1], 1.0, 2) == [95.0, 20, 0.0, 95.0]


@pytest.mark.parametrize("size", [1, 2, 7, 64, 101])
def test_shuffled_index_is_a_permutation(spark, size):
    got = spark.range(size).select(source_mix.shuffled_index(F.col("id"), F.lit(size).cast("long"), F.lit(5).cast("long"))).collect()
    assert sorted(r[0] for r in got) == list(range(size))


def test_resampling_prefers_wanted_text(spark, empty):
    rows = [(i, " ".join(words(60, i)) if i % 2 else " ".join(f"{w}#" for w in words(60, i)), "s") for i in range(300)] + [(900, None, "s"), (901, "", "s")]
    docs = docs_of(spark, rows)
    drawn = [r.doc_id for r in importance.resample(docs, (F.col("doc_id") % 2 == 1) & (F.col("doc_id") < 150), 0.4).collect()]
    assert len(drawn) == 121 and np.mean([i % 2 for i in drawn]) > 0.95
    assert importance.resample(empty, F.lit(True), 0.5).count() == 0


def test_log_weight_is_the_ratio_of_both_models(spark):
    docs = docs_of(spark, [(i, " ".join(words(5 + 20 * i, i % 3)), "s") for i in range(9)] + [(9, None, "s")])
    ratios = importance.log_ratios(docs, F.col("doc_id") < 4)
    got = {r.doc_id: r.w for r in docs.select("doc_id", importance.weigh(ratios)(F.col("text")).alias("w")).collect()}
    for r in docs.where("text is not null").collect():
        grams, _ = importance.hashed_grams(*word_codes(pa.array([r.text]), plain=False))
        assert got[r.doc_id] == pytest.approx(sum(ratios[g] for g in grams))
    assert got[9] == 0


def test_nth_largest(spark):
    values = [0.0, 1.0, 1.0, 1e-9, 5e8, -3.0]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert [importance.nth_largest(rows, "x", n, bins=3) for n in range(1, 7)] == sorted(values, reverse=True)


def test_toxicity_learns_words_and_disguises(spark, empty):
    # The insults and sentences are made up for this test.
    rows = []
    for i in range(240):
        text = words(80, i)
        if i % 4 == 0:
            text[10 + i % 50] = ["zonker", "zonkers", "blargface"][i % 3]
            text[5] = ["blargface", "zonkerish"][i % 2]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows + [(900, None, 1), (901, "", 0)], "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(table.where("doc_id % 5 > 0"), exceptions=["blargface prize"])
    scored = table.where("doc_id % 5 = 0 and doc_id < 900").select("toxic", lexicon.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == r.toxic for r in scored)
    cases = ["you Z0NKER", "you zоnker", "the blargface prize", "nothing here", "", None]
    scores = [r[1] for r in spark.createDataFrame(list(enumerate(cases)), "i int, text string").select("i", lexicon.score(F.col("text"))).orderBy("i").collect()]
    assert [s >= 0.5 for s in scores] == [True, True, False, False, False, False]
    none = toxicity.fit_lexicon(empty.withColumn("toxic", F.lit(1)))
    assert table.select(none.score(F.col("text")).alias("s")).agg(F.max("s")).first()[0] == 0


def test_copies_do_not_crowd_out_training_examples(spark):
    # The insults, sentences and addresses are made up for this test.
    rows = [(" ".join(words(30, i) + ["zonker"] * (i % 2)), i % 2) for i in range(40)]
    first = {}
    for text, toxic in spark.createDataFrame(rows, "text string, toxic int").orderBy(F.xxhash64(F.lit(11), "text")).collect():
        first.setdefault(toxic, text)
    copies = [(text, toxic) for toxic, text in first.items() for _ in range(60)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows + copies, "text string, toxic int"), most=20)
    assert any(" zonker".startswith(w) for w in lexicon.weights)

    urls = [(f"https://{'win-now' if i % 2 else 'plain'}.example.net/{i}", i % 2) for i in range(80)]
    table = spark.createDataFrame(urls, "url string, label int")
    early = [tuple(table.where(F.col("label") == v).orderBy(F.xxhash64(F.lit(7), "url")).first()) for v in (0, 1)]
    model = url_filter.UrlClassifier.fit(spark.createDataFrame(urls + early * 60, "url string, label int"), most=40)
    assert all((r._unwanted >= 0.5) == r.label for r in model.unwanted(table).collect())


def test_leaks_are_found_though_edited(spark, empty):
    items = [(i, " ".join(words(40, 1000 + i))) for i in range(5)] + [(8, None), (9, "")]
    leaked = words(40, 1002)
    for at in (3, 13, 23, 33):
        leaked[at] = "other"
    rows = [(i, " ".join(words(150, i)), "s") for i in range(30)]
    rows += [(100, " ".join(words(50, 77) + leaked + words(50, 78)), "s"), (101, items[0][1].upper(), "s"), (101, items[0][1], "s"), (102, None, "s"), (103, "", "s")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (8_000_000, 300):
        found = decontaminate.contaminated(docs_of(spark, rows), benchmark, part_bytes=part_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(100, 2), (101, 0)}
    assert {r.doc_id: r.score for r in found}[101] == 1 and {r.doc_id: r.last_word for r in found}[100] == 89
    assert decontaminate.contaminated(empty, benchmark).count() == 0
    assert decontaminate.contaminated(docs_of(spark, rows), benchmark.limit(0)).count() == 0


def test_leaks_are_found_though_most_runs_are_broken(spark):
    items = [(i, " ".join(words(40, 1000 + i))) for i in range(3)]
    changed, stretched = words(40, 1001), []
    for at in (3, 9, 14, 20, 25, 31, 36):
        changed[at] = "other"
    for i, word in enumerate(words(40, 1002)):
        stretched += [word, "more"] if i % 2 else [word]
    rows = [(i, " ".join(words(150, i)), "s") for i in range(30)]
    rows += [(100 + i, " ".join(words(50, 77) + copy + words(50, 78)), "s") for i, copy in enumerate((changed, stretched))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    exact = [(200 + i, text, "s") for i, text in items for _ in range(3)]
    for others in ([], exact):
        found = {(r.doc_id, r.item_id): r.score for r in decontaminate.contaminated(docs_of(spark, rows + others), benchmark).collect()}
        assert set(found) == {(100, 1), (101, 2)} | {(i, i - 200) for i, _, _ in others}
        assert found[100, 1] == (2 * 33 - 7) / 80 and found[101, 2] == (2 * 40 - 19) / 80


def test_common_runs_of_an_item_are_no_seeds():
    text = words(40, 5)
    items = pa.table({"item_id": [7], "text": [" ".join(text)]})
    seeds = decontaminate.Seeds(items, 0.8)
    codes = word_codes(pa.array([" ".join(text)]))[0]
    common = decontaminate.runs_of(codes, decontaminate.RUN)[:8]
    seeds.keep_rare(np.isin(seeds.distinct, common).astype(int))
    # A copy that scores 0.8 may lack 16 of the 39 runs; of 28 seeds it has 12 left.
    assert (len(seeds.run), seeds.needed[0]) == (28, 12) and not np.isin(common, seeds.run).any()


def test_edited_copies_are_found_as_by_aligning_everything(spark):
    # Few different words, so that most pairs are common and items repeat their own.
    rng = random.Random(3)
    some = [f"w{i}" for i in range(12)]
    items = [rng.choices(some, k=n) for n in (6, 9, 14, 20, 30, 45)]
    rows = []
    for i in range(120):
        copy = list(items[i % 6])
        for _ in range(rng.randrange(len(copy) // 2)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choices(["x", "y", *some], k=rng.randrange(3))
        rows.append((i, " ".join(["start"] * (i % 4) + copy + ["end"]), "s"))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    expected = {}
    for i, text, _ in rows:
        for j, item in enumerate(items):
            codes = [word_codes(pa.array([t]))[0] for t in (" ".join(item), text)]
            score = decontaminate.align(codes[0], codes[1][None, :])[0][0] / (2 * len(item))
            if score >= 0.7:
                expected[i, j] = score
    found = decontaminate.contaminated(docs_of(spark, rows), benchmark, least=0.7).collect()
    assert {(r.doc_id, r.item_id): r.score for r in found} == expected and len(expected) > 60


def test_short_items_are_found_as_whole_texts(spark):
    benchmark = spark.createDataFrame([(1, "Forty two"), (2, "Paris."), (3, "forty two"), (4, "")], "item_id long, text string")
    rows = [(1, "forty, TWO"), (2, "forty two more"), (3, "paris"), (4, "two forty"), (5, "Paris Paris"), (6, ""), (7, None)]
    found = decontaminate.contaminated(docs_of(spark, [(*r, "s") for r in rows]), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.score, r.last_word) for r in found} == {(1, 1, 1.0, 1), (1, 3, 1.0, 1), (3, 2, 1.0, 0)}


def test_license_notices(spark, empty):
    mit = dict(t for t in reversed(licenses.TEMPLATES))["MIT"]
    full = next(n for k, n in licenses.TEMPLATES if k == "MIT" and len(n) > 200)
    wrapped = "\n".join(" ".join(full.split()[i : i + 9]) for i in range(0, 200, 9)).strip()
    rows = [(1, f"Some text.\n{mit}\nMore."), (2, "intro\n\n" + wrapped + "\n\nend"), (3, "this work is licensed under the gnu general public license version 3"), (4, "No licence, no cry."), (5, None), (6, ""), (7, "License")]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(docs_of(spark, [(*r, "s") for r in rows])).collect()}
    assert got == {(1, "MIT"), (2, "MIT"), (3, "GPL-3.0")}
    assert licenses.find_licenses(empty).count() == 0


def test_license_notices_in_comments_and_longer_lines(spark):
    notices = {name: notice for name, notice in licenses.TEMPLATES if len(notice) > 150}
    mit = notices["MIT"].split(" The above")
    header = "/*\n * Copyright someone\n *\n * " + mit[0] + "\n *\n * The above" + mit[1] + "\n */\nint main;"
    rows = [("MIT", header), ("MIT", "This tool is small and quick. Released under the MIT License. Please send any corrections to its authors.")]
    rows += [(name, "# " + "\n#\n# ".join(re.split(r"(?<=[.:,]) ", notice)) + "\nimport this") for name, notice in notices.items()]
    docs = docs_of(spark, [(i, t, "s") for i, (_, t) in enumerate(rows)])
    assert {(r.doc_id, r.license) for r in licenses.find_licenses(docs).collect()} == {(i, name) for i, (name, _) in enumerate(rows)}


def test_license_score_is_the_dice_coefficient(spark):
    found = licenses.find_licenses(docs_of(spark, [(1, "a b c d e x", "s")]), templates=[("T", "a b c d e f"), ("U", "a b c d")], least=0.5).first()
    assert (found.license, found.score) == ("T", 0.8)
