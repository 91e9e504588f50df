"""Hard negatives, the language model and periodic runs against plain Python, on small rows with odd ones among them."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import hard_negatives, language_model, periodic
from shelfwise.llm.language_model import LanguageModel


@pytest.mark.parametrize("low, high, dim", [(-150, 150, 64), (0, 3, 5), (-(2**20), 2**20, 8), (-(2**29), 2**29, 4), (0, 1, 3), (1, 2, 0)])
def test_packed_products_are_exact(low, high, dim):
    r = np.random.default_rng(1)
    a, b = r.integers(low, high, (7, dim)), r.integers(low, high, (23, dim))
    assert (hard_negatives.packed_products(a, b) == a @ b.T).all()


def mined(rows, anchor):
    """Hard negatives by comparing all rows."""
    good = [(i, y, [math.floor(256 * c) for c in x]) for i, x, y in rows if None not in (i, x, y) and None not in x and all(map(math.isfinite, x))]
    found = set()
    for a, label, x in good:
        if anchor(a):
            others = sorted((-sum(map(int.__mul__, x, z)), i, y) for i, y, z in good if i != a and len(x) == len(z))
            for p, i, _ in [o for o in others if o[2] == label][:5]:
                near = [o for o in others if o[2] != label and 80 * -p <= 100 * -o[0] <= 100 * -p][:5]
                found |= {(a, i, n + 1, o[1], -p, -o[0]) for n, o in enumerate(near)}
    return found


def test_hard_negatives_equal_those_of_all_pairs(spark):
    r = random.Random(4)
    rows = [(i, [r.uniform(-0.2, 1) for _ in range(6)], r.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 3) for i in range(40)]
    rows += [(400, None, 1), (401, [0.1] * 6, None), (None, [0.1] * 6, 1), (410, [0.1, None, 0.3, 0.0, 0.0, 0.0], 1), (420, [float("nan")] * 6, 2)]
    rows += [(430, [float("inf")] * 6, 2), (440, [0.5, 0.5], 1), (441, [0.4, 0.4], 1), (442, [0.4, 0.4], 2), (450, [], 1), (451, [], 1), (452, [], 0)]
    # Columns named like the operator's own ones don't disturb it.
    docs = spark.createDataFrame([(*row, 7, "x") for row in rows], "vec_id long, embedding array<double>, label int, anchor int, found string").repartition(3)
    got = [tuple(x) for x in hard_negatives.mine(docs, docs.vec_id % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == mined(rows, lambda i: i % 10 == 0)
    assert {440, 450} <= {x[0] for x in got}
    assert hard_negatives.mine(docs.limit(0), docs.vec_id % 10 == 0).count() == 0
    assert hard_negatives.mine(docs.where("label = 1"), docs.vec_id % 10 == 0).count() == 0


def test_repeated_rows_count_each_time_as_negatives(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2), (2, [0.9], 2)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = hard_negatives.mine(docs, docs.vec_id == 0).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in got] == [(1, 1, 2), (1, 2, 2)]


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


@pytest.mark.parametrize("filter_tokens, round_bytes", [(1 << 24, 1 << 20), (500, 2000)])
def test_language_model_knows_counts_and_prefers_seen_order(spark, monkeypatch, filter_tokens, round_bytes):
    # Small filters and rounds, too, so that words and pairs are spread over many of them.
    monkeypatch.setattr(language_model, "FILTER_TOKENS", filter_tokens)
    monkeypatch.setattr(language_model, "FREQUENT", filter_tokens >> 2)
    monkeypatch.setattr(language_model, "ROUND_BYTES", round_bytes)
    r = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["the"] * 30
    texts = [" ".join(r.choices(vocabulary, k=60)) for _ in range(80)]
    train = [*texts, None, "", "The THE É", texts[0]]
    shuffled = " ".join(r.sample(texts[5].split(), 60))
    asked = [(1, texts[5]), (1, texts[5]), (1, texts[6]), (2, shuffled), (3, None), (4, ""), (None, "unseen word the\tend"), (5, "é"), (5, "É")]
    schema = "doc_id long, text string, key string, same int"
    model = LanguageModel.fit(spark.createDataFrame([(0, t, "a", 1) for t in train], schema))
    counts = Counter(w for t in train for w in tokens(t))
    assert (model.tokens, model.different) == (sum(counts.values()), len(counts))
    got = model.score(spark.createDataFrame([(*row, "a", 1) for row in asked], schema)).collect()

    def base(text):
        return sum(math.log10((counts[w] + 0.1) / (model.tokens + 0.1 * (len(counts) + 1))) for w in tokens(text))

    want = Counter((i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), round(base(t), 6)) for i, t in asked)
    assert Counter((x.doc_id, x.n_tokens, x.n_known, round(x.base_score, 6)) for x in got) == want
    score = {round(x.base_score, 6): x.score for x in got if x.doc_id in (1, 2)}
    by_id = {x.doc_id: x.score for x in got if x.doc_id != 1}
    assert len(score) == 2 and max(x.score for x in got if x.doc_id == 1) > by_id[2] + 20


def test_language_model_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = LanguageModel.fit(docs.limit(0))
    [row] = model.score(docs).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert LanguageModel.fit(docs).score(docs.limit(0)).count() == 0


def test_filter_levels_follow_counts():
    codes = np.random.default_rng(3).integers(0, 2**63, 30000).astype(np.uint64)
    counts = np.concatenate([np.ones(10000), np.full(10000, 5), np.full(10000, 1000)])
    cells = language_model.build_filter(codes, counts)
    unseen = codes + np.uint64(1)
    at = np.zeros(30000, np.int64)
    read = language_model.read_counts(cells, at, at + len(cells), codes)
    assert (read[:10000] >= 1).all() and (read[10000:20000] >= 5.5).all() and (read[20000:] >= 767.5).all()
    assert (read == np.repeat([1, 5.5, 767.5], 10000)).mean() > 0.97
    assert (language_model.read_counts(cells, at, at + len(cells), unseen) > 0).mean() < 0.03


def runs_by_hand(words, shortest):
    """All runs by trying every period from every word."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(shortest, 2 * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("shortest", [12, 5])
def test_runs_equal_those_found_by_hand(spark, shortest):
    r = random.Random(5)
    rows = [(None, None), (1, ""), (1, " \t\n"), (2, "a " * 5000), (3, "a b c " * 7 + "a"), (3, "one two")]
    for i in range(400):
        words = r.choices("abcdefgh"[: r.choice([1, 2, 3, 8])], k=r.choice([11, 12, 40, 150]))
        at, p = r.randrange(len(words)), r.randrange(1, 30)
        if i % 2:
            words = [w if j < at else words[min(at + (j - at) % p, len(words) - 1)] for j, w in enumerate(words)]
        rows.append((10 + i, r.choice([" ", "\n", "  "]).join(words)))
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, runs string")
    got = Counter((x.doc_id, x.words, tuple(map(tuple, x.runs)), x.collapsed) for x in periodic.find_runs(docs, shortest=shortest).collect())
    want = Counter()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_hand(words, shortest) if len(words) < 5000 else [(0, 5000, 1)]
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        want[i, len(words), tuple(runs), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    assert got == want
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_several_frequent_words_and_long_ones_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 10)
    # The long words have the same letters in another order.
    texts = [" ".join(f"w{i}" for i in range(40))] * 20 + ["b" + "a" * 1024, "x"]
    docs = spark.createDataFrame(list(enumerate([*texts, "a" * 1024 + "b"])), "doc_id long, text string")
    model = LanguageModel.fit(docs.where(docs.doc_id < len(texts)))
    known = {r.doc_id: (r.n_known, r.base_score) for r in model.score(docs).collect()}
    counts = Counter(w for t in texts for w in tokens(t))
    base = sum(math.log10((counts[w] + 0.1) / (model.tokens + 0.1 * (len(counts) + 1))) for w in tokens(texts[0]))
    assert known[0] == (41, pytest.approx(base)) and known[len(texts)][0] == 1
