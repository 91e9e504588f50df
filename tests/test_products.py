"""Brand groups, brand suggestions and duplicate products against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from shelfwise.operators.brands import brand_groups
from shelfwise.operators.groups import smallest_linked
from shelfwise.operators.joins import join_groups
from shelfwise.operators.products import duplicate_products, suggest_brands
from shelfwise.operators.segment import Segmenter
from shelfwise.plans import product_jobs
from tests.compare import assert_same_rows


def smallest_of_groups(links):
    """Union-find over pairs of strings."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in list(parent)}


def test_chains_of_any_length_share_the_smallest_term(spark):
    r = random.Random(1)
    names = [f"t{i:04}" for i in range(700)] + ["𠮷", "～", "a"]
    r.shuffle(names)
    chain = list(zip(names[:200], names[1:200]))
    hub = [(names[200], x) for x in names[201:400]]
    loose = [tuple(r.sample(names[400:], 2)) for _ in range(150)]
    links = [(b, a) if r.random() < 0.5 else (a, b) for a, b in [*chain, *hub, *loose, *loose[:20]]]
    got = smallest_linked(spark.createDataFrame(links, "a string, b string")).collect()
    assert len(got) == len({x.term for x in got})
    assert {x.term: x.smallest for x in got} == smallest_of_groups(links)
    assert smallest_linked(spark.createDataFrame([("x", "x")], "a string, b string")).count() == 0


def test_brand_groups_fold_case_width_and_outer_spaces(spark):
    values = ["蓝河/Blue River", " ｂｌｕｅ　ｒｉｖｅｒ 、BR", "br/null", "null", "", "/", "Blue  River", "solo", "SOLO/"]
    got = brand_groups(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert {r.term: r.brand for r in got} == {"蓝河": "blue river", "blue river": "blue river", "br": "blue river", "blue  river": "blue  river", "solo": "solo"}
    assert brand_groups(spark.createDataFrame([], "value string")).count() == 0


def test_brand_groups_of_the_tables(spark, sf0001):
    assert_same_rows(product_jobs.group_brand_aliases(spark, sf0001), sf0001, product_jobs.GROUP_BRAND_ALIASES_SQL)


PRODUCT = "id string, brand string, title string, label int"
BRANDS = [("blue river", "blue river"), ("蓝河", "blue river"), ("acme", "acme"), ("云森", "云森")]


def test_brands_are_suggested_where_the_title_names_one(spark):
    rows = [
        ("1", "null", "蓝河奶粉 蓝河", "fill", "blue river"),
        ("2", "", "ＡＣＭＥ milk", "fill", "acme"),
        ("3", "Acme", "蓝河奶粉", "fix", "blue river"),
        ("4", "【BLUE RIVER】官方", "蓝河奶粉", None, None),
        ("5", "null", "蓝河 acme", None, None),
        ("6", "null", "acmes 奶粉", None, None),
        ("7", "unknown", "云森", "fix", "云森"),
        ("8", "云森/x", "云森", None, None),
        ("9", "null", "", None, None),
    ]
    products = spark.createDataFrame([(i, b, t, 0) for i, b, t, _, _ in rows], PRODUCT)
    segmenter = Segmenter([t for t, _ in BRANDS] + ["奶粉"], ["x"])
    got = suggest_brands(products, spark.createDataFrame(BRANDS, "term string, brand string"), segmenter).collect()
    assert {tuple(r) for r in got} == {(i, s, b, n) for i, b, _, s, n in rows if s}
    assert len(got) == len({r.id for r in got})


def test_duplicates_share_brand_and_title_words(spark):
    rows = [
        ("30", "Acme", "奶粉 acme 1段", 3),
        ("4", "ACME", "1段acme，奶粉奶粉", None),
        ("5", "acme/x", "奶粉 acme 1段", 7),
        ("6", "蓝河", "奶粉 acme 1段", 7),
        ("7", "blue river", "奶粉 ACME 1段", None),
        ("8", "null", "奶粉 acme 1段", 7),
        ("9", "acme", "！", 1),
        ("91", "acme", "!", 1),
        ("92", "acme", "奶粉", 1),
    ]
    brands = spark.createDataFrame([*BRANDS, ("x", "acme")], "term string, brand string")
    got = duplicate_products(spark.createDataFrame(rows, PRODUCT), brands, Segmenter(["奶粉", "1段"])).collect()
    want = {("30", "30", 3, (3, 7)), ("4", "30", None, (3, 7)), ("5", "30", 7, (3, 7)), ("6", "6", 7, (7,)), ("7", "6", None, (7,))}
    assert {(r.id, r.group_id, r.label, tuple(r.labels)) for r in got} == want and len(got) == 5


def test_large_groups_are_joined_apart(spark):
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 30}") for i in range(300)], "n int, key string").checkpoint()
    groups = facts.groupBy("key").count()
    joined = join_groups(facts, groups, "key", "count", large=50)
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().toString()
    want = {r["key"]: r["count"] for r in groups.collect()}
    got = joined.select("n", "key", "count").collect()
    assert sorted(r.n for r in got) == list(range(300)) and all(r["count"] == want[r["key"]] for r in got)


def test_jobs_agree_with_each_other(spark, sf0001):
    """Suggested brands and duplicates on the tables, checked by rules that hold for every row."""
    brands = {r.term: r.brand for r in product_jobs.group_brand_aliases(spark, sf0001).collect()}
    products = {r.id: r for r in product_jobs.latest_catalog_snapshot(spark, sf0001).collect()}
    terms = defaultdict(set)
    for term, brand in brands.items():
        terms[brand].add(term)
    suggested = product_jobs.suggest_product_brands(spark, sf0001).collect()
    assert suggested
    for r in suggested:
        assert r.brand == products[r.id].brand and any(t in products[r.id].title.lower() or t.isascii() for t in terms[r.suggested_brand])
        assert (r.status == "fill") == (r.brand.strip().lower() in ("", "null", "/", "、"))
    duplicates = product_jobs.find_duplicate_products(spark, sf0001).collect()
    groups = defaultdict(list)
    for r in duplicates:
        groups[r.group_id].append(r)
    for first, rows in groups.items():
        assert len(rows) > 1 and first == min(r.id for r in rows)
        assert all(r.labels == sorted({x.label for x in rows} - {None}) for r in rows)
