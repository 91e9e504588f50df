"""Property tests: column expressions and segmentation paths against plain Python."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.functions.text import split_keep_inner, strip_control
from shelfwise.operators.segment import Segmenter


def split_like_text_tools(value: str, sep: str) -> list[str]:
    """Split at every separator and drop empty pieces at the end only."""
    if value == "":
        return [""]
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINE = st.text(alphabet=["a", "b", "\t", " ", "、", "/", "x"], max_size=12)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(LINE, min_size=1, max_size=60))
def test_split_matches_text_tools(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", split_keep_inner("v", "\t").alias("tab"), split_keep_inner("v", "/").alias("slash")).collect()
    for r in rows:
        assert list(r.tab) == split_like_text_tools(values[r.i], "\t")
        assert list(r.slash) == split_like_text_tools(values[r.i], "/")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.text(alphabet=["\t", " ", "\r", "a", "　", "\xa0"], max_size=8), min_size=1,
                       max_size=40))
def test_strip_control_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for r in df.select("i", strip_control("v").alias("s")).collect():
        assert r.s == values[r.i].strip("".join(chr(c) for c in range(0x21)))


TEXT = st.text(alphabet=["奶", "粉", "羊", "蓝", "河", "a", "b", "1", "3", "-", " ", "，", "岁", "Ａ"], max_size=20)
TERMS = st.lists(st.text(alphabet=["奶", "粉", "羊", "a", "b", "1", "3", "-", " ", "岁"], min_size=1, max_size=4),
                 max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=1, max_size=30), words=TERMS)
def test_regex_and_python_segmentation_agree(spark, texts, words):
    words = [w.strip() for w in words if w.strip()]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    a = Segmenter(words, [], "regex")
    b = Segmenter(words, [], "python")
    for r in df.select("i", a.tokens("t").alias("x"), b.tokens("t").alias("y")).collect():
        assert list(r.x) == list(r.y), (texts[r.i], words)
