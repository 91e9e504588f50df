"""Dictionary segmentation of unspaced Chinese and mixed-script text.

Forward maximum matching: scanning from the start of the normalised text,
take at each position the longest dictionary word that matches there, unless
the word ends in a letter or digit that is directly followed by another
letter or digit (so ``ray`` never matches inside ``rayon`` and ``1-3`` never
inside ``1-36``).  Failing that, take the whole run of non-Han letters and
digits starting there, or else a single Han character; any other character
(punctuation, spaces, symbols) is skipped.  Stop words are removed from the
resulting tokens afterwards, as whole tokens only.

Two interchangeable execution paths produce identical tokens:

* ``python``, the usual one: a trie in one sorted array of numbers is broadcast
  to the executors, and an Arrow UDF matches all characters of many texts at
  once.  A million words take some 40 MB a worker.
* ``regex``: the word list is compiled into one trie-shaped Java regular
  expression and applied with ``regexp_extract_all``.  It needs no Python
  workers, but takes about twice as long, and the regex literal grows with the
  dictionary.

The dictionary is a dimension table that is held whole by the driver and every
task; it is never derived from the rows being segmented.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import CONTROL_CHARS, col_of, fold_full_width, normalize_term
from shelfwise.sources.lexicon import STOP, WORD

# Java regex classes: a run character is a letter or decimal digit that is
# not a Han character.
JAVA_RUN = r"[\p{L}\p{Nd}&&[^\p{IsHan}]]"
JAVA_HAN = r"\p{IsHan}"

# Trie nodes with more children than this are split by code-point range.
DISPATCH_FANOUT = 16

_END = ""


#: Classes of characters in :func:`class_table`.
RUN, HAN = 1, 2


def classified(chars: str) -> tuple[str, str]:
    """The run characters and the Han characters among ``chars``, as the running JVM has them.

    Both execution paths ask the JVM, so tokens never depend on which path a
    dictionary's size selects, nor on the Unicode version of Python.
    """
    found = SparkSession.active().createDataFrame([(chars,)], "chars string").select(
        *[F.array_join(F.regexp_extract_all("chars", F.lit(f"{c}++"), F.lit(0)), "") for c in (JAVA_RUN, JAVA_HAN)]
    )
    return tuple(found.first())


def _code_points(chars: str) -> np.ndarray:
    return np.frombuffer(chars.encode("utf-32-le"), np.uint32)


#: Letters whose lower case depends on their neighbours or takes two characters.
UNEVEN = "Σİ"


@cache
def class_table() -> np.ndarray:
    """For every code point, four times its normal form plus that one's class: ``RUN``, ``HAN`` or 0.

    The normal form is the lower case, with full-width forms as ASCII; letters in
    ``UNEVEN`` stay as they are.  One more entry stands between texts.
    """
    chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds, normal = np.zeros(0x110001, np.int32), np.arange(0x110001, dtype=np.int32)
    for kind, found in zip((RUN, HAN), classified(chars)):
        kinds[_code_points(found)] = kind
    even = "".join(c for c in chars if c not in UNEVEN)
    lower = SparkSession.active().createDataFrame([(even,)], "chars string").select(F.lower(fold_full_width("chars")))
    normal[_code_points(even)] = _code_points(lower.first()[0])
    return normal * 4 + kinds[normal]


def _java_escape(ch: str) -> str:
    if ch.isascii() and ch.isalnum():
        return ch
    return "\\x{%x}" % ord(ch)


def build_trie(terms: Iterable[str]) -> dict:
    root: dict = {}
    for term in terms:
        if not term:
            continue
        node = root
        for ch in term:
            node = node.setdefault(ch, {})
        node[_END] = True
    return root


def trie_regex(terms: Iterable[str]) -> str:
    """Java regex matching the longest term at a position, with the run guard.

    Children of a trie node start with distinct characters, so at most one
    branch can continue; greedy optional groups try the longer term first
    and backtrack to the shorter one.  A term ending in a run character is
    accepted only if no run character follows it.
    """
    terms = list(terms)
    run = set(classified("".join({t[-1] for t in terms if t}))[0])

    def dispatch(kids: list[str], branches: list[str]) -> str:
        # Many children: split them by code-point range, so a position that
        # starts no term fails after a few range tests instead of one test
        # per child.
        if len(kids) <= DISPATCH_FANOUT:
            return "|".join(branches)
        mid = len(kids) // 2
        parts = []
        for ks, bs in ((kids[:mid], branches[:mid]), (kids[mid:], branches[mid:])):
            lo, hi = _java_escape(ks[0]), _java_escape(ks[-1])
            parts.append(f"(?=[{lo}-{hi}])(?:{dispatch(ks, bs)})")
        return "|".join(parts)

    def emit(node: dict, last: str) -> str:
        kids = sorted(k for k in node if k != _END)
        branches = [_java_escape(k) + emit(node[k], k) for k in kids]
        alt = dispatch(kids, branches)
        if _END in node:
            guard = f"(?!{JAVA_RUN})" if last in run else ""
            if not branches:
                return guard
            if guard:
                return f"(?:{alt}|{guard})"
            return f"(?:{alt})?"
        if len(branches) == 1:
            return alt
        return f"(?:{alt})"

    trie = build_trie(terms)
    body = emit(trie, "") if trie else ""
    parts = [f"(?:{body})"] if body else []
    # The run is possessive: it is the last element of its branch, so giving
    # characters back could never produce another match, only cost time.
    parts += [f"{JAVA_RUN}++", JAVA_HAN]
    return "|".join(parts)


def flat_trie(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trie of ``words`` as ``keys, ends``.

    Node 0 is the root, and key i belongs to node i + 1: its parent's number
    times 2^21 plus its character.  Keys are in order, so a child is found by
    binary search.  ``ends`` tells for each node whether a word ends there.
    """
    words = sorted(set(words) - {""})
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    start = np.cumsum(sizes) - sizes
    node, keys, ends, depth, nodes = np.zeros(len(words), np.int64), [], [np.zeros(1, bool)], 0, 1
    while len(some := np.flatnonzero(sizes > depth)):
        # Words are in order, so those that share a beginning lie side by side.
        key = (node[some] << 21) | chars[start[some] + depth]
        new = np.concatenate([[True], key[1:] != key[:-1]])
        node[some] = nodes - 1 + np.cumsum(new)
        keys.append(key[new])
        ends.append(np.zeros(int(new.sum()), bool))
        depth, nodes = depth + 1, nodes + int(new.sum())
        ends[-1][node[some][sizes[some] == depth] - (nodes - len(ends[-1]))] = True
    return np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate(ends)


def _forward_maximum_matcher():
    # Made inside a closure, so that it is sent to Python workers whole and
    # executors need no copy of this package.
    run_kind, between = RUN, 0x110000

    def segment(texts: list[str], keys: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> pa.ListArray:
        """Forward maximum matching over stripped texts, for all characters at once."""
        codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le"), np.uint32).astype(np.int32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        stops = np.cumsum(sizes + 1) - 1
        codes[stops] = between
        codes = classes[codes]
        kind, codes = codes & 3, codes >> 2
        run = kind == run_kind
        inside = np.zeros(len(codes), bool)
        np.logical_and(run[1:], run[:-1], out=inside[1:])
        # Failing a word, a token is a whole run or one character.  No token starts inside a run.
        step, token = np.ones(len(codes), np.int32), kind > 0
        starts = np.flatnonzero(run & ~inside)
        step[starts] = np.flatnonzero(~run[1:] & run[:-1]) + 1 - starts
        # The longest word from each place, character by character; the first one is read from a table.
        first = np.zeros(between + 1, np.int32)
        roots = int(np.searchsorted(keys, 1 << 21))
        first[keys[:roots]] = np.arange(1, roots + 1)
        node = first[codes]
        at, depth = np.flatnonzero((node > 0) & ~inside), 1
        node = node[at].astype(np.int64)
        while len(at):
            last = at + (depth - 1)
            whole = at[ends[node] & ~inside[last + 1]]
            step[whole], token[whole] = depth, True
            key = (node << 21) | codes[last + 1]
            child = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            found = keys[child] == key
            at, node, depth = at[found], child[found] + 1, depth + 1
        # A place that no step from before passes over is reached for sure; the others are reached from those.
        after = np.arange(len(codes)) + step
        reached = np.ones(len(codes) + 1, bool)
        reached[1:-1] = np.maximum.accumulate(after)[:-1] <= np.arange(1, len(codes))
        at = np.flatnonzero(reached[:-1])
        while len(at):
            at = after[at]
            at = at[~reached[at]]
            reached[at] = True
        reached = reached[:-1]
        tokens = np.flatnonzero(reached & token)
        # Tokens lie side by side once the characters between them are dropped.
        chars = codes[~(reached & ~token)]
        width = 1 + (chars >= 0x80).astype(np.int32) + (chars >= 0x800) + (chars >= 0x10000)
        places = np.concatenate([[0], np.cumsum(width)])[np.concatenate([[0], np.cumsum(step[tokens])])].astype(np.int32)
        data = chars.tobytes().decode("utf-32-le").encode()
        strings = pa.StringArray.from_buffers(len(tokens), pa.py_buffer(places), pa.py_buffer(data))
        return pa.ListArray.from_arrays(np.searchsorted(tokens, np.concatenate([[0], stops])).astype(np.int32), strings)

    return segment


_match = _forward_maximum_matcher()


def segment_texts(texts: list[str], keys: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> list[list[str]]:
    """Tokens of stripped texts, by the trie of :func:`flat_trie` and the classes of :func:`class_table`."""
    return _match(texts, keys, ends, classes).to_pylist()


class Segmenter:
    """Segment a text column with a fixed word list and stop list.

    Build it from a lexicon DataFrame (``term, kind``) with
    :meth:`from_lexicon`; the terms are collected once
    and shipped to the tasks as a regex literal or a broadcast trie.
    """

    def __init__(self, words: Iterable[str], stops: Iterable[str] = (), method: str = "python"):
        self.words = sorted(set(w for w in words if w))
        self.stops = sorted(set(s for s in stops if s))
        if method not in ("regex", "python"):
            raise ValueError(f"unknown segmentation method {method!r}")
        self.method = method
        self._pattern: str | None = None
        self._shared: tuple = (None, None)

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame, method: str = "python", with_stops: bool = True) -> "Segmenter":
        terms = lexicon.select("term", "kind").collect()
        words = [r.term for r in terms if r.kind == WORD]
        stops = [r.term for r in terms if r.kind == STOP] if with_stops else []
        return cls(words, stops, method)

    @property
    def pattern(self) -> str:
        if self._pattern is None:
            self._pattern = trie_regex(self.words)
        return self._pattern

    def raw_tokens(self, text: str | Column) -> Column:
        """Tokens before stop-word removal; null or blank text gives ``[]``."""
        text = col_of(text)
        if self.method == "regex":
            tokens = F.regexp_extract_all(normalize_term(text), F.lit(self.pattern), 0)
        else:
            tokens = self._matched(text)
        return F.coalesce(tokens, F.array().cast("array<string>"))

    def _matched(self, text: Column, stops: Iterable[str] = ()) -> Column:
        context = SparkSession.active().sparkContext
        if self._shared[0] != context.applicationId:
            self._shared = (context.applicationId, context.broadcast((*flat_trie(self.words), class_table())))
        # The matcher normalises text for itself, which costs it far less, except for letters that aren't
        # replaced one by one.
        uneven = reduce(or_, [text.contains(c) for c in UNEVEN])
        return _python_segment_udf(self._shared[1], list(stops))(F.when(uneven, F.lower(fold_full_width(text))).otherwise(text))

    def tokens(self, text: str | Column) -> Column:
        """Tokens with stop words removed; null or blank text gives ``[]``."""
        if self.method == "python":
            return self._matched(col_of(text), self.stops)
        return remove_stop_tokens(self.raw_tokens(text), self.stops)

    def segment(self, df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
        return df.withColumn(out_col, self.tokens(text_col))

    def segment_nonempty(self, df: DataFrame, text_col: str = "text", out_col: str = "tokens") -> DataFrame:
        """Segment and keep only rows with at least one token.

        The tokens come out of a one-element ``explode``: a filter on a
        generated column stays above the generator, so the optimizer cannot
        copy the segmentation into a pushed-down filter and run it twice.
        """
        segmented = df.select("*", F.explode(F.array(self.tokens(text_col))).alias(out_col))
        return segmented.where(F.size(out_col) > 0)


def remove_stop_tokens(tokens: Column, stops: Iterable[str]) -> Column:
    """Drop tokens equal to a stop term, keeping order and all other repeats."""
    stops = sorted(set(stops))
    if not stops:
        return tokens
    # A list of literals is looked up by hash, an array would be read through for every token.
    return F.filter(tokens, lambda t: ~t.isin(stops))


def render_tokens(tokens: str | Column, separator: str = " ") -> Column:
    """Join tokens with ``separator``; no leading or trailing separator."""
    return F.array_join(col_of(tokens), separator)


def has_tokens(tokens: str | Column) -> Column:
    return F.size(col_of(tokens)) > 0


def drop_empty(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Drop rows with no tokens (empty, punctuation-only or stop-word-only text)."""
    return df.where(has_tokens(tokens_col))


def _python_segment_udf(shared: Broadcast, stops: list[str]):
    match, together, ends = _match, 1 << 18, CONTROL_CHARS + "\u3000"

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def segment_batch(texts: pa.Array) -> pa.Array:
        texts = [t.strip(ends) if t else "" for t in texts.to_pylist()]
        # Texts are matched some hundred thousand characters at a time, which the processor's cache holds.
        part = np.cumsum([len(t) for t in texts], dtype=np.int64) // together
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
        tokens = pa.concat_arrays([match(texts[a:b], *shared.value) for a, b in zip(cuts, cuts[1:])])
        if not stops:
            return tokens
        kept = pc.invert(pc.is_in(tokens.values, value_set=pa.array(stops)))
        places = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])[tokens.offsets.to_numpy()]
        return pa.ListArray.from_arrays(places.astype(np.int32), tokens.values.filter(kept))

    return segment_batch
