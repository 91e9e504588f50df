"""Words of many texts at once, as arrays of 64-bit codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIME = np.uint64(0x9E3779B97F4A7C15)
BYTES = np.arange(256)
SPACE = np.isin(BYTES, list(b" \t\n\v\f\r"))
#: Bytes of plain words: ASCII letters and digits, and all of other scripts.
LETTER = (BYTES >= 128) | np.array([chr(b).isalnum() for b in BYTES])
POWERS = np.cumprod(np.full(1024, PRIME))


def slices(batch: pa.RecordBatch, column: str, most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text, and one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    ends = [*(np.flatnonzero(np.diff(part)) + 1), batch.num_rows] if batch.num_rows else []
    for start, end in zip([0, *ends], ends):
        yield batch.slice(start, end - start)


def word_codes(texts: pa.Array, plain: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, and where each text's words begin (one more entry than texts).

    Words stand between ASCII white space.  ``plain`` folds case and drops
    ASCII punctuation, and words of nothing else.  Null texts have no words.
    """
    texts = pc.fill_null(texts, "")
    texts = pc.utf8_lower(texts) if plain else texts
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    bounds -= bounds[0]
    breaks = SPACE[data].astype(np.int32)
    np.add.at(breaks, bounds[:-1][bounds[:-1] < len(data)], 1)
    place = np.flatnonzero(LETTER[data] if plain else ~SPACE[data])
    if not len(place):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = np.cumsum(breaks, dtype=np.int32)[place]
    first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    inside = np.arange(len(place)) - np.repeat(first, np.diff(np.append(first, len(place))))
    longest = int(inside.max()) + 1
    # A power for each place: were they repeated, long words of the same letters in another order would be one.
    powers = POWERS if longest <= len(POWERS) else np.cumprod(np.full(longest, PRIME))
    codes = np.add.reduceat((data[place] + np.uint64(1)) * powers[inside], first)
    return mixed(codes), np.searchsorted(place[first], bounds)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * PRIME
    return x ^ (x >> np.uint64(29))


def runs_of(codes: np.ndarray, length: int) -> np.ndarray:
    """One code for every run of ``length`` neighbouring words, in order of their starts."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mixed(out + codes[i : i + n])
    return out
