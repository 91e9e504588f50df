"""Token ids of a corpus in Arrow files that are read by position.

A file is an Arrow stream with a footer.  Its batches have three columns of
fixed-size lists: ``ids``, the token ids of equally long sequences, and two
masks of bits, ``mask``, which is unset for the filling of the file's last
sequence, and ``ends``, which is set for the last token of a document.
Mapped into memory, any sequence is read in place.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.store import new_folder, stored
from shelfwise.llm.words import slices

#: White space that the tokenizer may join into one token: three in a row, or two at the end.
JOINED_SPACE = r"[\s\v\x{85}\p{Z}]{3}|[\s\v\x{85}\p{Z}]{2}\z|\x00"
WORD = re.compile(r" ?\S+")
LEAST_SEQUENCES = 256


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins text across the space before a word or a
    single line break, so texts are cut there and known pieces looked up.
    Texts with longer runs of white space are encoded whole.
    """

    def __init__(self, path: str, most: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most, self.known = most, {}
        self.line = self._whole(["\n"])[0][0]

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> list[np.ndarray]:
        if len(self.known) > self.most:
            self.known.clear()
        fresh = [p for p in pieces if p not in self.known]
        words = [p for p in fresh if WORD.fullmatch(p)]
        # One call for many words, a line each, costs less than a call for each.
        for i in range(0, len(words), 2000):
            part = words[i : i + 2000]
            ids = self._whole(["\n".join(part)])[0]
            lines = np.flatnonzero(ids == self.line)
            self.known.update(zip(part, (ids[a:b] for a, b in zip([0, *(lines + 1)], [*lines, len(ids)]))))
        rest = [p for p in fresh if p not in self.known]
        self.known.update(zip(rest, self._whole(rest)))
        return [self.known[p] for p in pieces]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has.  Null is empty."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, JOINED_SPACE).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(odd), "", texts)
        cut = pc.replace_substring(pc.replace_substring(plain, "\n", "\x00\n\x00"), " ", "\x00 ")
        lists = pc.split_pattern(cut, "\x00")
        starts = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
        ids = self._pieces(coded.dictionary.to_pylist())
        sizes = np.array([len(x) for x in ids], np.int64)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        flat = np.concatenate(ids) if ids else np.zeros(0, np.uint32)
        at = coded.indices.to_numpy(zero_copy_only=False)
        own = sizes[at]
        ends = np.concatenate([[0], np.cumsum(own)])
        out = flat[np.arange(ends[-1]) + np.repeat(begins[at] - ends[:-1], own)]
        bounds = ends[starts - starts[0]]
        if not odd.any():
            return out, np.diff(bounds)
        parts = [out[a:b] for a, b in zip(bounds, bounds[1:])]
        rows = np.flatnonzero(odd)
        for i, x in zip(rows, self._whole(texts.take(pa.array(rows)).to_pylist())):
            parts[i] = x
        return np.concatenate(parts), np.array([len(x) for x in parts])


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder)) if ":" in folder else (fs.LocalFileSystem(), folder)


class SequenceWriter:
    """Writes token ids to one file, in batches of whole sequences."""

    def __init__(self, sink, length: int, width: str):
        self.length, self.type = length, pa.from_numpy_dtype(width)
        self.schema = pa.schema([("ids", pa.list_(self.type, length)), ("mask", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts, self.held = [], 0

    def add(self, ids: np.ndarray, mask: np.ndarray, ends: np.ndarray) -> None:
        self.parts.append((ids.astype(self.type.to_pandas_dtype()), mask, ends))
        self.held += len(ids)
        if self.held >= LEAST_SEQUENCES * self.length:
            self._write(self.held // self.length * self.length)

    def _write(self, n: int) -> None:
        whole = [np.concatenate(x) for x in zip(*self.parts)]
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x[:n]), self.length) for x in whole]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.parts, self.held = [tuple(x[n:] for x in whole)], self.held - n

    def close(self) -> None:
        if self.held:
            rest = -self.held % self.length
            self.add(np.zeros(rest, np.uint32), np.zeros(rest, bool), np.zeros(rest, bool))
        if self.held:
            self._write(self.held)
        self.file.close()


def write_tokens(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048, end: int = 0, file_bytes: int = 64_000_000, folder: str | None = None
) -> DataFrame:
    """Write the corpus' token ids in ascending order of ``key``; return the files' index.

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library, the same on all executors.  Every document is followed by the id
    ``end``.  A file holds about ``file_bytes`` of text.  ``folder`` lies in a store that all executors reach; the default
    is a new one in the shared folder.

    The index has a row per document: ``key``, ``file``, ``place`` (its number in the
    file), ``start`` (ids in the file before it) and ``n_tokens``.  A task that is run again
    writes a new file, and only files in the index count.  Null texts are
    written as empty: the end id alone.  Null keys come first; repeated rows
    are each written.  An empty table gives an empty index.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    files = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes
    rows = rows.repartitionByRange(files, F.asc_nulls_first("key")).sortWithinPartitions(F.asc_nulls_first("key"), F.xxhash64("text"))
    kind = dict(rows.dtypes)["key"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, place, start = None, None, 0, 0
        store, path = _store(folder)
        for batch in batches:
            for part in slices(batch, "text", 4_000_000):
                if encoder is None:
                    encoder = Encoder(tokenizer)
                    store.create_dir(path)
                    name = f"{uuid.uuid4().hex}.arrow"
                    sink = store.open_output_stream(f"{path}/{name}")
                    width = "uint16" if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end < 1 << 16 else "uint32"
                    out = SequenceWriter(sink, length, width)
                ids, sizes = encoder.encode(part.column("text"))
                last = np.cumsum(sizes + 1) - 1
                row = np.full(len(ids) + len(sizes), end, np.uint32)
                ends = np.zeros(len(row), bool)
                ends[last] = True
                row[~ends] = ids
                out.add(row, np.ones(len(row), bool), ends)
                n = part.num_rows
                yield pa.record_batch(
                    [part.column("key"), pa.array([name] * n), pa.array(np.arange(place, place + n)), pa.array(last - sizes + start), pa.array(sizes + 1)],
                    names=["key", "file", "place", "start", "n_tokens"],
                )
                place, start = place + n, start + len(row)
        if out:
            out.close()
            sink.close()

    index = stored(rows.mapInArrow(write, f"key {kind}, file string, place long, start long, n_tokens long"), "token-index")
    return index.select(F.col("key").alias(key), F.concat(F.lit(folder + "/"), "file").alias("file"), "place", "start", "n_tokens")


def read_tokens(index: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read every document back from the files: ``key, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    """
    files = index.groupBy("file").agg(F.min(key).alias("first"), F.max(key).alias("last"), F.sum("n_tokens").alias("ids"))
    files = files.select("file", F.expr("coalesce(sum(ids) over (order by first nulls first, last nulls first, file rows between unbounded preceding and 1 preceding), 0)").alias("before"))
    rows = index.select(F.col(key).alias("key"), "file", "place").repartition("file").sortWithinPartitions("file", "place")
    kind = dict(rows.dtypes)["key"]
    found = rows.mapInArrow(_read, f"key {kind}, file string, at long, n_tokens long, ids_crc32 long")
    return found.join(files, "file").select(F.col("key").alias(key), (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of whole files, in their order; their bounds come from the masks."""
    name, documents = None, iter(())
    for batch in batches:
        out = []
        for file in batch.column("file").to_pylist():
            if file != name:
                name, documents = file, documents_of(file)
            out.append(next(documents))
        if out:
            at, sizes, sums = zip(*out)
            yield pa.record_batch(
                [batch.column("key"), batch.column("file"), *(pa.array(x, pa.int64()) for x in (at, sizes, sums))],
                names=["key", "file", "at", "n_tokens", "ids_crc32"],
            )


def documents_of(file: str) -> Iterator[tuple[int, int, int]]:
    """(start, ids, checksum) of each document of a file."""
    store, path = _store(file)
    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
    with source, pa.ipc.open_file(source) as batches:
        start, size, crc = 0, 0, 0
        for i in range(batches.num_record_batches):
            batch = batches.get_batch(i)
            ids, mask, ends = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "mask", "ends"))
            ids, begin = ids.astype("<u4"), 0
            for last in np.flatnonzero(ends) + 1:
                size, crc = size + int(last - begin), zlib.crc32(ids[begin:last], crc)
                yield start, size, crc
                start, size, crc, begin = start + size, 0, 0, int(last)
            rest = ids[begin:][mask[begin:]]
            size, crc = size + len(rest), zlib.crc32(rest, crc)


def sequence(file: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a file, without reading the others.  Batches but the last hold as many or more sequences as ``LEAST_SEQUENCES``."""
    store, path = _store(file)
    batches = pa.ipc.open_file(pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path))
    for i in range(batches.num_record_batches):
        batch = batches.get_batch(i)
        if number < batch.num_rows:
            return tuple(batch.column(c)[number].values.to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))
        number -= batch.num_rows
    raise IndexError(number)
