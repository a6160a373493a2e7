"""Removal of line runs that repeat earlier text.

Every line has an id from its words, and every start of a line sequence is a
suffix.  Prefix doubling names the first 1, 2, 4, ... lines of each suffix: the
name of a block follows from the names of its two halves, so that equal names
mean equal lines everywhere, without an exchange.  Two blocks name any run.
No suffix order is built: runs of at least ``min_words`` words are grouped by
their names, the first of each group stays and the later copies are deleted.

Only whole lines go.  Of a passage that begins or ends inside a line, the whole
lines between are deleted; the rest is for ``substring_dedup``.

Lines are equal when their words are, whatever the white space and the case of
A-Z.  Blank lines take no part, and go when the lines around them do.
"Earlier" means a smaller (id, text hash, line number).  Rows with a null id or
text are left alone; identical rows count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.tables import saved
from cabflow.llm.text_arrays import BASE, mix, slabs, text_bytes, words

MIN_WORDS = 8
SLAB_BYTES = 1 << 20  # arrays of eight bytes for each of these, several at once
_SEEDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))
_RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("name", "name2", "id", "version", "first", "last")])


def _lines(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Text index, line number, number of words and two ids of every line with words."""
    owner, starts, _, hashes = words(offsets, data)
    breaks = np.zeros(len(data) + 1, np.int64)
    np.cumsum(data == 10, out=breaks[1:])
    number = breaks[starts] - breaks[offsets[owner]]
    begins = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (number[1:] != number[:-1])]) if len(owner) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[begins, len(owner)])
    place = np.arange(len(owner)) - np.repeat(begins, counts)
    salt = mix((place + 1).astype(np.uint64))
    ids = [mix(np.add.reduceat(mix((hashes ^ seed) + salt), begins)) if len(begins) else hashes for seed in _SEEDS]
    return owner[begins], number[begins], counts, ids


def _runs(offsets: np.ndarray, data: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each line, the shortest long-enough run that starts with it and the one that ends with it.

    Any longer run is the union of such runs.  Returns text index, first and last line number, and two names.
    """
    owner, number, counts, ids = _lines(offsets, data)
    size = len(owner)
    total = np.r_[0, np.cumsum(counts)]
    line = np.arange(size)
    after = np.searchsorted(total, total[:-1] + min_words, "left") - 1
    before = np.searchsorted(total, total[1:] - min_words, "right") - 1
    first, last = np.r_[line, before], np.r_[after, line]
    fits = (first >= 0) & (last < size)
    first, last = first[fits], last[fits]
    fits = owner[first] == owner[last] if len(first) else np.zeros(0, bool)
    first, last = np.unique(np.stack([first[fits], last[fits]]), axis=1)
    length, names = last - first + 1, []
    for block in ids:
        name, reach = np.zeros(len(first), np.uint64), 1
        while reach <= size:
            now = (length >= reach) & (length < 2 * reach)
            a, b = first[now], last[now] - reach + 1
            name[now] = mix((block[a] * np.uint64(BASE) + block[b]) * np.uint64(BASE) + length[now].astype(np.uint64))
            if not (length >= 2 * reach).any():
                break
            block = np.r_[mix(block[:-reach] * np.uint64(BASE) + block[reach:]), block[-reach:]]
            reach *= 2
        names.append(name)
    return owner[first], number[first], number[last], names


def repeated_runs(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of line runs: ``id``, ``version`` (text hash), ``first`` and ``last`` line number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(2))
            key, version = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for a, b in slabs(offsets, SLAB_BYTES):
                owner, first, last, names = _runs(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]], min_words)
                columns = [names[0].view(np.int64), names[1].view(np.int64), key[a:b][owner], version[a:b][owner], first, last]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_RUN.names)

    source = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull())
    runs = saved(source.select(F.col(id).cast("long"), F.xxhash64(text), F.col(text)).mapInArrow(run, _RUN), "line-runs")
    place = F.struct("id", "version", "first")
    earliest = (runs.groupBy("name", "name2").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
                .where("earliest < latest").drop("latest"))
    return runs.join(earliest, ["name", "name2"]).where(place > F.col("earliest")).select("id", "version", "first", "last")


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of line runs taken out of the text, plus ``removed_lines``."""
    kept = [c for c in docs.columns if c != "removed_lines"]
    spans = (repeated_runs(docs, id, text, min_words).groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.collect_set(F.struct("first", "last")).alias("_spans")))
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("removed_lines", T.IntegerType())])
    at = kept.index(text)

    def cut(value: str, spans: list[dict]) -> tuple[str, int]:
        lines = value.split("\n")
        edge = np.zeros(len(lines) + 1, np.int64)
        np.add.at(edge, [s["first"] for s in spans], 1)
        np.add.at(edge, [s["last"] + 1 for s in spans], -1)
        gone = np.cumsum(edge[:-1]) > 0
        rest = [line for line, out in zip(lines, gone) if not out]
        return "\n".join(rest), int(gone.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = batch.column(at).to_pylist(), np.zeros(batch.num_rows, np.int32)
            for k, found in enumerate(batch.column(len(kept)).to_pylist()):
                if found:
                    texts[k], removed[k] = cut(texts[k], found)
            columns = [*batch.columns[:-1], pa.array(removed)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    keyed = docs.select(*kept, F.col(id).cast("long").alias("_id"), F.xxhash64(text).alias("_version"))
    return keyed.join(spans, ["_id", "_version"], "left").select(*kept, "_spans").mapInArrow(run, schema)
