"""Benchmark items found in training documents, also when edited.

All word n-grams of the items serve as seeds, however many documents hold them:
what is left of an edited copy may be common.  Where a document holds a seed,
Smith-Waterman alignment compares the item with the words around it: a match
counts 1, a changed, missing or extra word -1.  The score is the best alignment's
share of the item's length, so an exact copy has 1.0 and a copy with every tenth
word changed 0.8.

Items are taken in blocks of bounded size against all documents.  An item with
fewer words than an n-gram is its own seed: it is found where its words stand
together.  Null texts on either side, and items without a word, match nothing.
Repeated rows each get their matches; equal items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.text_arrays import slabs, text_bytes, word_grams, words

GRAM = 3
LEAST_WORDS = 3
MIN_SCORE = 0.45
BLOCK_BYTES = 8 << 20
SLAB_BYTES = 1 << 22
ALIGNED_AT_ONCE = 1 << 20
HITS_AT_ONCE = 1 << 20


class Seeds(NamedTuple):
    """Sorted n-grams, the item that each is from and its place there."""

    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray


class Items:
    """Words of a block of items and their seeds by number of words."""

    def __init__(self, ids: list[int], texts: list[str]):
        offsets, data = text_bytes(pa.array(texts, pa.string()))
        owner, _, _, self.words = words(offsets, data)
        self.ids = np.array(ids, np.int64)
        self.begins = np.searchsorted(owner, np.arange(len(ids) + 1))
        self.seeds = {n: self._seeds(owner, n) for n in range(1, GRAM + 1)}

    def _seeds(self, owner: np.ndarray, n: int) -> Seeds:
        first, grams = word_grams(owner, self.words, n)
        if n < GRAM:  # only for items that have no longer ones
            whole = np.diff(self.begins)[owner[first]] == n
            first, grams = first[whole], grams[whole]
        order = np.argsort(grams, kind="stable")
        return Seeds(grams[order], owner[first[order]], (first - self.begins[owner[first]])[order])


def _hits(table: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams are in the sorted table, and where its first equal entry is."""
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    filled = np.zeros(1 << 20, bool)
    filled[(table >> np.uint64(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(filled[(grams >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(table, grams[maybe])
    fits = table[np.minimum(at, len(table) - 1)] == grams[maybe]
    return maybe[fits], at[fits]


def align(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment scores of rows of ``items`` with rows of ``texts``, and the text place where each ends.

    Rows are filled up with 0 (items) and 1 (texts), which match nothing.
    """
    rows, width = texts.shape
    gap = np.arange(width, dtype=np.int32)
    score = np.zeros((rows, width + 1), np.int32)
    best, end = np.zeros(rows, np.int32), np.zeros(rows, np.int64)
    for word in items.T:
        step = np.where(texts == word[:, None], 1, -1)
        now = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] - 1), 0)
        now = np.maximum.accumulate(now + gap, 1) - gap
        score[:, 1:] = now
        at = now.argmax(1)
        top = now[np.arange(rows), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
    return best, end


def _match(items: Items, offsets: np.ndarray, data: np.ndarray, min_score: float) -> tuple[np.ndarray, ...]:
    """Text index, item index, score, and the word number where the match ends, one row for each text and item."""
    owner, _, _, hashes = words(offsets, data)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    found = []
    for n, seeds in items.seeds.items():
        if not len(seeds.grams):
            continue
        first, grams = word_grams(owner, hashes, n)
        hit, at = _hits(seeds.grams, grams)
        many = np.searchsorted(seeds.grams, grams[hit], "right") - at
        piece = np.cumsum(many) // HITS_AT_ONCE
        cuts = np.searchsorted(piece, np.arange(piece[-1] + 2 if len(piece) else 1))
        found += [_aligned(items, seeds, owner, bounds, hashes, first[hit[a:b]], at[a:b], many[a:b], min_score) for a, b in zip(cuts, cuts[1:])]
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0), none
    text, item, score, end = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((end, -score, item, text))
    pair = text[order] * len(items.ids) + item[order]
    order = order[np.r_[True, pair[1:] != pair[:-1]]] if len(order) else order
    return text[order], item[order], score[order], end[order]


def _aligned(items: Items, seeds: Seeds, owner: np.ndarray, bounds: np.ndarray, hashes: np.ndarray, hit: np.ndarray, at: np.ndarray,
             many: np.ndarray, min_score: float) -> tuple[np.ndarray, ...]:
    """Good matches around the words ``hit``, where ``many`` seeds from ``at`` on begin."""
    at = np.repeat(at, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    hit = np.repeat(hit, many)
    item, start = seeds.item[at], hit - seeds.place[at]
    length = np.diff(items.begins)
    slack = length[item] // 4 + 2
    # hits on nearby diagonals lie in one window: twice the slack apart at most
    cell = start // (2 * slack)
    _, keep = np.unique(np.stack([owner[hit], item, cell]), axis=1, return_index=True)
    hit, item, cell, slack = hit[keep], item[keep], cell[keep], slack[keep]
    text = owner[hit]
    begin = np.maximum(cell * 2 * slack - slack, bounds[text])
    finish = np.minimum(cell * 2 * slack + 3 * slack + length[item], bounds[text + 1])
    score, end = np.zeros(len(hit)), np.zeros(len(hit), np.int64)
    order = np.argsort(length[item], kind="stable")
    while len(order):
        size = int(max((finish - begin)[order[:4096]].max(), 1))
        part, order = order[:max(1, min(4096, ALIGNED_AT_ONCE // size))], order[max(1, min(4096, ALIGNED_AT_ONCE // size)):]
        rows = begin[part, None] + np.arange(size)
        passage = np.where(rows < finish[part, None], hashes[np.minimum(rows, len(hashes) - 1)], np.uint64(1))
        rows = items.begins[item[part], None] + np.arange(length[item[part]].max())
        wanted = np.where(rows < items.begins[item[part] + 1, None], items.words[np.minimum(rows, len(items.words) - 1)], np.uint64(0))
        best, last = align(wanted, passage)
        score[part], end[part] = best / length[item[part]], begin[part] + last - bounds[text[part]]
    good = np.flatnonzero(score >= min_score)
    return text[good], item[good], score[good], end[good]


def find_contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", min_score: float = MIN_SCORE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` (``min_score`` to 1) and ``end_word``, one row for each document and item found in it."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id].dataType), T.StructField("item_id", T.LongType()),
                           T.StructField("score", T.DoubleType()), T.StructField("end_word", T.LongType())])
    known = benchmark.where(F.col(item_id).isNotNull() & F.col(item_text).isNotNull()).select(F.col(item_id).cast("long").alias("i"), F.col(item_text).alias("t")).distinct()
    blocks = 1 + (known.agg(F.sum(F.octet_length("t") + 8)).first()[0] or 0) // block_bytes
    source = docs.where(F.col(text).isNotNull())

    def search(block: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block).orderBy("i", "t").collect()
        items = Items([r[0] for r in rows], [r[1] for r in rows])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offsets, data = text_bytes(batch.column(1))
                for a, b in slabs(offsets, SLAB_BYTES):
                    found, item, score, end = _match(items, offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]], min_score)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(found)), pa.array(items.ids[item]), pa.array(score), pa.array(end)], names=schema.names)

        return source.select(F.col(id), F.col(text)).mapInArrow(run, schema)

    return reduce(DataFrame.unionByName, [search(k) for k in range(blocks)])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text", least_words: int = LEAST_WORDS, **settings) -> DataFrame:
    """``docs`` without the rows whose text holds an item of ``least_words`` words or more; shorter ones stand in ordinary text too.

    Rows are told apart by their texts, so ids may be null or repeated.
    """
    telling = benchmark.where(F.regexp_count(item_text, F.lit(r"[^\x20\x09-\x0D]+")) >= least_words)
    marked = docs.withColumn("_digest", F.md5(text))
    found = find_contamination(marked, telling, "_digest", text, item_text=item_text, **settings).select(F.col("doc_id").alias("_digest")).distinct()
    return marked.join(found, "_digest", "left_anti").select(*docs.columns)
