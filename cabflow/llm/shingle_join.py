"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two documents are linked when their sets of five-word shingles have a similarity
of at least ``percent`` / 100.  Candidates come from prefixes: the shingles of a
set are ordered by the number of sets that hold them, and two linked sets must
agree in the first ones.  Shingles of one set alone come first in that order and
can't be shared, so a document with many words of its own is in no index entry,
and passages that stand in many documents are rarely needed to tell them apart.

Equal sets are one node from the start.  Within an index entry every node is
first compared with one leader, the one with the fewest shingles of its own.
What is connected with the leader then needs no comparison with its like, so a
large group of copies costs about one comparison a member; only nodes that are
still apart from the leader are compared with all others.

A document without words has no shingles and is linked with nothing; with fewer
than five words, the whole sequence is its one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.components import connected_components
from cabflow.llm.tables import saved
from cabflow.llm.text_arrays import BASE, mix, packed, slabs, text_bytes, word_grams, words

SHINGLE = 5
PERCENT = 80
PART_SHINGLES = 1 << 21
SLAB_BYTES = 1 << 20
NO_ID = (1 << 63) - 1


def shingle_sets(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text."""
    owner, _, _, hashes = words(offsets, data)
    first, grams = word_grams(owner, hashes, SHINGLE)
    texts = np.arange(len(offsets))
    word_cuts = np.searchsorted(owner, texts).tolist()
    cuts = np.searchsorted(owner[first], texts).tolist()
    for k in range(len(offsets) - 1):
        if cuts[k] < cuts[k + 1]:
            yield np.unique(grams[cuts[k]:cuts[k + 1]])
        else:
            short = np.zeros(1, np.uint64)
            for word in hashes[word_cuts[k]:word_cuts[k + 1]]:
                short = mix(short * np.uint64(BASE) + word)
            yield short[:min(1, word_cuts[k + 1] - word_cuts[k])]


def set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of about as many bits as there are shingles."""
    width = max(64, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width)
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def may_be_similar(x: bytes, y: bytes, sizes: int, percent: int = PERCENT) -> bool:
    """False only if two sets of ``sizes`` shingles in all differ too much: a bit that differs stands for one that isn't shared."""
    x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    differ = int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), 0) ^ x).sum())
    return 100 * (sizes - differ) >= percent * (sizes + differ)


def _read_sets(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        offsets, data = text_bytes(batch.column(column))
        for a, b in slabs(offsets, SLAB_BYTES):
            yield batch.slice(a, b - a), list(shingle_sets(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]]))


def _packed_lists(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """``values`` cut at ``cuts`` (one more than there are lists) into packed binary lists."""
    return pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def _shared_shingles(texts: DataFrame, parts: int) -> DataFrame:
    """``entry`` (a shingle), ``node`` and ``holders`` for every shingle that several different sets hold.

    Shingles are dealt by value to ``parts`` groups and travel packed, with each set's id once a group.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _read_sets(batches, 0):
            sets = {set_id(s): s for s in found if len(s) > 1}  # a single shingle is only equal to its like
            if not sets:
                continue
            shingles = np.concatenate([*sets.values()])
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
            part = ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            shingles, owner, part = shingles[order], owner[order], part[order]
            runs = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])])
            firsts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            nodes = np.fromiter(sets, np.int64, len(sets))[owner[runs]]
            lengths = np.diff(np.r_[runs, len(part)]).astype(np.int32)
            run_cuts = np.r_[np.searchsorted(runs, firsts), len(runs)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[firsts].astype(np.int32)), _packed_lists(nodes, run_cuts), _packed_lists(lengths, run_cuts), _packed_lists(shingles, np.r_[firsts, len(part)])],
                names=["part", "nodes", "lengths", "shingles"])

    def count(rows: pa.Table) -> pa.Table:
        shingles = packed(rows["shingles"], np.uint64)[1]
        nodes = np.repeat(packed(rows["nodes"], np.int64)[1], packed(rows["lengths"], np.int32)[1])
        order = np.argsort(shingles)
        shingles = shingles[order]
        same = shingles[1:] == shingles[:-1]
        several = np.r_[same, False] | np.r_[False, same]
        shingles, nodes = shingles[several], nodes[order[several]]
        order = np.lexsort((nodes, shingles))
        shingles, nodes = shingles[order], nodes[order]
        once = np.ones(len(nodes), bool)  # copies of a set count once
        once[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
        shingles, nodes = shingles[once], nodes[once]
        _, which, holders = np.unique(shingles, return_inverse=True, return_counts=True)
        holders = holders[which]
        return pa.table({"entry": shingles[holders > 1].view(np.int64), "node": nodes[holders > 1], "holders": holders[holders > 1].astype(np.int64)})

    return (texts.mapInArrow(deal, "part int, nodes binary, lengths binary, shingles binary")
            .groupBy("part").applyInArrow(count, "entry long, node long, holders long"))


def _promising(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (``a``, ``b``) without those whose sketches rule a link out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(4).to_pylist()
            good = [may_be_similar(x, y, n, percent) for x, y, n in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), sizes)]
            yield batch.filter(pa.array(good, pa.bool_())).select([0, 1])

    left, right = (nodes.select(F.col("node").alias(n), F.col("sketch").alias(f"s{n}"), F.col("size").alias(f"n{n}")) for n in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb", F.expr("na + nb")).mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for k, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                both = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y)])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                good[k] = 100 * shared >= percent * (len(both) - shared)
            yield batch.filter(pa.array(good)).select([0, 1])

    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"s{n}")) for n in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) for every document.

    Rows with one id count as one document with several texts.
    """
    source = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _read_sets(batches, 1):
            columns = [batch.column(0), pa.array([set_id(s) for s in found], pa.int64()), pa.array([len(s) for s in found], pa.int64()), pa.array([parity_sketch(s) for s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "node", "size", "sketch"])

    described = saved(source.mapInArrow(describe, "doc_id long, node long, size long, sketch binary"), "shingle-sets")
    parts = 1 + (described.agg(F.sum("size")).first()[0] or 0) // PART_SHINGLES
    sizes = described.where("size > 1").groupBy("node").agg(F.first("size").alias("size"))
    # shingles of a set that can still be shared if this is the first shared one
    frequent_first = Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("entry"))
    shared = saved(_shared_shingles(source.select("text"), parts).join(sizes, "node")
                   .select("entry", "node", "size", F.row_number().over(frequent_first).alias("rest"), (F.col("size") - F.count("*").over(Window.partitionBy("node"))).alias("own"))
                   .where(F.col("rest") * 100 >= F.col("size") * percent), "shingle-index")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _read_sets(batches, 0):
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "shingles"])

    sketches = described.where("size > 1").groupBy("node").agg(*(F.first(c).alias(c) for c in ("size", "sketch")))

    def linked(pairs: DataFrame) -> DataFrame:
        """Verify what the sketches leave over; only those documents are read again."""
        pairs = saved(_promising(pairs, sketches, percent), "shingle-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        holders = described.select("doc_id", "node").join(wanted, "node").groupBy("node").agg(F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("_holder"))
        texts = source.join(holders.select("_holder").distinct(), F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_holder"), "left_semi")
        return _verified(pairs, texts.select("text").mapInArrow(collect, "node long, shingles binary").dropDuplicates(["node"]), percent)

    # texts of one id belong together
    repeated = described.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    links = saved(described.join(repeated, "doc_id").select(F.col("node").alias("a"), "b").where("a != b"), "shingle-links")
    most = F.least("rest", "rest_b", "size", "size_b")
    fits = (most * 100 >= (F.col("size") + F.col("size_b") - most) * percent) & (F.col("group") != F.col("group_b"))
    others = ("node", "size", "rest", "group")
    for with_leader in (True, False):
        groups = connected_components(links)
        open_entries = shared.join(groups, "node", "left").select("entry", "node", "size", "rest", "own", F.coalesce("component", "node").alias("group"))
        leader = F.min(F.struct("own", F.xxhash64("node"), *others)).alias("leader")
        spread = open_entries.groupBy("entry").agg(leader, F.min("group").alias("least"), F.max("group").alias("most"), F.min("size").alias("smallest")).where("least < most")
        # a set too long for what it can still share with any set of the entry has no link here
        open_entries = saved(open_entries.join(spread, "entry").where(F.col("rest") * 100 >= (F.col("size") + F.greatest("rest", "smallest") - F.col("rest")) * percent)
                             .drop("least", "most", "smallest"), "shingle-open")
        if open_entries.isEmpty():
            break
        # of two nodes in different groups, one at least is not in the leader's
        apart = open_entries.where("group != leader.group")
        if with_leader:
            pairs = apart.select("*", *(F.col(f"leader.{c}").alias(f"{c}_b") for c in others))
        else:
            pairs = apart.join(open_entries.select("entry", *(F.col(c).alias(f"{c}_b") for c in others)), "entry")
        pairs = pairs.where(fits).select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct()
        links = saved(linked(pairs).union(groups), "shingle-links")
    else:
        groups = connected_components(links)
    grouped = described.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    first = grouped.where("size > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    return (grouped.join(first, "group", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))

