"""Removal of byte strings that also stand in an earlier document.

Every byte covered by a ``LENGTH``-byte string that also starts in a document
with a smaller id is removed, judged on the input texts.  The work is a suffix
sort, spread over the cluster in four steps:

1. Each window of ``LENGTH`` bytes names an anchor, the ``ANCHOR``-byte string in it
   with the smallest hash, so equal windows name equal anchors.  Only anchors seen
   in two documents or more can belong to a repeat.
2. The windows around such an anchor form a stretch, and its hash goes to the
   anchor's bucket.  Stretches equal to an earlier one are settled there.  Those of
   an anchor that has no other stretch repeat nothing.
3. The text of the remaining stretches, mostly the edges of repeats, goes to the
   anchor's bucket.
4. A bucket sorts its suffixes deep-shallow: by their first 16 bytes as machine
   words, then the groups that still agree by a blind trie, which compares each
   member with the group's first one and branches at the first differing byte.
   Each group of equal strings keeps its smallest id.

Texts are UTF-8 bytes, a null text is empty, and documents with one id never
remove each other's text.  A null id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.tables import task_count
from cabflow.llm.text_arrays import BASE, mix, packed, slabs, span_hashes, text_bytes

LENGTH = 50
ANCHOR = 24  # longer than most phrases that unrelated texts share by chance
SPAN = LENGTH - ANCHOR + 1
SLAB_BYTES = 1 << 20
LAST = np.iinfo(np.int64).max


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that compares like them."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        part = padded[k:k + 8 * (len(data) // 8) + 8]
        view = part[:len(part) // 8 * 8].view(">u8")
        target = words[k::8]
        target[:] = view[:len(target)]
    return words


def anchors(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window's start, number of windows, anchor hash.

    Windows never cross from one text into the next.
    """
    count = len(data) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = _words(data)
    places = len(data) - ANCHOR + 1
    hashes = np.zeros(places, np.uint64)
    for k in range(0, ANCHOR, 8):
        hashes = hashes * np.uint64(BASE) + words[k:k + places]
    hashes = mix(hashes)
    least, reach = hashes, 1
    while 2 * reach <= SPAN:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    least = np.minimum(least[:count], least[SPAN - reach:SPAN - reach + count])
    valid = np.ones(count, bool)
    for end in offsets[1:-1].tolist():
        valid[max(end - LENGTH + 1, 0):end] = False
    change = np.ones(count, bool)
    change[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1])
    cuts = offsets[1:-1]
    change[cuts[cuts < count]] = True
    first = np.flatnonzero(change)
    number = np.diff(np.r_[first, count])
    good = valid[first]
    return first[good], number[good], least[first[good]]


def equal_windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A group number for every start; starts of equal ``LENGTH``-byte strings share it."""
    words = _words(data)
    head, second = words[starts], words[starts + 8]
    order = np.argsort(head)
    # shallow: machine words of the first 16 bytes
    head, second = head[order], second[order]
    new = np.r_[True, head[1:] != head[:-1]] if len(order) else np.zeros(0, bool)
    ties = np.flatnonzero(~(new & np.r_[new[1:], True]))
    group = np.cumsum(new)
    again = ties[np.lexsort((second[ties], group[ties]))]
    order[ties], second[ties] = order[again], second[again]
    new[1:] |= second[1:] != second[:-1]
    place = starts[order]
    # deep: a blind trie, one branch level at a time
    group = np.cumsum(new) - 1
    leaders = np.flatnonzero(new)[group]
    active = np.flatnonzero(leaders != np.arange(len(order)))
    depths = [16, 24, 32, 40, LENGTH - 8]
    while len(active):
        differs, branch = np.full(len(active), -1, np.int64), np.zeros(len(active), np.uint64)
        for k, depth in enumerate(depths):
            open_ = np.flatnonzero(differs < 0)
            own = words[place[active[open_]] + depth]
            other = own != words[place[leaders[active[open_]]] + depth]
            differs[open_[other]], branch[open_[other]] = k, own[other]
        active, differs, branch = (x[differs >= 0] for x in (active, differs, branch))
        if not len(active):
            break
        # members that leave their leader at one depth with one word go on together, under the first of them
        by = np.lexsort((active, branch, differs, leaders[active]))
        active, differs, branch = active[by], differs[by], branch[by]
        parent = leaders[active]
        head_of = np.r_[True, (parent[1:] != parent[:-1]) | (differs[1:] != differs[:-1]) | (branch[1:] != branch[:-1])]
        leaders[active] = active[np.flatnonzero(head_of)[np.cumsum(head_of) - 1]]
        active = active[~head_of]
    result = np.empty(len(starts), np.int64)
    result[order] = leaders
    return result


class Block:
    """Texts of one block of documents, in an order that doesn't depend on how they arrived."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by([("_id", "ascending"), ("_version", "ascending")])
        self.ids = self.table["_id"].to_numpy()
        self.offsets, self.data = text_bytes(self.table["_text"])

    def anchors(self) -> tuple[np.ndarray, ...]:
        """Document, first window's place in ``data``, number of windows and anchor of all runs."""
        found = []
        for a, b in slabs(self.offsets, SLAB_BYTES):
            begin, end = self.offsets[a], self.offsets[b]
            first, number, anchor = anchors(self.offsets[a:b + 1] - begin, self.data[begin:end])
            found.append((first + begin, number, anchor))
        first, number, anchor = (np.concatenate(c) for c in zip(*found)) if found else anchors(self.offsets, self.data)
        return np.searchsorted(self.offsets, first, "right") - 1, first, number, anchor


def _new(*keys: np.ndarray) -> np.ndarray:
    """Where sorted keys begin a new value."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every start and count, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _rows(number: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """Packed arrays for each distinct number; ``number`` is sorted."""
    cuts = np.r_[np.flatnonzero(_new(number)), len(number)] if len(number) else np.zeros(1, np.int64)
    return number[cuts[:-1]], [[v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for v in values]


def _text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(data, starts, ends) + (ends - starts).astype(np.uint64)


def _least(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every hash, the smallest id that has it."""
    order = np.lexsort((ids, hashes))
    new = _new(hashes[order])
    least = np.empty(len(ids), np.int64)
    least[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return least


def _short(anchor: np.ndarray) -> np.ndarray:
    """Half of an anchor's hash; anchors that share it by chance are only compared in vain."""
    return anchor.astype(np.uint32)


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(anchor) % np.uint64(buckets)).astype(np.int32)


def _candidates(table: pa.Table, buckets: int) -> pa.Table:
    """Step 1: the block's anchors by bucket, twice those that two of its documents have."""
    block = Block(table)
    doc, _, _, anchor = block.anchors()
    ids = block.ids[doc]
    order = np.lexsort((ids, anchor))
    anchor, ids = anchor[order], ids[order]
    keep = _new(anchor, ids) if len(ids) else np.zeros(0, bool)
    anchor = anchor[keep]
    keep = np.ones(len(anchor), bool)
    keep[2:] = anchor[2:] != anchor[:-2]
    anchor = anchor[keep]
    bucket = _bucket(anchor, buckets)
    order = np.argsort(bucket, kind="stable")
    number, (hashes,) = _rows(bucket[order], _short(anchor[order]))
    return pa.table({"bucket": pa.array(number, pa.int32()), "block": pa.array(np.full(len(number), table["block"][0].as_py(), np.int32)), "anchors": pa.array(hashes, pa.binary())})


def _repeated(table: pa.Table) -> pa.Table:
    """Which of a bucket's anchors two documents have, for each block."""
    row, anchor = packed(table["anchors"], np.uint32)
    order = np.argsort(anchor, kind="stable")
    new = _new(anchor[order])
    again = order[~(new & np.r_[new[1:], True])]
    again.sort()
    number, (hashes,) = _rows(row[again], anchor[again])
    return pa.table({"block": table["block"].combine_chunks().take(pa.array(number)).cast(pa.int32()), "anchors": pa.array(hashes, pa.binary())})


def _binary_table(schema: str, rows: list[list]) -> pa.Table:
    """Columns of ints and binaries, named and typed as in ``schema``."""
    fields = [f.split() for f in schema.split(", ")]
    return pa.table([pa.array(r, pa.int32() if kind == "int" else pa.binary()) for r, (_, kind) in zip(rows, fields)], names=[name for name, _ in fields])


_STRETCHES = "bucket int, block int, anchors binary, hashes binary, ids binary, runs binary, gone binary"


def _stretches(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """Step 2: hashes of the stretches around known anchors, by bucket; ``gone`` are the runs settled within the block."""
    if not table.num_rows or not replies.num_rows:
        return _binary_table(_STRETCHES, [[]] * 7)
    block = Block(table)
    doc, first, number, anchor = block.anchors()
    runs = np.flatnonzero(np.isin(_short(anchor), packed(replies["anchors"], np.uint32)[1]))
    ids, first, anchor = block.ids[doc[runs]], first[runs], anchor[runs]
    hashes = _text_hashes(block.data, first, first + number[runs] + LENGTH - 1)
    settled = _least(ids, hashes) < ids
    bucket = _bucket(anchor, buckets)
    order = np.argsort(bucket, kind="stable")
    order = order[~settled[order]]
    values, arrays = _rows(bucket[order], _short(anchor[order]), hashes[order], ids[order], runs[order].astype(np.int32))
    own = table["block"][0].as_py()
    rows = [[*values.tolist(), own % buckets], [own] * (len(values) + 1), *([*a, b""] for a in arrays), [b""] * len(values) + [runs[settled].astype(np.int32).tobytes()]]
    return _binary_table(_STRETCHES, rows)


_JUDGED = "block int, gone binary, open binary"


def _judged(table: pa.Table) -> pa.Table:
    """Runs of each block that are whole copies of earlier text, and those whose text must be compared."""
    row, anchor = packed(table["anchors"], np.uint32)
    hashes, ids, runs = (packed(table[c], kind)[1] for c, kind in (("hashes", np.uint64), ("ids", np.int64), ("runs", np.int32)))
    settled = _least(ids, hashes) < ids
    order = np.lexsort((hashes, anchor))
    new = _new(anchor[order])
    several = np.bincount(np.cumsum(new) - 1, _new(anchor[order], hashes[order])) > 1
    compared = np.zeros(len(order), bool)
    compared[order] = several[np.cumsum(new) - 1]
    compared &= ~settled
    blocks, before = table["block"].to_pylist(), table["gone"].to_pylist()
    cuts = np.searchsorted(row, np.arange(len(blocks) + 1)).tolist()
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    return _binary_table(_JUDGED, [blocks, [g + runs[p][settled[p]].tobytes() for g, p in zip(before, parts)], [runs[p][compared[p]].tobytes() for p in parts]])


_SUFFIXES = "bucket int, block int, ids binary, docs binary, starts binary, numbers binary, bytes binary, gone binary"


def _suffixes(table: pa.Table, replies: pa.Table, buckets: int) -> pa.Table:
    """Step 3: stretches of suffixes to be sorted, by bucket; ``gone`` are the spans settled before."""
    if not table.num_rows or not replies.num_rows:
        return _binary_table(_SUFFIXES, [[]] * 8)
    block = Block(table)
    doc, first, number, anchor = block.anchors()
    start = first - block.offsets[doc]
    # settled runs that touch become one span
    settled = np.sort(packed(replies["gone"], np.int32)[1])
    own, begin, end = doc[settled], start[settled], start[settled] + number[settled] + LENGTH - 1
    apart = _new(own)
    apart[1:] |= begin[1:] > end[:-1]
    gone = np.stack([own[apart], begin[apart], end[np.r_[apart[1:], True][:len(end)]]], 1).astype(np.int32)
    runs = np.sort(packed(replies["open"], np.int32)[1])
    bucket = _bucket(anchor[runs], buckets)
    order = np.argsort(bucket, kind="stable")
    runs, bucket = runs[order], bucket[order]
    values, arrays = _rows(bucket, block.ids[doc[runs]], *(c[runs].astype(np.int32) for c in (doc, start, number)))
    size = number[runs] + LENGTH - 1
    text = block.data[_ranges(first[runs], size)]
    ends = np.cumsum(size)[np.searchsorted(bucket, values, "right") - 1] if len(runs) else np.zeros(0, np.int64)
    texts = [text[a:b].tobytes() for a, b in zip([0, *ends], ends)]
    block_id = table["block"][0].as_py()
    rows = [[*values.tolist(), block_id % buckets], [block_id] * (len(values) + 1), *([*a, b""] for a in (*arrays, texts)), [b""] * len(values) + [gone.tobytes()]]
    return _binary_table(_SUFFIXES, rows)


def _covered(table: pa.Table) -> pa.Table:
    """Step 4: spans of each block that also stand in an earlier document."""
    row, ids = packed(table["ids"], np.int64)
    doc, start, number = (packed(table[c], np.int32)[1].astype(np.int64) for c in ("docs", "starts", "numbers"))
    data = packed(table["bytes"], np.uint8)[1]
    size = number + LENGTH - 1
    place = np.cumsum(size) - size
    whole = _least(ids, _text_hashes(data, place, place + size)) < ids
    spans = [np.stack([row, doc, start, start + size], 1)[whole]]
    rest = np.flatnonzero(~whole)
    if len(rest):
        windows = _ranges(place[rest], number[rest])
        owner = np.repeat(rest, number[rest])
        group = equal_windows(data, windows)
        least = np.full(len(windows), LAST)
        np.minimum.at(least, group, ids[owner])
        later = least[group] < ids[owner]
        begins = later & ~np.r_[False, later[:-1] & (owner[1:] == owner[:-1])]
        ends = later & ~np.r_[later[1:] & (owner[1:] == owner[:-1]), False]
        a, b = np.flatnonzero(begins), np.flatnonzero(ends)
        own = owner[a]
        spans.append(np.stack([row[own], doc[own], start[own] + windows[a] - place[own], start[own] + windows[b] - place[own] + LENGTH], 1))
    passed, gone = packed(table["gone"], np.int32)
    spans.append(np.column_stack([passed[::3], gone.reshape(-1, 3)]))
    spans = np.concatenate(spans)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    number, (found,) = _rows(spans[:, 0], spans[:, 1:].astype(np.int32))
    return pa.table({"block": table["block"].combine_chunks().take(pa.array(number)).cast(pa.int32()), "spans": pa.array(found, pa.binary())})


def _without_spans(table: pa.Table, replies: pa.Table, keep: list[str]) -> list[pa.Array]:
    block = Block(table)
    edges = np.zeros(len(block.data) + 1, np.int32)
    spans = packed(replies["spans"], np.int32)[1].reshape(-1, 3)
    np.add.at(edges, block.offsets[spans[:, 0]] + spans[:, 1], 1)
    np.add.at(edges, block.offsets[spans[:, 0]] + spans[:, 2], -1)
    gone = np.cumsum(edges[:-1]) > 0
    cuts = np.zeros(len(gone) + 1, bool)
    cuts[block.offsets] = True
    begins = np.flatnonzero(gone & (cuts[:-1] | ~np.r_[False, gone[:-1]]))
    ends = np.flatnonzero(gone & (cuts[1:] | ~np.r_[gone[1:], False])) + 1
    doc = np.searchsorted(block.offsets, begins, "right") - 1
    base = block.offsets[doc]
    pairs = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], names=["start", "end"])
    kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets, block.offsets[1:])]
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(block.ids) + 1)), pa.int32()), pairs)
    return [*(block.table[c] for c in keep), pa.array(np.diff(block.offsets)), lists, pa.array(kept, pa.binary())]


def remove_repeated_strings(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``n_bytes``, ``spans`` (``start`` and ``end`` of each removed run of bytes) and ``kept``, the bytes that stay."""
    tasks = task_count(docs.sparkSession)
    buckets = tasks  # few, since every block sends a row to every bucket
    blocks = docs.select(F.pmod(F.xxhash64(id, text), F.lit(4 * tasks)).cast("int").alias("block"), F.coalesce(F.col(id).cast("long"), F.lit(LAST)).alias("_id"),
                         F.xxhash64(text).alias("_version"), F.coalesce(F.col(text), F.lit("")).alias("_text"), *(F.col(c).alias(f"_keep_{c}") for c in keep))
    candidates = blocks.groupBy("block").applyInArrow(lambda t: _candidates(t, buckets), "bucket int, block int, anchors binary")
    repeated = candidates.groupBy("bucket").applyInArrow(_repeated, "block int, anchors binary")
    stretches = (blocks.groupBy("block").cogroup(repeated.groupBy("block"))
                 .applyInArrow(lambda t, r: _stretches(t, r, buckets), _STRETCHES))
    judged = stretches.groupBy("bucket").applyInArrow(_judged, _JUDGED)
    suffixes = (blocks.groupBy("block").cogroup(judged.groupBy("block"))
                .applyInArrow(lambda t, r: _suffixes(t, r, buckets), _SUFFIXES))
    covered = suffixes.groupBy("bucket").applyInArrow(_covered, "block int, spans binary")
    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("n_bytes", T.LongType()), T.StructField("spans", span), T.StructField("kept", T.BinaryType())])

    def finish(table: pa.Table, replies: pa.Table) -> pa.Table:
        return pa.table(_without_spans(table, replies, [f"_keep_{c}" for c in keep]), names=schema.names)

    return blocks.groupBy("block").cogroup(covered.groupBy("block")).applyInArrow(finish, schema)
