"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are cut into words by array operations: every code point gets a class,
each class is a function from state to state, and composing these functions is
associative, so blocks of text are scanned side by side and then joined.  Each
word is merged once by pair rank and kept in a bounded cache.

The cuts are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

A null text encodes like an empty one: no tokens.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.text_arrays import slabs, text_bytes

# classes of code points, with what follows taken into account
BREAK, LETTER, NUMBER, OTHER, SPACES, LAST_BLANK, LAST_SPACE, SHORT_SUFFIX, LONG_SUFFIX = range(9)
# states: what the token that holds the code point just read is
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, AFTER_BLANK, ONE_MORE, TWO_MORE, CLOSED = range(9)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
BLOCK = 64
SLAB_BYTES = 1 << 19
CACHED_WORDS = 150_000


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a token starts, by class * 9 + state."""
    follow, starts = np.zeros((9, 9), np.uint8), np.ones((9, 9), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACES: IN_SPACES}
    for kind, inside in runs.items():
        follow[kind] = inside
        starts[kind, inside] = False
        if kind != SPACES:
            starts[kind, AFTER_BLANK] = False
    follow[BREAK], follow[LAST_BLANK], follow[LAST_SPACE] = FRESH, AFTER_BLANK, CLOSED
    for kind, needs in ((SHORT_SUFFIX, ONE_MORE), (LONG_SUFFIX, TWO_MORE)):
        follow[kind] = needs
        for state in (IN_OTHER, AFTER_BLANK):
            follow[kind, state], starts[kind, state] = IN_OTHER, False
    follow[1:, TWO_MORE], follow[1:, ONE_MORE] = ONE_MORE, CLOSED
    starts[1:, [ONE_MORE, TWO_MORE]] = False
    return follow.ravel(), starts.ravel()


_FOLLOW, _STARTS = _machine()
_kinds: list[np.ndarray] = []


def _code_point_kinds() -> np.ndarray:
    if not _kinds:
        table = np.full(0x110000, OTHER, np.uint8)
        names = {"L": LETTER, "N": NUMBER}
        for code in range(0x110000):
            table[code] = names.get(unicodedata.category(chr(code))[0], OTHER)
        table[WHITE_SPACE] = SPACES
        _kinds.append(table)
    return _kinds[0]


def word_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Where tokens' words start in an array of code points; ``breaks`` are separators between texts."""
    size = len(codes)
    kind = np.full(-(-size // BLOCK) * BLOCK + 2, BREAK, np.uint8)
    kind[:size] = _code_point_kinds()[codes]
    kind[breaks] = BREAK
    space = kind == SPACES
    last = np.flatnonzero(space[:-1] & (kind[1:] != SPACES) & (kind[1:] != BREAK))
    marks = np.flatnonzero(codes == 39)
    if len(marks):
        ahead = np.zeros(size + 2, np.uint32)
        ahead[:size] = codes
        ahead[breaks] = 0
        one, two = ahead[marks + 1], ahead[np.minimum(marks + 2, size + 1)]
        kind[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
        pairs = [(ord(a) << 32) + ord(b) for a, b in ("re", "ve", "ll")]
        kind[marks[np.isin((one.astype(np.uint64) << np.uint64(32)) + two, np.array(pairs, np.uint64))]] = LONG_SUFFIX
    kind[last] = np.where(codes[last] == 32, LAST_BLANK, LAST_SPACE)

    columns = np.ascontiguousarray(kind[:-2].reshape(-1, BLOCK).T).astype(np.intp) * 9
    blocks = columns.shape[1]
    through = np.tile(np.arange(9, dtype=np.uint8), (blocks, 1))
    for column in columns:
        through = _FOLLOW[column[:, None] + through]
    step = 1
    while step < blocks:
        through[step:] = np.take_along_axis(through[step:], through[:-step].astype(np.intp), 1)
        step *= 2
    state = np.zeros(blocks, np.uint8)
    state[1:] = through[:-1, FRESH]
    found = np.empty((BLOCK, blocks), bool)
    for k, column in enumerate(columns):
        at = column + state
        found[k] = _STARTS[at]
        state = _FOLLOW[at]
    return np.flatnonzero(found.T.ravel()[:size])


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the adjacent pair of lowest rank, leftmost first, is joined until none has a rank."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i]
        if middle < 0 or middle >= size or after[middle] != end:
            continue
        after[i], after[middle] = end, -1
        if end < size:
            before[end] = i
            if (rank := ranks.get(word[i:after[end]])) is not None:
                heapq.heappush(heap, (rank, i, after[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


class PairTable:
    """Rank of the token that two adjacent tokens make, looked up for whole arrays of pairs."""

    NONE = 1 << 30

    def __init__(self, ranks: dict[bytes, int]):
        found = {(ranks[t[:i]] << 32) + ranks[t[i:]]: rank
                 for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.array(sorted(found), np.int64)
        self.ranks = np.array([found[k] for k in self.keys.tolist()] + [self.NONE], np.int64)
        self.bytes = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """NONE where a side is missing (negative) or the pair makes no token."""
        keys = (left << 32) + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        hit = (self.keys[at] == keys) & (left >= 0) & (right >= 0) if len(self.keys) else np.zeros(keys.shape, bool)
        return np.where(hit, self.ranks[at], self.NONE)


def merge_many(words: list[bytes], pairs: PairTable) -> list[bytes]:
    """Packed ids of words of similar length; each round joins one pair in every word that still has one."""
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max()) + 1
    data = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
    ids = np.where(np.arange(width) < lengths[:, None], pairs.bytes[data], -1)
    ranks = np.full_like(ids, pairs.NONE)
    ranks[:, :-1] = pairs(ids[:, :-1], ids[:, 1:])
    active, places = np.arange(len(words)), np.arange(width)
    done = ids
    while len(active):
        at = ranks.argmin(1)
        rows = np.arange(len(active))
        rank = ranks[rows, at]
        going = rank < pairs.NONE
        if not going.all():
            done[active[~going]] = ids[~going]
            active, ids, ranks, at, rank = active[going], ids[going], ranks[going], at[going], rank[going]
            rows = np.arange(len(active))
            if not len(active):
                break
        shift = np.minimum(places + (places > at[:, None]), width - 1)
        ids, ranks = np.take_along_axis(ids, shift, 1), np.take_along_axis(ranks, shift, 1)
        ids[rows, at] = rank
        ranks[rows, at] = pairs(rank, ids[rows, np.minimum(at + 1, width - 1)])
        before = np.flatnonzero(at > 0)
        ranks[before, at[before] - 1] = pairs(ids[before, at[before] - 1], rank[before])
    counts = (done >= 0).sum(1)
    flat = done[done >= 0].astype("<u4").tobytes()
    ends = np.cumsum(counts) * 4
    return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]


class WordCache(dict):
    """Packed ids (little-endian, 32 bits) by word; when full, only words of the texts at hand stay, so its memory is bounded."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.pairs = ranks, PairTable(ranks)

    def learn(self, words: list[str]) -> None:
        """Merge the words that aren't known yet, words of like length together."""
        new = list(set(words).difference(self))
        if len(self) + len(new) > CACHED_WORDS:
            known = {word: self[word] for word in set(words).difference(new)}
            self.clear()
            self.update(known)
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for word in new:
            data = word.encode()
            if data in self.ranks:
                self[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > 64:
                self[word] = np.array(merge_pairs(data, self.ranks), "<u4").tobytes()
            else:
                by_width.setdefault(-(-len(data) // 8), []).append((word, data))
        for group in by_width.values():
            for first in range(0, len(group), 4096):
                part = group[first:first + 4096]
                self.update(zip([w for w, _ in part], merge_many([d for _, d in part], self.pairs)))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from a file with a base64 token and its rank on every line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Vocabulary:
    """Tokens as one byte string with offsets, by id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths[ids])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens, each copied to its own offset."""
        lengths, ends = self.lengths[ids], self.ends(ids)
        if not len(ids):
            return b""
        source = np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.data[source + np.arange(ends[-1])].tobytes()


def encode_texts(texts: list[str], cache: WordCache) -> list[bytes]:
    """Packed ids of each text."""
    joined = "\n".join(texts) + "\n"
    lengths = np.array([len(t) for t in texts], np.int64)
    breaks = np.cumsum(lengths + 1) - 1
    starts = word_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), breaks)
    cuts = np.searchsorted(starts, breaks)
    bounds = starts.tolist()
    words = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
    cache.learn(words)
    packed, first = [], 0
    for cut in cuts.tolist():
        packed.append(b"".join(map(cache.__getitem__, words[first:cut])))
        first = cut + 1
    return packed


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``token_ids`` and ``token_ends`` (each token's end byte in the text).

    Both are binary: 32-bit little-endian unsigned integers in text order.
    """
    held = docs.sparkSession.sparkContext.broadcast((WordCache(ranks), Vocabulary(ranks)))  # a worker keeps its cache from task to task
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField("token_ids", T.BinaryType()), T.StructField("token_ends", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, vocabulary = held.value
        for batch in batches:
            column = batch.column(len(keep))
            offsets, _ = text_bytes(column)
            for first, last in slabs(offsets, SLAB_BYTES):
                part = batch.slice(first, last - first)
                ids = encode_texts([t or "" for t in part.column(len(keep)).to_pylist()], cache)
                ends = [vocabulary.ends(np.frombuffer(i, "<u4")).astype("<u4").tobytes() for i in ids]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id", "token_ids")) -> DataFrame:
    """``keep`` plus ``decoded``, the bytes that ``token_ids`` stand for (null ids: no bytes)."""
    held = encoded.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    schema = T.StructType([encoded.schema[c] for c in keep] + [T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = held.value
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [vocabulary.decode(np.frombuffer(i or b"", "<u4")) for i in part.column(len(keep)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.binary())], names=schema.names)

    return encoded.select(*keep, F.col("token_ids").alias("_ids")).mapInArrow(run, schema)
