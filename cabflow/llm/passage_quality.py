"""Document quality by attention over passages.

A document is a bag of passages and only the document has a label.  Every
passage is encoded from its characters and repeated words; a gated attention
layer weighs the passages; the weighted sum of their encodings gives the score.
A null or empty text is one passage of zeros and gets a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm.text_arrays import slabs, text_bytes, words

PASSAGE_BYTES = 512
LAGS = (1, 2, 3, 4)
KINDS = 8
WIDTH = KINDS * KINDS + len(LAGS) + 1
SLAB_BYTES = 1 << 21
TRAINING_DOCUMENTS = 3000


def _byte_kinds() -> np.ndarray:
    """Lower case, upper case, digits, blanks, line ends, sentence signs, other signs, non-ASCII."""
    kinds = np.full(256, 6, np.int64)
    for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\r\n", b".,;:?'")):
        kinds[list(members)] = kind
    kinds[128:] = 7
    return kinds


_KINDS = _byte_kinds()


def passages(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document index and features of every passage of a batch of texts."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    owner = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    total = int(counts.sum())
    features = np.zeros((total, WIDTH), np.float32)
    if len(data):
        text = np.repeat(np.arange(len(sizes)), sizes)
        passage = first[text] + (np.arange(len(data)) - offsets[text]) // PASSAGE_BYTES
        kinds = _KINDS[data]
        pairs = passage[1:] * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:]
        features[:, :KINDS * KINDS] = np.bincount(pairs, minlength=total * KINDS * KINDS).reshape(total, -1) / PASSAGE_BYTES
        word_owner, starts, _, hashes = words(offsets, data)
        at = passage[starts]
        number = np.maximum(np.bincount(at, minlength=total), 1)
        for k, lag in enumerate(LAGS):
            same = np.flatnonzero((hashes[lag:] == hashes[:-lag]) & (word_owner[lag:] == word_owner[:-lag])) + lag
            features[:, KINDS * KINDS + k] = np.bincount(at[same], minlength=total) / number
        features[:, -1] = number / 100
    return owner, features


class AttentionModel:
    """Passage encoder, gated attention and document layer, as plain arrays that go to the workers."""

    def __init__(self, hidden: int = 16, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32)
        shapes = {"w": (WIDTH, hidden), "b": (hidden,), "v": (hidden, hidden), "u": (hidden, hidden), "a": (hidden,), "c": (hidden,), "c0": (1,)}
        self.p = {k: (draw.normal(size=s) / np.sqrt(s[0]) if len(s) > 1 or k in "ac" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def forward(self, owner: np.ndarray, features: np.ndarray) -> dict[str, np.ndarray]:
        """``owner`` must be sorted and hold every document; ``score`` is by document."""
        p, begins = self.p, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), 1 / (1 + np.exp(-(h @ p["u"])))
        e = np.exp(np.clip((t * g) @ p["a"], -30, 30))
        weight = e / np.add.reduceat(e, begins)[owner]
        z = np.add.reduceat(weight[:, None] * h, begins)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["c0"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "weight": weight, "z": z, "score": score}

    def gradients(self, owner: np.ndarray, features: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p, f = self.p, self.forward(owner, features)
        out = ((f["score"] - labels) / len(labels)).astype(np.float32)
        dz = out[:, None] * p["c"]
        dh = f["weight"][:, None] * dz[owner]
        ds = f["weight"] * ((f["h"] - f["z"][owner]) * dz[owner]).sum(1)
        dt = ds[:, None] * p["a"] * f["g"] * (1 - f["t"] ** 2)
        dg = ds[:, None] * p["a"] * f["t"] * f["g"] * (1 - f["g"])
        dh += dt @ p["v"].T + dg @ p["u"].T
        dx = dh * (1 - f["h"] ** 2)
        return {"w": f["x"].T @ dx, "b": dx.sum(0), "v": f["h"].T @ dt, "u": f["h"].T @ dg, "a": (f["t"] * f["g"]).T @ ds, "c": f["z"].T @ out, "c0": out.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01, seed: int = 7) -> AttentionModel:
        """Adam over shuffled batches of documents."""
        if not bags:
            return self
        everything = np.concatenate(bags)
        self.mean, self.scale = everything.mean(0), everything.std(0) + 1e-3
        draw, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = draw.permutation(len(bags))
            for k in range(0, len(order), batch):
                part, step = order[k:k + batch], step + 1
                owner = np.repeat(np.arange(len(part)), [len(bags[i]) for i in part])
                for name, g in self.gradients(owner, np.concatenate([bags[i] for i in part]), labels[part]).items():
                    first[name] = 0.9 * first[name] + 0.1 * g
                    second[name] = 0.999 * second[name] + 0.001 * g * g
                    self.p[name] -= rate * (1 - epoch / epochs) * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  documents: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fit on whole texts of at most ``documents`` labelled documents, chosen by a hash of their key."""
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64(key), key).limit(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(2))
            for a, b in slabs(offsets, SLAB_BYTES):
                owner, features = passages(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                cuts = np.searchsorted(owner, np.arange(b - a + 1))
                packed = [features[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b], pa.array(packed, pa.binary())], names=["_key", "label", "features"])

    kind = T.StructType([T.StructField("_key", docs.schema[key].dataType), T.StructField("label", T.DoubleType()), T.StructField("features", T.BinaryType())])
    rows = (docs.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(chosen), key)
            .select(F.col(key).alias("_key"), "label", "_text").mapInArrow(run, kind).collect())
    rows.sort(key=lambda r: (r[0], bytes(r[2])))
    bags = [np.frombuffer(r[2], np.float32).reshape(-1, WIDTH) for r in rows]
    return AttentionModel().fit(bags, np.array([r[1] for r in rows], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` plus ``score`` (0 to 1) and ``focus``, the passage number with the largest attention."""
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField("score", T.DoubleType()), T.StructField("focus", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column(len(keep)))
            scores, focus = [np.zeros(0)], [np.zeros(0, np.int32)]
            for a, b in slabs(offsets, SLAB_BYTES):
                owner, features = passages(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                found = model.forward(owner, features)
                scores.append(found["score"])
                cuts = np.searchsorted(owner, np.arange(b - a + 1))
                focus.append(np.array([found["weight"][i:j].argmax() for i, j in zip(cuts, cuts[1:])], np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores), pa.float64()), pa.array(np.concatenate(focus), pa.int32())], names=schema.names)

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)
