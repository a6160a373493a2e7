"""Log-probabilities of texts under an n-gram model learned from the same table.

Tokens are lower-cased words (A-Z only) and one end mark a text.  The model is a
weighted automaton: every n-gram seen in the learning texts is a state, an arc
takes the next word, and a failure arc leads to the state that forgets the oldest
word.  Weights come from counts: an arc has (c + m p) / (C + m), with c the count
of the n-gram, C that of its state, p the probability one word shorter and m the
prior of that length; a failure arc has m / (C + m).  The shortest state gives
(c + 0.1) / (N + 0.1 (V + 1)), so unknown words have a share too.

The automaton grows with the corpus and is never held in one place.  Texts are
dealt into blocks; a block asks for the counts of its own n-grams, each counted
over all blocks in the task that its hash names, and gets back the piece of the
automaton that its texts can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.text_arrays import BASE, mix, slabs, text_bytes, words

ORDER = 2
PRIORS = (100.0, 3.0, 3.0)  # weight of the shorter context, for two words, three words, four words
BLOCK_BYTES = 12 << 20  # of text in a block, on average
SLAB_BYTES = 1 << 22
SLAB_TOKENS = 1 << 18
START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
COUNTED, SCORED = ("n_tokens", "n_known", "train_tokens"), ("base_score", "score")
KIND = np.uint64(7)  # the low bits of a key hold the length of its n-gram, 0 for the start mark


def read_tokens(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by an end mark, and the number of tokens of each text."""
    offsets, data = text_bytes(column)
    found, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in slabs(offsets, SLAB_BYTES):
        owner, _, _, hashes = words(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
        tokens = np.full(len(hashes) + b - a, END, np.uint64)
        tokens[np.arange(len(hashes)) + owner] = hashes
        found.append(tokens)
        lengths.append(np.bincount(owner, minlength=b - a) + 1)
    return np.concatenate(found), np.concatenate(lengths)


def gram_keys(tokens: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
    """Keys of the n-grams that end at each token, a row for each length; 0 where a text is still too short.

    Texts begin with a start mark, which counts as a word of the n-grams.
    """
    begins = np.cumsum(lengths) - lengths
    place = np.arange(len(tokens)) - np.repeat(begins, lengths)
    keys = np.zeros((order, len(tokens)), np.uint64)
    chain = keys[0] = tokens
    for n in range(2, order + 1):
        before = np.roll(chain, 1)
        before[begins] = START if n == 2 else 0
        chain = keys[n - 1] = np.where(place >= n - 2, mix(before * np.uint64(BASE) + tokens), np.uint64(0))
    for n in range(1, order + 1):
        keys[n - 1] = np.where(keys[n - 1] > 0, keys[n - 1] & ~KIND | np.uint64(n), np.uint64(0))
    return keys


def walk(counts: np.ndarray, lengths: np.ndarray, starts: int, tokens: int, distinct: int, priors: tuple[float, ...] = PRIORS) -> tuple[np.ndarray, np.ndarray]:
    """log10 of the shortest state's probability and of the automaton's, for every token.

    ``counts`` has a row for each n-gram length.  A text is read from left to
    right; as its state depends on the words just before only, all positions move at once.
    """
    order = len(counts)
    begins = np.cumsum(lengths) - lengths
    arcs = [(counts[0] + 0.1) / (tokens + 0.1 * (distinct + 1))]
    falls = [np.ones(len(counts[0]))]
    state = np.zeros(len(counts[0]), np.int64)  # words that the longest known state before a token holds
    for n in range(2, order + 1):
        held = np.roll(counts[n - 2], 1)
        held[begins] = starts if n == 2 else 0
        state[held > 0] = n - 1
        prior = priors[n - 2]
        arcs.append((counts[n - 1] + prior * arcs[-1]) / (held + prior))
        falls.append(prior / (held + prior))
    total, waiting = np.zeros(len(state)), np.ones(len(state), bool)
    for n in range(order, 0, -1):
        here = waiting & (state >= n - 1)
        taken = here & (counts[n - 1] > 0) if n > 1 else here
        total[taken] += np.log10(arcs[n - 1][taken])
        total[here & ~taken] += np.log10(falls[n - 1][here & ~taken])
        waiting &= ~taken
    return np.log10(arcs[0]), total


def score_texts(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", order: int = ORDER, priors: tuple[float, ...] = PRIORS) -> DataFrame:
    """Score every text by a model of those for which ``learn`` is true.

    Gives ``id``, ``n_tokens``, ``n_known`` (tokens seen while learning), ``train_tokens``,
    ``base_score`` (single words) and ``score`` (n-grams up to ``order`` words), both log10 of
    the text's probability.  A null or empty text is its end mark alone.  Repeated rows are
    scored, and learned from, each time; if nothing is learned from, every token is unknown.
    Words are known by 61 bits of a hash.  A block holds whole texts, however long, and all
    rows of one id.  Other columns don't matter, and an empty table gives no rows.
    """
    source = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = source.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    borders = np.array([(k << 64) // blocks for k in range(1, blocks)], np.uint64)

    def prepare(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys of a block in order, where each token's keys stand among them, text lengths and learned tokens."""
        tokens, lengths = read_tokens(table["text"])
        keys = gram_keys(tokens, lengths, order)
        distinct, places = np.unique(np.append(keys.ravel(), START & ~KIND), return_inverse=True)
        return distinct, places, lengths, np.repeat(table["learn"].to_numpy(), lengths)

    def ask(table: pa.Table) -> pa.Table:
        distinct, places, _, learned = prepare(table)
        seen = np.bincount(places[:-1][np.tile(learned, order)], minlength=len(distinct))
        seen[places[-1]] = int(np.sum(table["learn"].to_numpy()))
        seen = seen.astype(np.int32)
        cuts = [0, *np.searchsorted(distinct, borders), len(distinct)]
        parts = [(k, distinct[a:b].tobytes(), seen[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        block = table["block"][0].as_py()
        return pa.table({"range": pa.array([p[0] for p in parts], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()),
                         "keys": pa.array([p[1] for p in parts], pa.binary()), "seen": pa.array([p[2] for p in parts], pa.binary())})

    def add_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
        keys = [np.frombuffer(k.as_buffer(), np.uint64) for k in table["keys"]]
        seen = [np.frombuffer(s.as_buffer(), np.int32) for s in table["seen"]]
        distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, places, np.concatenate(seen))
        return distinct, total, places, np.cumsum([len(k) for k in keys])[:-1]

    def answer(table: pa.Table) -> pa.Table:
        _, total, places, cuts = add_up(table)
        return pa.table({"block": table["block"], "range": table["range"], "counts": pa.array([c.tobytes() for c in np.split(total[places], cuts)], pa.binary())})

    def measure(table: pa.Table) -> pa.Table:
        distinct, total, _, _ = add_up(table)
        single = total[(distinct & KIND) == 1]
        return pa.table({"tokens": pa.array([int(single.sum())], pa.int64()), "distinct": pa.array([int((single > 0).sum())], pa.int64())})

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.schema([texts.schema.field("id"), *((n, pa.int64()) for n in COUNTED), *((n, pa.float64()) for n in SCORED)]).empty_table()
        distinct, places, lengths, _ = prepare(texts)
        answers = answers.sort_by("range")
        sums = answers["tokens"].drop_null()[0].as_py(), answers["distinct"].drop_null()[0].as_py()
        total = np.concatenate([np.frombuffer(c.as_buffer(), np.int64) for c in answers["counts"] if c.is_valid])
        total[distinct == 0] = 0
        starts, places = int(total[places[-1]]), places[:-1].reshape(order, -1)
        ends = np.append(0, np.cumsum(lengths))
        known, base, whole = np.zeros(len(lengths), np.int64), np.zeros(len(lengths)), np.zeros(len(lengths))
        for a, b in slabs(ends, SLAB_TOKENS):
            counts, begins = total[places[:, ends[a]:ends[b]]], ends[a:b] - ends[a]
            single, walked = walk(counts, lengths[a:b], starts, *sums, priors)
            known[a:b] = np.add.reduceat((counts[0] > 0).astype(np.int64), begins)
            base[a:b], whole[a:b] = np.add.reduceat(single, begins), np.add.reduceat(walked, begins)
        return pa.table({"id": texts["id"], "n_tokens": lengths, "n_known": known, "train_tokens": np.full(len(lengths), sums[0]), "base_score": base, "score": whole})

    asked = dealt.groupBy("block").applyInArrow(ask, "range int, block int, keys binary, seen binary")
    answers = asked.groupBy("range").applyInArrow(answer, "block int, range int, counts binary")
    sums = asked.groupBy("range").applyInArrow(measure, "tokens long, distinct long").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct"))
    to_all = sums.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))).alias("block"), F.lit(-1).alias("range"), F.lit(None).cast("binary").alias("counts"), "tokens", "distinct")
    replies = answers.select("*", F.lit(None).cast("long").alias("tokens"), F.lit(None).cast("long").alias("distinct")).unionByName(to_all)
    kind = docs.schema[id].dataType.simpleString()
    return (dealt.groupBy("block").cogroup(replies.groupBy("block"))
            .applyInArrow(score, f"id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
            .withColumnRenamed("id", id))

