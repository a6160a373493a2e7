"""Text scores against a plain model that walks states and failure arcs word by word."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow.llm import word_model
from cabflow.llm.word_model import PRIORS, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(rows, order):
    counts = Counter()
    for _, text, learn in rows:
        words = ["<s>", *tokens(text)]
        if learn:
            counts.update(tuple(words[i:i + n]) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    single = {k: c for k, c in counts.items() if len(k) == 1 and k != ("<s>",)}
    total, distinct = sum(single.values()), len(single)

    def weight(state, word):
        if not state:
            return (single.get((word,), 0) + 0.1) / (total + 0.1 * (distinct + 1))
        prior = PRIORS[len(state) - 1]
        return (counts[(*state, word)] + prior * weight(state[1:], word)) / (counts[state] + prior)

    for id, text, _ in rows:
        state, score, base = ("<s>",) if counts[("<s>",)] and order > 1 else (), 0.0, 0.0
        for word in tokens(text):
            base += math.log10(weight((), word))
            while state and not counts[(*state, word)]:
                score += math.log10(PRIORS[len(state) - 1] / (counts[state] + PRIORS[len(state) - 1]))
                state = state[1:]
            score += math.log10(weight(state, word))
            state = (*state, word)[-(order - 1):] if order > 1 else ()
            while state and not counts[state]:
                state = state[1:]
        known = sum((w,) in single for w in tokens(text))
        yield id, len(tokens(text)), known, total, base, score


# Made-up texts: null, empty, repeated, of one word, with unusual spaces, and a long one.
TEXTS = ["the cat sat on the mat", "The cat sat on a hat", None, "", " \t\n", "word", "the cat sat on the mat", "a b ÄÖ äö\x0bnext",
         "on the mat the cat sat " * 4000, "unseen words only here", "the dog sat on the cat and THE cat sat on the dog"]


@pytest.mark.parametrize("order,block_bytes", [(1, 1 << 24), (2, 40), (3, 300), (4, 1 << 24)])
def test_scores_match_a_plain_automaton(spark, monkeypatch, order, block_bytes):
    monkeypatch.setattr(word_model, "BLOCK_BYTES", block_bytes)
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("tokens", F.lit("another column"))
    got = sorted(tuple(r) for r in score_texts(docs, F.col("learn"), order=order).collect())
    want = sorted(plain_scores(rows, order))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert g[4:] == pytest.approx(w[4:], rel=1e-9)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    rows = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows} == {(1, 3, 0, 0), (None, 2, 0, 0)}
    assert all(r["score"] == r["base_score"] == 0 for r in rows)  # the unknown word has the whole share
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_order_matters_on_unseen_texts(spark):
    docs = spark.createDataFrame([(i, "red then green then blue " * 5, True) for i in range(50)] + [(98, "green then blue", False), (99, "blue then then green", False)],
                                 "doc_id long, text string, learn boolean")
    per_word = {r["doc_id"]: (r["score"] - r["base_score"]) / r["n_tokens"] for r in score_texts(docs, F.col("learn")).collect()}
    assert per_word[98] > per_word[99]
