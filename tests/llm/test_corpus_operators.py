"""Operators that compare documents, against brute-force versions on made-up rows and small tables."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from cabflow.llm import shingle_join
from cabflow.llm import substring_dedup as passages
from cabflow.llm.components import connected_components
from cabflow.llm.decontamination import find_contamination
from cabflow.llm.line_dedup import remove_repeated_lines
from cabflow.llm.sharding import shard_by_size
from cabflow.llm.shingle_join import similar_documents
from cabflow.llm.substring_dedup import LAST, LENGTH, remove_repeated_strings
from cabflow.llm.vector_search import _best, nearest_vectors

DOCS = "doc_id long, text string, node string"


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return spark.read.parquet(f"{odd_dir}/documents.parquet").where("doc_id < 250 OR doc_id IS NULL")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _groups(rows):
    sets, parent = [], {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for key, text in rows:
        w = _words(text)
        sets.append((key, frozenset(tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))) if w else frozenset()))
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return sorted((key, len(s), root(key)) for key, s in sets)


def test_similar_documents_against_all_pairs(spark, documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert sorted(tuple(r) for r in similar_documents(documents).collect()) == _groups(rows)
    text = " ".join(f"w{k}" for k in range(60))
    made = [(1, text, "x"), (2, text.upper(), None), (3, text + " end", ""), (4, None, "x"), (5, "", "x"), (6, "two words", "x"), (7, "Two  words", "x")]
    assert sorted(tuple(r) for r in similar_documents(spark.createDataFrame(made, DOCS)).collect()) == _groups([r[:2] for r in made])
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_similar_documents_compare_few_pairs(spark, monkeypatch):
    compared = []
    promising = shingle_join._promising
    monkeypatch.setattr(shingle_join, "_promising", lambda pairs, *more: compared.append(pairs.count()) or promising(pairs, *more))
    passage = [f"p{k}" for k in range(120)]
    apart = [(n, " ".join(passage + [f"own{n}-{k}" for k in range(60)])) for n in range(18)]  # 120 of 180 words are shared
    text = [f"w{k}" for k in range(150)]
    copies = [(100 + n, " ".join(f"edit{n}" if k in {n * 7 % 150, n * n % 150, n * 31 % 149} else w for k, w in enumerate(text))) for n in range(60)]
    for rows, most in ((apart, 0), (copies, 4 * len(copies))):
        compared.clear()
        found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
        assert sorted(tuple(r) for r in found.collect()) == _groups(rows)
        assert sum(compared) <= most


def _without_repeats(rows):
    rows = sorted((LAST if key is None else key, (text or "").encode()) for key, text in rows)
    first = {}
    for key, data in rows:
        for k in range(len(data) - LENGTH + 1):
            first.setdefault(data[k:k + LENGTH], key)
    for key, data in rows:
        gone = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1):
            if first[data[k:k + LENGTH]] < key:
                gone[k:k + LENGTH] = b"\1" * LENGTH
        yield len(data), sum(gone), bytes(x for x, g in zip(data, gone) if not g)


def test_repeated_strings_against_all_strings(spark, documents):
    made = [(1, "a" * 200, "x"), (2, "b" + "a" * 60 + "c", "x"), (None, "a" * 55, "x"), (3, "é" * 25 + "z", None), (4, "y" + "é" * 25, ""), (5, None, ""), (5, "a" * 49, "")]
    for docs in (documents, spark.createDataFrame(made, DOCS)):
        found = remove_repeated_strings(docs).collect()
        assert sorted((r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), bytes(r["kept"])) for r in found) == \
            sorted(_without_repeats([(r["doc_id"], r["text"]) for r in docs.collect()]))
    assert remove_repeated_strings(spark.createDataFrame([], DOCS)).count() == 0


def test_texts_of_whole_copies_are_not_sent_to_be_compared():
    rng = random.Random(4)
    phrase = "a phrase of 20 bytes"
    first, second = (phrase.join("".join(rng.choices("abcdefgh ", k=200)) for _ in range(20)) for _ in range(2))
    blocks = [pa.table({"block": pa.array([k], pa.int32()), "_id": [k], "_version": [0], "_text": pa.chunked_array([[text]])}) for k, text in enumerate([first, second, first])]
    bucket = pa.concat_tables([passages._candidates(b, 1) for b in blocks])
    known = passages._repeated(bucket)
    stretches = pa.concat_tables([passages._stretches(b, known.filter(pc.equal(known["block"], k)), 1) for k, b in enumerate(blocks)])
    judged = passages._judged(stretches)
    sent = pa.concat_tables([passages._suffixes(b, judged.filter(pc.equal(judged["block"], k)), 1) for k, b in enumerate(blocks)])
    assert sum(map(len, sent["bytes"].to_pylist())) == 0
    gone = [np.frombuffer(g, np.int32).tolist() for b, g in zip(sent["block"].to_pylist(), sent["gone"].to_pylist()) if g]
    assert gone == [[0, 0, len(first)]]  # all of the third text


def test_repeated_line_runs(spark):
    run = "\n".join(" ".join(f"{a}{k}" for k in range(20)) for a in "pqr")  # three lines of 20 words
    rows = [(1, f"first\n{run}\nlast", "x"), (2, f"other\n{run}\nlast", "x"), (3, run.split("\n")[0], "x"), (4, None, "x"), (None, run, "x"), (5, "", "x")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, first string"), min_words=50).collect()}
    assert found[1] == (rows[0][1], 0)
    assert found[2] == ("other", 4)  # the run goes on to "last"
    assert found[3] == (rows[2][1], 0)  # too short
    assert found[4] == (None, 0) and found[None] == (run, 0) and found[5] == ("", 0)


def test_repeated_passage_that_begins_and_ends_inside_lines(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(20)) for x in "abc")
    rows = [(1, f"one {a}\n{b}\n{c} two"), (2, f"three {a}\n{b}\n{c} four"), (3, "five\nb0 b1 b2"), (4, "six\nb0 b1 b2")]
    found = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"three {a}\n{c} four", 1), 3: (rows[2][1], 0), 4: (rows[3][1], 0)}


def test_exact_and_edited_benchmark_items(spark):
    item = " ".join(f"b{k}" for k in range(30))
    edited = item.replace("b7 ", "new ").replace("b19 ", "")
    noise = " ".join(f"n{k}" for k in range(300))
    docs = spark.createDataFrame([(1, f"{noise} {item} {noise}", "x"), (2, f"{noise} {edited}", "x"), (3, noise, "x"), (4, None, "x"), (5, "b1 b2 b3 b4", "x")], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(9, item), (10, None), (None, "x y z"), (11, "")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_contamination(docs, items).collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert found[1, 9] == 1 and 0.8 < found[2, 9] < 1
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_edited_item_in_very_many_documents(spark):
    words = [f"b{k}" for k in range(30)]
    edited = " ".join("new" if k % 5 == 4 else w for k, w in enumerate(words))  # made up: every fifth word changed
    items = spark.createDataFrame([(9, " ".join(words))], "item_id long, text string")
    for copies in (90, 150):
        docs = spark.createDataFrame([(k, f"n{k} {edited} m{k}") for k in range(copies)], "doc_id long, text string")
        assert sorted(r["doc_id"] for r in find_contamination(docs, items).collect()) == list(range(copies))


def test_short_benchmark_items(spark):
    docs = spark.createDataFrame([(1, "the red kite rose"), (2, "red a kite"), (3, "kite"), (4, "Kite red"), (5, ""), (6, None)], "doc_id int, text string")
    items = spark.createDataFrame([(1, "red kite"), (2, " kite "), (3, ""), (4, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["score"]) for r in find_contamination(docs, items).collect()}
    assert found == {(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0), (4, 2, 1.0)}


def test_shards_are_even_and_gapless(spark):
    rows = [(k % 50 or None, "same" if k % 3 == 0 else f"t{k}", 1 + k % 17 if k % 11 else None) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id long, shard string, size long")
    found = shard_by_size(table.withColumnRenamed("shard", "key"), ["key"], "size", 8, 32).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 34
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert shard_by_size(table.limit(0), ["doc_id"], "size").count() == 0


def test_nearest_vectors_against_all_pairs(spark):
    draw = np.random.default_rng(2)
    points = draw.normal(size=(1500, 8))
    points[::3] = points[0]  # a third of all vectors are equal
    rows = [(k, p.tolist(), 0) for k, p in enumerate(points)]
    odd = [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, [None] * 8, 0), (2004, [1.0], 0), (None, [1.0] * 8, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, list int")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).toPandas()
    right = 0
    for query, own in found.groupby("query_id"):
        scores = (points * points[query]).sum(1)
        scores[query] = -np.inf
        right += len(set(np.lexsort((np.arange(1500), -scores))[:20]) & set(own["vec_id"]))
        assert sorted(own["rank"]) == list(range(1, 21))
    assert found["query_id"].nunique() == 75 and right / (75 * 20) >= 0.9


def test_lists_return_only_what_can_be_among_the_nearest():
    own = np.random.default_rng(4).normal(size=(200, 8))
    table = lambda ids, rows, **more: pa.table({"id": ids, "vector": pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), 8), **more})
    scores = np.sort(own @ own[0])[::-1]
    found = _best(table(np.arange(200), own), table([0, 1], own[[0, 0]], floor=[scores[2], -np.inf]), 8, 21)
    assert found.filter(pc.equal(found["query"], 0))["score"].to_pylist() == pytest.approx(scores[:3])
    assert found.filter(pc.equal(found["query"], 1))["score"].to_pylist() == pytest.approx(scores[:21])


def test_nearest_vectors_in_very_many_lists(spark):
    points = np.random.default_rng(4).normal(size=(16_384, 64))
    points /= np.linalg.norm(points, axis=1)[:, None]
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)}))
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0, list_size=16).toPandas()  # 1024 lists
    right = 0
    for query, own in found.groupby("query_id"):
        scores = points @ points[query]
        scores[query] = -np.inf
        right += len(set(np.argsort(-scores)[:20]) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 164 and right / (164 * 20) >= 0.9


def test_connected_components(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (60, 50), (70, 70)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(2, 31)}, 50: 40, 60: 40}
