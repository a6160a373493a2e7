"""Spelling variants against a comparison of all pairs of words, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from cabflow.llm import spelling
from cabflow.llm.spelling import border_numbers, group_variants, lower_ascii


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def plain(texts, min_letters=5, min_count=3):
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if differ_by_one(v, w)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) if vs else None for w, vs in near.items()}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(near[w]), words[form[w]] if form[w] else None) for w, n in words.items())


def rows(found):
    return sorted((r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found.collect())


@pytest.mark.parametrize("stretch", [200_000, 64])
def test_variants_against_all_pairs(spark, monkeypatch, stretch):
    """The small stretches put borders inside families of words that begin and end alike."""
    monkeypatch.setattr(spelling.number_nodes, "__defaults__", (stretch,))
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abÀé", k=rng.randint(4, 7))) for _ in range(300)) for _ in range(40)]
    texts += [None, "", "aaaaaa aaaaa aaaaaaa " * 4, "colour color colours Colour COLOR, colour;" * 9, "É" * 3000 + " " + "É" * 2999 + "x", "x×y÷z×y x×y÷z×yy " * 3]
    texts += texts[-2:] * 3
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    assert rows(group_variants(docs)) == plain(texts)


def test_nothing_to_group(spark):
    assert group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert group_variants(spark.createDataFrame([(None,), ("one two three",)], "text string")).count() == 0


def test_only_ascii_capitals_become_small():
    assert lower_ascii("ÀBÇ Éa".encode()) == "ÀbÇ Éa"


def test_border_nodes_keep_their_numbers():
    assert border_numbers([("abcx", "abd"), ("abe", "abfg"), ("abfh", "abfk"), ("b", "c")]) == [[-1, -2], [-1, -2], [-1, -2, -3], []]
