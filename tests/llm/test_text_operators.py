"""Operators on single texts and pages, with rows made up for the tests."""

import base64
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import byte_bpe
from cabflow.llm.byte_bpe import WordCache, decode, encode, encode_texts, merge_pairs, read_ranks
from cabflow.llm.jobs import RANKS_FILE
from cabflow.llm.language_id import identify, learn_dictionaries, letters_only
from cabflow.llm.main_text import extract_main_text
from cabflow.llm.passage_quality import learn_quality, score_quality

DOCS = "doc_id long, text string, token_ids string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def test_tokens_equal_those_of_the_reference_library(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = np.random.default_rng(1)
    pieces = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "é", "1", "²", "!", "　", "中", "'ve", "🙂", "́", "long" * 40]
    texts = ["".join(draw.choice(pieces, draw.integers(0, 30))) for _ in range(600)]
    found = encode_texts(texts, WordCache(ranks))
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [known.encode_ordinary(t) for t in texts]


def test_merging_takes_the_lowest_rank_first():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4}
    assert merge_pairs(b"abc", ranks) == [0, 3]


def test_encoding_round_trip_with_odd_rows(spark, ranks):
    rows = [(1, "It's  a test.\n", "x"), (2, None, None), (3, "", "y"), (None, "é" * 5000, None), (1, "It's  a test.\n", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = decode(encode(docs, ranks), ranks).collect()
    assert sorted((r[0] or 0, bytes(r["decoded"]).decode()) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert decode(encode(docs.limit(0), ranks), ranks).count() == 0


def test_ranks_file(tmp_path):
    path = tmp_path / "ranks"
    path.write_bytes(base64.b64encode(b"ab") + b" 7\n\n")
    assert read_ranks(str(path)) == {b"ab": 7}


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><script>var a = "<p>no</p>";</script>
      <article><h1>A &amp; B</h1><p>One  <b>two</b><br>three<p>Four</article>
      <section class="comments"><p>I disagree with all of this.</p></section><footer>&copy; me</footer>"""
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (None, "u", "<p", "x")], "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found[1] == "A & B\n\nOne two three\n\nFour"
    assert found[2] == found[3] == ""
    assert extract_main_text(pages.limit(0)).count() == 0


WORDS = " ".join(["word"] * 60)
TEXT = f"<p>{WORDS}</p>"
LAYOUTS = {  # made-up pages, each with the number of its paragraphs that are main text
    f"<body>{TEXT}</body>": 1,
    f"{TEXT}{TEXT}": 2,
    WORDS: 1,
    f"<body><div><div>{TEXT}{TEXT}</div></div></body>": 2,
    f"<nav><a>one</a> <a>two</a></nav><div>{TEXT}{TEXT}</div><footer>the end</footer>": 2,
    f"<table><tr><td><a>one</a></td><td>{TEXT}{TEXT}</td></tr></table>": 2,
    f"<article>{TEXT}<svg class='i'/>{TEXT}<button>press{TEXT}</article>": 3,
    f"<body>{TEXT}<div class=comments>{TEXT}{TEXT}</div></body>": 1,
    "<body>" + TEXT * 20_000 + "</body>": 20_000,
    "<div>" * 20_000 + TEXT + "</b></section></li>" * 20_000: 1,
}


def test_main_text_of_pages_without_named_parts(spark):
    pages = spark.createDataFrame([(k, "u", page) for k, page in enumerate(LAYOUTS)] * 2, "page_id int, url string, html string")
    found = sorted((r["page_id"], r["text"].count("\n\n") + 1, r["text"].strip("\n").split(" ")[0]) for r in extract_main_text(pages).collect())
    assert found == sorted((k, n, "word") for k, n in enumerate(LAYOUTS.values()) for _ in range(2))



def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    dictionaries = learn_dictionaries(docs.where("doc_id % 3 != 1"))
    held = identify(docs.where("doc_id % 3 = 1"), dictionaries)
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "12 !!", "c")], "doc_id long, text string, lang_pred string")
    assert {(r["lang_pred"], r["accepted"]) for r in identify(odd, dictionaries).collect()} == {("und", False)}


def test_quality_of_held_out_documents(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = learn_quality(docs, labels.where("doc_id % 5 != 0"))
    scored = score_quality(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id")
    assert scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "a" * 100_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())


def test_numerals_are_no_letters():
    assert [letters_only(t) for t in (None, "", "12 _ !", "½ ²", "①", "x²", "Über 3 Wörter")] == [b"", b"", b"", b"", b"", "x²".encode(), "über wörter".encode()]


def test_a_full_word_cache_keeps_the_words_in_use(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_WORDS", 4)
    cache = WordCache({bytes([b]): b for b in range(256)})
    cache.learn(["ab", "cd", "ef"])
    kept = cache["ab"]
    cache.learn(["ab", "gh", "ij"])
    assert set(cache) == {"ab", "gh", "ij"}
    assert cache["ab"] is kept
