"""Each stage of the corpus pipeline on made-up documents, with null and repeated ids among them."""

import random

import pytest

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
random.seed(3)
WORDS = ["".join(random.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]


def prose(n=60):
    return " ".join(random.choices(WORDS, k=n))


def table(spark, *rows):
    return spark.createDataFrame([(i, t, "en", "made-up", len(t or "")) for i, t in rows], COLUMNS)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_document_of_each_group_stays(spark):
    text, other, third = prose(200), prose(), prose()
    near = text.replace(text.split()[100], "changed", 1)
    docs = table(spark, (5, text), (3, near), (3, near), (8, other), (8, other), (9, third), (9, text), (None, other), (None, other), (10, None), (11, None))
    found = stages.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert [r for r in kept(found) if r[0] in (3, 5, 8, None)] == sorted([(3, near), (8, other), (None, other)], key=str)
    assert {r[0] for r in kept(found)} >= {10, 11}


def test_benchmark_copies_go_whatever_their_id(spark, tmp_path):
    item, clean = prose(20), prose()
    spark.createDataFrame([(1, item), (2, clean.split()[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = table(spark, (1, f"{prose(10)} {item} {prose(10)}"), (None, item), (1, clean), (None, clean), (4, None), (5, ""))
    assert kept(stages.drop_benchmark_copies(spark, docs, str(tmp_path))) == sorted([(1, clean), (None, clean), (4, None), (5, "")], key=str)


def test_later_copies_of_lines_go(spark):
    lines = [prose(12) for _ in range(4)]
    docs = table(spark, (1, "\n".join(lines)), (2, "\n".join([lines[1], lines[2], "own words"])), (3, "\n".join(lines)), (4, ""), (5, None))
    found = {r["doc_id"]: r for r in stages.cut_repeated_lines(spark, docs, "").collect()}
    assert sorted(found) == [1, 2, 4, 5] and found[1]["text"] == "\n".join(lines)
    assert found[2]["text"].strip() == "own words" and found[2]["n_chars"] == len(found[2]["text"])


def test_no_stage_needs_rows(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in stages.STAGES[:-1]:
        assert stage(spark, table(spark), str(tmp_path)).count() == 0, name
