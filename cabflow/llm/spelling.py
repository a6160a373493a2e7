"""Groups of spelling variants: words that differ in one letter, led by the most frequent one.

The vocabulary is a trie, and another trie holds its words reversed.  Every node
has a number, so a word cut at any place is a pair of numbers: the node of its
beginning and the node of its end.  Two words differ by one letter exactly if they
share a pair when that letter is skipped, so neighbours come from grouping by
pairs, without comparing texts.  A group holds at most one word for each letter
of the alphabet and one word without it.

Numbering takes one pass over the sorted words.  They are cut into stretches, and a
node that reaches over a border takes its number from the border.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.tables import saved

LETTERS = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
HELD_WORDS = 100_000  # distinct words that a task counts before it passes them on
STRETCH = 200_000  # words in a stretch, on average


def lower_ascii(text: bytes) -> str:
    """Text with A-Z in lower case and all other letters as they are."""
    return text.lower().decode("utf-8", "replace")


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for all runs of letters (A-Z and U+00C0 to U+00FF) that are long and frequent enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                if value.is_valid:
                    found.update(LETTERS.findall(lower_ascii(value.as_py())))
                    if len(found) > HELD_WORDS:
                        yield rows()
                        found.clear()
        yield rows()

    return (docs.select(F.col(text).cast("binary")).mapInArrow(run, "word string, n long").where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def shared_length(a: str, b: str) -> int:
    """Length of the common beginning of two words."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def border_numbers(borders: list[tuple[str, str]]) -> list[list[int]]:
    """Numbers (below 0) of the nodes that the last word of a stretch shares with the first of the next, for every border."""
    found, before, free = [], "", -1
    for last, first in borders:
        common = first[:shared_length(last, first)]
        kept = found[-1][:shared_length(before, common)] if found else []
        new = len(common) - len(kept)
        found.append(kept + list(range(free, free - new, -1)))
        before, free = common, free - new
    return found


def number_nodes(words: DataFrame, key: str, stretch: int = STRETCH) -> DataFrame:
    """For every word: ``id`` (in the order of the keys), ``nodes`` (those of all beginnings of ``key``, the empty one first) and ``fresh``.

    ``fresh`` tells for each letter of the key whether it differs from the one before.  Words are dealt to stretches by sampled borders, and only each stretch's first and last word goes to the driver.
    """
    words = words.select("word", "n", F.expr(key).alias("key"))
    size = words.count()
    sample = sorted(r[0] for r in words.select("key").where(F.pmod(F.xxhash64("key"), F.lit(max(1, stretch // 64))) == 0).toLocalIterator()) if size > stretch else []
    cuts = sample[63::64]
    place = F.udf(lambda k: bisect_right(cuts, k), "int", useArrow=True)("key") if cuts else F.lit(0)
    dealt = saved(words.withColumn("stretch", place), "words-in-stretches")
    ends = dealt.groupBy("stretch").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("stretch").collect()
    numbers = border_numbers([(a["last"], b["first"]) for a, b in pairwise(ends)])
    around = {e["stretch"]: (before, after, e["last"]) for e, before, after in zip(ends, [[], *numbers], [*numbers, []])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before, path, free, number = None, "", [], 0, 0
        after: list[int] = []
        last = ""
        for batch in batches:
            ids, nodes, fresh = [], [], []
            for key, stretch in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if stretch != now:
                    inherited, after, last = around[stretch]
                    now, before, path, free = stretch, key[:len(inherited)], [0, *inherited], (stretch << 40) + 1
                    number = stretch << 40
                kept = shared_length(before, key)
                path = path[:kept + 1]
                on_border = min(len(after), shared_length(last, key))
                path += after[kept:on_border]
                new = len(key) + 1 - len(path)
                path += range(free, free + new)
                before, free, number = key, free + new, number + 1
                ids.append(number)
                nodes.append(path)
                fresh.append([a != b for a, b in zip(key, "\0" + key)])
            columns = [batch.column(0), batch.column(1), pa.array(ids, pa.int64()), pa.array(nodes, pa.list_(pa.int64())), pa.array(fresh, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "id", "nodes", "fresh"])

    return dealt.repartition("stretch").sortWithinPartitions("stretch", "key").mapInArrow(run, "word string, n long, id long, nodes array<long>, fresh array<boolean>")


def compare_within_pairs(start: np.ndarray, end: np.ndarray, word: np.ndarray, n: np.ndarray, skipped: np.ndarray) -> list[np.ndarray]:
    """Word, number of near words, and count and word of the best one, for rows sorted by pair.

    ``skipped`` is -1 for the word that a pair spells as it is, 1 if a letter is left
    out that differs from the one before, else 0.  A word can have several rows.
    """
    group = np.cumsum(np.append(False, (start[1:] != start[:-1]) | (end[1:] != end[:-1])))
    rows = np.flatnonzero(np.bincount(group)[group] > 1)
    rows = rows[np.lexsort((word[rows], -n[rows], group[rows]))]  # the best of each group first
    group, word, n, skipped = group[rows], word[rows], n[rows], skipped[rows]
    found = []

    def add(members: np.ndarray, near: np.ndarray, best: np.ndarray) -> None:
        found.append(np.stack([word[members], near, n[best], word[best]]))

    # words without one letter each differ from one another in that letter
    short = np.flatnonzero(skipped >= 0)
    _, first, place, size = np.unique(group[short], return_index=True, return_inverse=True, return_counts=True)
    others = size[place] > 1
    leader = first[place[others]]
    add(short[others], size[place[others]] - 1, short[leader + (leader == np.flatnonzero(others))])
    # and from the whole word that they spell then
    whole, fresh = np.flatnonzero(skipped < 0), np.flatnonzero(skipped == 1)
    longer, first, size = np.unique(group[fresh], return_index=True, return_counts=True)
    _, a, b = np.intersect1d(group[whole], longer, assume_unique=True, return_indices=True)
    add(whole[a], size[b], fresh[first[b]])
    shorter = np.full(int(group.max(initial=0)) + 1, -1)
    shorter[group[whole]] = whole
    member = fresh[shorter[group[fresh]] >= 0]
    add(member, np.ones(len(member), np.int64), shorter[group[member]])
    return list(np.concatenate(found, axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` (words that differ from it by one letter) and ``best`` (count and id, negated, of the most frequent one).

    ``words`` has ``id``, ``n``, ``starts`` and ``ends`` (nodes of the two parts at every cut) and
    ``fresh``.  Words without neighbours are left out.  Skipping any letter of a run of equal ones
    gives the same shorter word, so only the first of them, a fresh one, counts there.
    """
    cuts = words.select("id", "n", "starts", "ends", F.expr("slice(ends, 2, size(ends))").alias("rests"), "fresh").select(
        "id", "n", F.inline(F.arrays_zip("starts", "ends", "rests", "fresh")))
    pairs = cuts.select(F.inline(F.array(F.struct(F.col("starts").alias("start"), F.col("ends").alias("end"), "id", "n", F.lit(-1).alias("skipped")),
                                         F.struct(F.col("starts").alias("start"), F.col("rests").alias("end"), "id", "n", F.col("fresh").cast("int").alias("skipped"))))).where("end IS NOT NULL")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 5
        for batch in chain(batches, [None]):
            if batch is None:
                ready = held
            else:
                rows = [np.append(h, c.to_numpy()) for h, c in zip(held, batch.columns)]
                same = (rows[0] == rows[0][-1:]) & (rows[1] == rows[1][-1:])  # the last pair may go on in the next batch
                held, ready = [r[same] for r in rows], [r[~same] for r in rows]
            if len(ready[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in compare_within_pairs(*ready)], names=["id", "near", "best_n", "best_id"])

    return (pairs.repartition("start", "end").sortWithinPartitions("start", "end").mapInArrow(run, "id long, near long, best_n long, best_id long")
            .groupBy("id").agg(F.sum("near").alias("n_near"), F.max(F.struct(F.col("best_n").alias("n"), (-F.col("best_id")).alias("id"))).alias("best")))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``id`` to the last one, in steps that double."""
    links = saved(links.select("id", "form", F.lit(True).alias("moved")), "word-forms")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("id").alias("form"), F.col("form").alias("next"))
        links = saved(links.join(onward, "form", "left").select("id", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "word-forms")
    return links.select("id", F.col("form").alias("root"))


def group_variants(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lead: int = 2) -> DataFrame:
    """The main form of every word of a document table.

    Gives ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words that differ from it by
    exactly one inserted, deleted or replaced letter) and ``form_n``.  A word's form is its most
    frequent near word (of several, the first in code-point order), if that one is at least ``lead``
    (2 or more) times as frequent as the word; else null.  Following forms ends at the root, the word itself
    if it has no form.  Null and empty texts have no words, repeated rows count each time, other
    columns don't matter, and an empty table gives no rows.  Words may have any length.
    """
    words = saved(count_words(docs, text, min_letters, min_count), "words")
    ends = number_nodes(words, "reverse(word)").select("word", F.reverse("nodes").alias("ends"))
    known = saved(number_nodes(words, "word").withColumnRenamed("nodes", "starts").join(ends, "word"), "word-nodes")
    names = known.select("id", "word", "n")
    found = saved(names.join(near_words(known), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("best.n") >= lead * F.col("n"), -F.col("best.id")).alias("form")), "near-words")
    roots = last_forms(found.where("form IS NOT NULL"))
    form = names.select(F.col("id").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    root = names.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return (found.join(roots, "id", "left").join(form, "form", "left").join(root, "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"))
