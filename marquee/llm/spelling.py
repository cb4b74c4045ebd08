"""Spelling variants in a vocabulary: words one edit apart, and the common form that each stands for.

Two words of six or more letters that differ by one edit share their first three letters or their
last three.  So the vocabulary is sorted twice, by the words and by the words read backwards, and
cut where the first three letters change.  Every word then scans its part of each sorted list.  The
band of the edit matrix that belongs to a prefix is computed once for all neighbours that share the
prefix, as their common prefix lengths tell, and a range of words is left as soon as its shared
prefix is more than one edit away.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import in_block_pairs, key_runs
from marquee.sources.tables import stored

LEAST_LETTERS = 6
LEAST_OCCURRENCES = 5
FORM_RATIO = 5
SHARED_LETTERS = LEAST_LETTERS // 2
BLOCK_WORDS = 50_000
_HELD_WORDS = 50_000
_SCANNED_WORDS = 8192
_FAR = 2

# Letters in Latin-1, where each is one byte; bytes.lower() changes A-Z alone.
_RUNS = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, added up within a task as far as its memory goes."""
    held: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text"):
            # Characters outside Latin-1 become "?", which ends a word like any other mark.
            held.update(_RUNS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
            if len(held) > _HELD_WORDS:
                yield _count_batch(held)
                held = Counter()
    if held:
        yield _count_batch(held)


def _count_batch(held: Counter[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([word.decode("latin-1") for word in held]),
                            pa.array(held.values(), pa.int64())], ["word", "n"])


def vocabulary(docs: DataFrame) -> DataFrame:
    """Words of the texts (A-Z lower-cased) that are long and frequent enough, with their count ``n``."""
    counts = docs.select("text").mapInArrow(_counts, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


class SortedWords:
    """Words sorted within parts, ready to be scanned for words one edit away."""

    def __init__(self, part: np.ndarray, words: list[bytes]) -> None:
        self.sizes = np.array([len(word) for word in words])
        width = int(self.sizes.max()) + 2
        self.letters = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        same = np.cumprod(self.letters[1:] == self.letters[:-1], axis=1).sum(axis=1)
        # Letters shared with the word before; a new part shares not even the empty prefix.
        self.shared = np.concatenate([[-1], np.where(part[1:] == part[:-1], same, -1)])

    def near(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, near word) for the words from ``first`` up to ``last``, as positions."""
        word = np.arange(first, last)
        cuts = np.append(np.flatnonzero(self.shared < 0), len(self.sizes))
        part = np.searchsorted(cuts, word, side="right")
        start, end = cuts[part - 1], cuts[part]
        # Edits between the empty prefix and the first -1, 0 and 1 letters of the word.
        before, level, after = np.full(len(word), _FAR), np.zeros(len(word), int), np.ones(len(word), int)
        found = []
        for depth in range(1, self.letters.shape[1] - 1):
            cuts = np.append(np.flatnonzero(self.shared < depth), len(self.sizes))
            fresh = cuts[:-1][self.sizes[cuts[:-1]] >= depth]
            # Every range falls into the ranges of its longer prefixes, each with one band of its own.
            low, high = np.searchsorted(fresh, start), np.searchsorted(fresh, end)
            state = np.repeat(np.arange(len(word)), high - low)
            if not len(state):
                break
            within = np.arange(len(state)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            start = fresh[low[state] + within]
            word, before, level, after = word[state], before[state], level[state], after[state]
            letter = self.letters[start, depth - 1]
            changed = [letter != self.letters[word, max(0, depth + shift)] for shift in (-2, -1, 0)]
            before = np.minimum(before + changed[0], level + 1)
            level = np.minimum(np.minimum(level + changed[1], after + 1), before + 1)
            after = np.minimum(after + changed[2], level + 1)
            longer = self.sizes[word] - depth
            edits = np.select([longer == -1, longer == 0, longer == 1], [before, level, after], _FAR)
            hit = (self.sizes[start] == depth) & (edits == 1)
            found.append((word[hit], start[hit]))
            close = np.minimum(np.minimum(before, level), after) < _FAR
            word, start, before, level, after = (values[close] for values in (word, start, before, level, after))
            end = cuts[np.searchsorted(cuts, start, side="right")]
        return tuple(np.concatenate(side) for side in zip(*found))


def _tail(words: SortedWords, rows: np.ndarray) -> np.ndarray:
    """The last letters of words: for words read backwards, the first ones."""
    places = words.sizes[rows, None] - np.arange(SHARED_LETTERS, 0, -1)
    return words.letters[rows[:, None], places]


def _nearest(rows: pa.Table) -> pa.RecordBatch:
    """For each word of some whole tasks: how many near words it has there, and the most frequent."""
    spelled = rows.column("spelled").to_pylist()
    backwards = rows.column("backwards").to_numpy()
    block, alone = rows.column("block").to_numpy(), rows.column("alone").to_numpy()
    n = rows.column("n").to_numpy()
    words = SortedWords(rows.column("task").to_numpy(), spelled)
    forwards = np.array([word[::-1] if turned else word for word, turned in zip(spelled, backwards)])
    # Rank by count, then by letters; in Latin-1, bytes sort like code points.
    rank = np.empty(len(n), int)
    rank[np.lexsort((forwards, -n))] = np.arange(len(n))
    near, best = np.zeros(len(n), int), np.full(len(n), len(n))
    for first in range(0, len(n), _SCANNED_WORDS):
        word, other = words.near(first, min(first + _SCANNED_WORDS, len(n)))
        valid = alone[word] | (block[word] != block[other])
        # Pairs that also share their first letters belong to the list that is read forwards.
        valid &= ~(backwards[word] & (_tail(words, word) == _tail(words, other)).all(axis=1))
        near += np.bincount(word[valid], minlength=len(n))
        np.minimum.at(best, word[valid], rank[other[valid]])
    some = np.flatnonzero(near)
    chosen = np.argsort(rank)[best[some]]
    text = [[forwards[row].decode("latin-1") for row in side] for side in (some, chosen)]
    return pa.record_batch([pa.array(text[0], pa.string()), pa.array(near[some]), pa.array(text[1], pa.string()),
                            pa.array(n[chosen])], ["word", "near", "best", "best_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for run in key_runs(batches, "task"):
        held.append(run)
        if sum(map(len, held)) >= _SCANNED_WORDS:
            yield _nearest(pa.concat_tables(held))
            held = []
    if held:
        yield _nearest(pa.concat_tables(held))


def near_words(words: DataFrame) -> DataFrame:
    """``n_near`` words one edit away from each word, and the most frequent of them (``best``, ``best_n``).

    ``words`` needs ``word`` (distinct, six or more letters of Latin-1) and its count ``n``.  Words
    without a near word have no row.
    """
    forwards, backwards = F.col("word"), F.reverse("word")
    lists = [words.select(F.encode(word, "ISO-8859-1").alias("spelled"), "n", F.lit(turned).alias("backwards"),
                          F.xxhash64(F.lit(turned), F.substring(word, 1, SHARED_LETTERS)).alias("part"))
             for word, turned in ((forwards, False), (backwards, True))]
    parts = in_block_pairs(lists[0].unionByName(lists[1]), "part", BLOCK_WORDS)
    found = (parts.repartition("task").sortWithinPartitions("task", "spelled")
             .mapInArrow(_scan, "word string, near long, best string, best_n long"))
    first = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", "first.best", (-F.col("first.less")).alias("best_n")))


def _with_roots(words: DataFrame) -> DataFrame:
    """Follow forms to the last one by pointer doubling.

    A form is at least ``FORM_RATIO`` times as frequent as its word, which bounds the steps.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, FORM_RATIO)))
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) + 1):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Group the words of all texts by the common form that rare variants stand for.

    ``docs`` needs ``text``; other columns are ignored.  Words are runs of Latin letters (A-Z, a-z
    and U+00C0 to U+00FF) with A-Z lower-cased, six letters long and five occurrences frequent at
    least.  A word's ``form`` is the most frequent word one inserted, deleted or replaced letter
    away (ties: the smallest), if it is five times as frequent as the word, else null.  ``root`` is
    the last form reached from the word, or the word itself.  Also returns the counts ``n``,
    ``n_near`` (near words) and ``form_n``.  Null and empty texts have no words, repeated rows count
    each time, and an empty table gives an empty one.
    """
    words = stored(vocabulary(docs), "vocabulary")
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
