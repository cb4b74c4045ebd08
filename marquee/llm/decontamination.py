"""Benchmark passages in training documents, found with suffix arrays over the training text.

Every task turns its documents, a few megabytes at a time, into a shard: the positions of their
words, sorted by the words that follow.  Each suffix of each benchmark item is looked up in the shard
by binary search, which gives all places where its window stands; every match is then extended to
its full length.  Words that no benchmark item holds end a suffix, because no match reaches across
them.  So only positions followed by a full window of benchmark words have to be sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import PUNCTUATION, Words, byte_classes, slices, split_words
from marquee.session import new_work_dir

WINDOW_WORDS = 10
BLOCK_CHARS = 8_000_000
_SLICE_BYTES = 1 << 20


_ITEMS = pa.schema([("name", pa.string()), ("text", pa.string())])


@dataclass
class Benchmark:
    """Items as word codes laid end to end, with every window in them that counts as a leak.

    ``words`` holds the sorted hashes of all item words; a word's code is its place there plus one.
    """

    names: list[str | None]
    words: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @staticmethod
    def build(names: list[str | None], texts: pa.Array) -> Benchmark:
        split = split_words(texts, byte_classes(PUNCTUATION))
        words, codes = np.unique(split.hashes, return_inverse=True)
        lengths = np.diff(split.first)
        sizes = np.minimum(lengths, WINDOW_WORDS)
        windows = np.where(lengths > 0, lengths - sizes + 1, 0)
        items = np.repeat(np.arange(len(names)), windows)
        within = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        return Benchmark(names, words, np.append(codes.astype(np.int64) + 1, 0), split.first[items] + within,
                         sizes[items], items, split.first[1:][items], split.first[:-1][items])

    @staticmethod
    def load(folder: str) -> Benchmark:
        """Build the items stored in a folder on shared storage; a missing folder has none."""
        store, path = fs.FileSystem.from_uri(folder)
        files = [file for file in store.get_file_info(fs.FileSelector(path, allow_not_found=True)) if file.extension == "parquet"]
        tables = [pq.read_table(file.path, filesystem=store, partitioning=None) for file in sorted(files, key=lambda file: file.path)]
        rows = pa.concat_tables([_ITEMS.empty_table(), *tables])
        return Benchmark.build(rows["name"].to_pylist(), rows["text"].combine_chunks())

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of document words; 0 for words that no item holds."""
        places = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[places] == hashes, places + 1, 0)


class SuffixArray:
    """Positions of a shard's words in the order of the window of codes that starts there."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray, vocabulary: int, shortest: int) -> None:
        """``ends``: for each word the end of its document; ``shortest``: of all windows looked up."""
        self.bits = (vocabulary + 1).bit_length()
        self.per_key = 62 // self.bits
        breaks = np.append(np.flatnonzero(codes == 0), len(codes))
        known = np.flatnonzero(codes)
        reach = np.minimum(breaks[np.searchsorted(breaks, known)], ends[known])
        enough = reach - known >= shortest
        known, reach = known[enough], reach[enough]
        self.reach = reach
        window = np.zeros((WINDOW_WORDS, len(known)), np.int64)
        for place in range(WINDOW_WORDS):
            inside = known + place < reach
            window[place, inside] = codes[known[inside] + place]
        keys = self.pack(window)
        order = np.lexsort(keys[::-1])
        self.positions, self.keys = known[order], [key[order] for key in keys]

    def pack(self, window: np.ndarray) -> list[np.ndarray]:
        """Windows of codes (one row per place) as few integers that sort alike."""
        keys = []
        for start in range(0, WINDOW_WORDS, self.per_key):
            key = np.zeros(window.shape[1], np.int64)
            for place in range(start, start + self.per_key):
                key = (key << self.bits) | (window[place] if place < WINDOW_WORDS else 0)
            keys.append(key)
        return keys

    def search(self, windows: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of all windows at once: how many suffixes sort before each (or up to it)."""
        wanted = self.pack(windows)
        low = np.zeros(windows.shape[1], np.int64)
        high = np.full(windows.shape[1], len(self.positions), np.int64)
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(self.positions) - 1)
            before = np.full(len(low), after)
            for key, target in zip(reversed(self.keys), reversed(wanted)):
                before = (key[middle] < target) | ((key[middle] == target) & before)
            low = np.where(open_ & before, middle + 1, low)
            high = np.where(open_ & ~before, middle, high)
        return low


def _matches(codes: np.ndarray, ends: np.ndarray, benchmark: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, length in words and item of every longest verbatim match in a shard."""
    shard = SuffixArray(codes, ends, len(benchmark.words), int(benchmark.sizes.min()))
    places = np.arange(WINDOW_WORDS)[:, None]
    inside = places < benchmark.sizes
    windows = benchmark.codes[np.minimum(benchmark.starts + places, len(benchmark.codes) - 1)]
    above = (1 << shard.bits) - 1
    first = shard.search(np.where(inside, windows, 0), after=False)
    last = shard.search(np.where(inside, windows, above), after=True)
    found = np.maximum(last - first, 0)
    window = np.repeat(np.arange(len(found)), found)
    rank = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
    at, start = shard.positions[rank], benchmark.starts[window]
    # A match that also holds one word earlier belongs to the longer one that starts there.
    earlier = (start > benchmark.firsts[window]) & (at > 0) & (codes[at - 1] == benchmark.codes[start - 1])
    earlier &= ends[at - 1] == ends[at]
    window, at, start = window[~earlier], at[~earlier], start[~earlier]
    length, growing = benchmark.sizes[window].copy(), np.arange(len(window))
    while len(growing):
        here, there = at[growing] + length[growing], start[growing] + length[growing]
        more = (here < ends[at[growing]]) & (there < benchmark.ends[window[growing]])
        more &= codes[np.minimum(here, len(codes) - 1)] == benchmark.codes[np.minimum(there, len(benchmark.codes) - 1)]
        growing = growing[more]
        length[growing] += 1
    return at, length, benchmark.items[window]


def _search_shard(words: Words, benchmark: Benchmark, earlier: list[list[int]]) -> tuple[list, list, list, list, list]:
    """Per document: hit words, spans of hit words, matched items, and the longest match with its place."""
    size, docs = len(words.hashes), len(words.first) - 1
    owner = np.repeat(np.arange(docs), np.diff(words.first))
    edges = np.zeros(size + 1, np.int64)
    for doc, spans in enumerate(earlier):
        for start, end in zip(spans[::2], spans[1::2]):
            edges[words.first[doc] + start] += 1
            edges[words.first[doc] + end] -= 1
    names: list[set[str]] = [set() for _ in range(docs)]
    longest, place = [0] * docs, [None] * docs
    if size and len(benchmark.sizes):
        at, length, item = _matches(benchmark.encode(words.hashes), words.first[1:][owner], benchmark)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + length, -1)
        for doc, start, run, number in zip(owner[at].tolist(), at.tolist(), length.tolist(), item.tolist()):
            if benchmark.names[number] is not None:
                names[doc].add(benchmark.names[number])
            start -= int(words.first[doc])
            if (run, -start) > (longest[doc], -(place[doc] or 0)):
                longest[doc], place[doc] = run, start
    hit = np.cumsum(edges[:-1]) > 0
    totals = np.concatenate([[0], np.cumsum(hit)])
    spans: list[list[int]] = [[] for _ in range(docs)]
    for doc in np.flatnonzero(np.diff(totals[words.first])):
        own = np.diff(np.concatenate([[0], hit[words.first[doc]:words.first[doc + 1]].astype(np.int8), [0]]))
        spans[doc] = np.flatnonzero(own).tolist()
    return np.diff(totals[words.first]).tolist(), spans, [sorted(found) for found in names], longest, place


_FOUND = "n_words long, n_hit long, spans array<long>, items array<string>, longest_match long, longest_at long"


def _search(block: str, last: bool) -> Callable:
    """One pass over the documents; its findings join those of earlier passes."""
    classes = byte_classes(PUNCTUATION)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark.load(block)
        for batch in slices(batches, "text", _SLICE_BYTES):
            words = split_words(batch.column("text"), classes)
            before = {name: batch.column(name).to_pylist() for name in ("spans", "items", "longest_match", "longest_at")}
            hits, spans, items, longest, place = _search_shard(words, benchmark, before["spans"])
            for row, (run_, at) in enumerate(zip(before["longest_match"], before["longest_at"])):
                if run_ > longest[row]:
                    longest[row], place[row] = run_, at
            items = [sorted({*old, *new}) for old, new in zip(before["items"], items)]
            columns = {"doc_id": batch.column("doc_id")} | ({} if last else {"text": batch.column("text")})
            yield pa.record_batch(columns | {
                "n_words": pa.array(np.diff(words.first), pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.int64())), "items": pa.array(items, pa.list_(pa.string())),
                "longest_match": pa.array(longest, pa.int64()), "longest_at": pa.array(place, pa.int64())})

    return run


def _blocks(benchmark: DataFrame) -> list[str]:
    """Write the benchmark in blocks of bounded size and return their folders; each costs one pass over the documents."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where("text is not null")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, math.ceil(chars / BLOCK_CHARS))
    folder = new_work_dir(benchmark.sparkSession, "benchmark-blocks")
    (rows.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(count)).cast("int")).repartition("block")
     .write.partitionBy("block").parquet(folder))
    return [f"{folder}/block={number}" for number in range(count)]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find all text that documents share with benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored.  Words are runs of ASCII letters and digits and of any other characters
    outside ASCII; A-Z are lower-cased.  Ten consecutive words of an item, or a whole shorter item,
    are a leak wherever they stand in a document.

    Returns for each document ``n_words``, ``n_hit`` (words inside leaks), ``spans`` (start and end of
    each run of hit words, in words), ``items`` (ids of the items found, sorted as text),
    ``longest_match`` and ``longest_at`` (length and place of the longest verbatim match).  Null and
    wordless texts give 0 and empty lists, items without words match nothing, an item without an id
    counts as a hit but isn't listed, and repeated items are listed once.  Words are compared by
    64-bit hashes.
    """
    nothing = F.array().cast("array<long>")
    found = docs.select("doc_id", "text", nothing.alias("spans"), F.array().cast("array<string>").alias("items"),
                        F.lit(0).cast("long").alias("longest_match"), F.lit(None).cast("long").alias("longest_at"))
    blocks = _blocks(benchmark)
    for number, block in enumerate(blocks, 1):
        last = number == len(blocks)
        found = found.mapInArrow(_search(block, last), f"doc_id long, {'' if last else 'text string, '}{_FOUND}")
    return found


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the documents that hold benchmark text; all columns of the others stay, without a shuffle."""
    def clean(block: str) -> Callable:
        classes = byte_classes(PUNCTUATION)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Benchmark.load(block)
            for batch in slices(batches, "text", _SLICE_BYTES):
                hits, *_ = _search_shard(split_words(batch.column("text"), classes), items, [[]] * batch.num_rows)
                yield batch.filter(pa.array([hit == 0 for hit in hits], pa.bool_()))

        return run

    for block in _blocks(benchmark):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs
