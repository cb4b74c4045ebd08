"""Near-duplicate documents: bottom-k sketches find candidates, full shingle sets decide.

1. Every text becomes its set of five-word shingles, hashed by one function.  The smallest
   ``SKETCH`` hashes are its sketch.  Texts with equal sets form one class with one representative.
2. Inverted lists of retained hashes show which representatives overlap.  A linked pair shares at
   least ``OVERLAP`` retained hashes (missing this has a chance below one in a million), so each
   representative enters only the lists of its rarest hashes: two texts that share a common passage
   and little else never meet.
3. Within each list the overlaps of the members' sketches are counted.  Texts with enough overlap form a
   family; ordinary phrases that many unlike texts share join nobody.
4. Inside a family, the sketch of the union of two texts estimates their similarity, and the full sets
   confirm it.  Only links that connect something new are kept, so a family of thousands of copies never
   becomes millions of pairs.
5. Families too large for one task are compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import in_block_pairs, key_runs
from marquee.llm.words import WHITE_SPACE, byte_classes, shingle_hashes, slices, split_words
from marquee.operators.components import connected_components
from marquee.sources.tables import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH = 64
OVERLAP = 28
BLOCK_SHINGLES = 2_000_000
BLOCK_SKETCHES = 2048
_SLICE_BYTES = 1 << 20


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and its sorted distinct shingle hashes."""
    classes = byte_classes(WHITE_SPACE)
    for batch in slices(batches, "text", _SLICE_BYTES):
        words = split_words(batch.column("text"), classes)
        for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), words.first, words.first[1:]):
            yield doc_id, np.unique(shingle_hashes(words.hashes[start:end], SHINGLE_WORDS))


def _in_chunks(rows: Iterator[tuple], names: list[str], types: list[pa.DataType],
               most: int = 2000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield _batch(held, names, types)
            held = []
    if held:
        yield _batch(held, names, types)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None,
             _signed(found[:SKETCH])) for doc_id, found in _shingle_sets(batches))
    return _in_chunks(rows, ["doc_id", "n_shingles", "set_id", "sketch"],
                      [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((doc_id, _signed(found)) for doc_id, found in _shingle_sets(batches))
    return _in_chunks(rows, ["doc_id", "shingles"], [pa.int64(), pa.list_(pa.int64())], 200)


def _rare_lists(representatives: DataFrame) -> DataFrame:
    """``(value, doc_id)``: the inverted lists that each representative has to enter.

    Of a sketch of s hashes, a linked text shares at least ``OVERLAP`` * s / ``SKETCH``, so it also
    shares one of the rest plus one.  The rarest are taken; hashes found nowhere else lead to nobody.
    """
    postings = representatives.select("doc_id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    common = postings.groupBy("value").agg(F.count("*").alias("found")).where("found > 1")
    ranked = (postings.join(common, "value").groupBy("doc_id", "size")
              .agg(F.sort_array(F.collect_list(F.struct("found", "value"))).alias("lists")))
    # Hashes without company are the rarest of all and use up their share of the places.
    places = (F.size("lists") - F.floor(F.col("size") * OVERLAP / SKETCH) + 1).cast("int")
    places = F.least(F.size("lists"), F.greatest(F.lit(0), places))
    return (ranked.select("doc_id", F.explode(F.slice("lists", F.lit(1), places)).alias("list"))
            .select("list.value", "doc_id"))


def _families(representatives: DataFrame) -> DataFrame:
    """``(doc_id, family)`` for representatives whose sketches overlap enough, directly or in steps."""
    lists = stored(_rare_lists(representatives), "inverted-lists")
    # Lists with the same members would only repeat each other's work.
    members = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("members")
    kept = (lists.groupBy("value").agg(F.count("*").alias("size"), members).where("size > 1")
            .groupBy("size", "members").agg(F.min("value").alias("value")).select("value"))
    # Two bytes of a hash are enough to count overlaps: chance only adds to them.
    marks = representatives.select("doc_id", F.transform(
        "sketch", lambda value: (value.bitwiseAND(0xFFFF) - 0x8000).cast("short")).alias("marks"))
    work = in_block_pairs(lists.join(kept, "value"), "value", BLOCK_SKETCHES).select("task", "doc_id").join(marks, "doc_id")
    links = work.repartition("task").sortWithinPartitions("task", "doc_id").mapInArrow(_overlap_links, "a long, b long")
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def _overlap_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = np.zeros(1 << 16, np.int64)
    pairs = (pair for task in key_runs(batches, "task") for pair in _overlapping(task, held))
    return _in_chunks(pairs, ["a", "b"], [pa.int64(), pa.int64()])


def _overlapping(task: pa.Table, held: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the texts of a task whose sketches overlap enough; ``held`` has a zero for each mark."""
    lists = task.column("marks").combine_chunks()
    marks = lists.flatten().to_numpy().view(np.uint16)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(sizes)])

    def near(row: int, others: np.ndarray) -> np.ndarray:
        own = marks[first[row]:first[row + 1]]
        held[own] = 1
        shared = np.add.reduceat(held[marks], first[:-1])[others]
        held[own] = 0
        return others[shared * SKETCH >= OVERLAP * np.minimum(sizes[others], sizes[row])]

    return _spanning_links(task.column("doc_id").to_numpy(), near)


class _Sets:
    """Shingle sets laid end to end, compared with one set at a time."""

    def __init__(self, column: pa.ChunkedArray) -> None:
        lists = column.combine_chunks()
        self.values = lists.flatten().to_numpy().view(np.uint64)
        self.first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
        self.sizes = np.diff(self.first)

    def one(self, row: int) -> np.ndarray:
        return self.values[self.first[row]:self.first[row + 1]]

    def sketches(self) -> tuple[np.ndarray, np.ndarray]:
        """All sketches end to end, and where each begins."""
        sizes = np.minimum(self.sizes, SKETCH)
        first = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(first[-1]) - np.repeat(first[:-1], sizes) + np.repeat(self.first[:-1], sizes)
        return self.values[places], first

    def shared(self, rows: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many shingles of ``other`` each of the rows' sets holds."""
        sizes = self.sizes[rows]
        first = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(first[-1]) - np.repeat(first[:-1], sizes) + np.repeat(self.first[rows], sizes)
        return np.add.reduceat(_among(self.values[places], other), first[:-1])


def _among(values: np.ndarray, sorted_set: np.ndarray) -> np.ndarray:
    places = np.minimum(np.searchsorted(sorted_set, values), len(sorted_set) - 1)
    return (sorted_set[places] == values).astype(np.int64)


def _spanning_links(ids: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all texts of a task which ``near`` finds linked, directly or in steps.

    ``near(row, others)`` returns those of the other rows that are linked to a row.  Texts of the group that
    is largest so far need no row of their own: every pair with a text outside the group is compared from
    the other side.
    """
    group = np.arange(len(ids))
    done = np.zeros(len(ids), bool)
    while True:
        counts = np.bincount(group, minlength=len(ids))
        largest = int(counts.argmax())
        # A single largest group of one text says nothing yet: start with any text.
        waiting = np.flatnonzero(~done & ((group != largest) | (counts[largest] == 1)))
        if not len(waiting):
            return
        row = int(waiting[0])
        done[row] = True
        for other in near(row, np.flatnonzero(group != group[row])):
            if group[other] != group[row]:
                group[group == group[other]] = group[row]
                yield int(ids[row]), int(ids[other])


def _links(family: pa.Table) -> Iterator[tuple[int, int]]:
    """Links that connect the linked texts of a family, or of two of its blocks, with each other."""
    sets = _Sets(family.column("shingles"))
    retained, first = sets.sketches()

    def near(row: int, others: np.ndarray) -> np.ndarray:
        own = sets.one(row)
        others = others[100 * np.minimum(sets.sizes[others], len(own)) >= SIMILARITY_PERCENT * np.maximum(sets.sizes[others], len(own))]
        if len(others):
            others = others[_estimates(retained, first, others, own[:SKETCH])]
        if not len(others):
            return others
        both = sets.shared(others, own)
        return others[100 * both >= SIMILARITY_PERCENT * (sets.sizes[others] + len(own) - both)]

    return _spanning_links(family.column("doc_id").to_numpy(), near)


def _estimates(retained: np.ndarray, first: np.ndarray, rows: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which rows may be linked, by the sketch of each union: its hashes that both texts retain."""
    sizes = first[rows + 1] - first[rows]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes) + np.repeat(first[rows], sizes)
    shared = np.add.reduceat(_among(retained[places], own), starts[:-1])
    return shared * SKETCH >= OVERLAP * np.minimum(sizes, len(own))


def _family_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = (pair for family in key_runs(batches, "task") for pair in _links(family))
    return _in_chunks(pairs, ["a", "b"], [pa.int64(), pa.int64()])


def _confirmed_links(texts: DataFrame, families: DataFrame, sizes: DataFrame) -> DataFrame:
    """Links inside families; each pair of a family's blocks is one unit of work."""
    parts = (families.join(sizes, "doc_id").groupBy("family")
             .agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    placed = (families.join(parts, "family")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")))
    sets = texts.join(placed.select("doc_id"), "doc_id", "left_semi").mapInArrow(
        _full_sets, "doc_id long, shingles array<long>")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("family", F.least("block", other), F.greatest("block", other)))
    work = sets.join(placed.select("doc_id", F.explode(pairs).alias("task")), "doc_id")
    return (work.repartition("task").sortWithinPartitions("task", "doc_id")
            .mapInArrow(_family_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are at least 75 % alike (Jaccard).

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  Words are separated
    by ASCII white space, A-Z are lower-cased, and a text with fewer than five words counts as one
    shingle.  Returns for each document ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that it reaches over links) and ``kept`` (whether it is that document).  Null and wordless
    texts have no shingles and stand alone; repeated texts share a component; an empty table gives
    an empty one.  Shingles are compared by 64-bit hashes.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, set_id binary, sketch array<long>"), "sketches")
    classes = sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    representatives = sketches.join(classes.select("doc_id"), "doc_id", "left_semi")
    families = stored(_families(representatives), "families")
    links = _confirmed_links(texts, families, sketches.select("doc_id", "n_shingles"))
    groups = connected_components(links)
    reached = (classes.join(groups, F.col("doc_id") == F.col("node"), "left")
               .select("set_id", F.coalesce("component", "doc_id").alias("reached")))
    component = F.coalesce("reached", "doc_id")
    return (sketches.join(reached, "set_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each near-duplicate component, with all its columns."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
