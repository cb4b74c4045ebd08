"""Near-duplicate embeddings: hashing by quantised random projections, then exact cosines.

A normalised vector is projected on random directions, and each projection is cut into steps of
``STEP``.  The steps of several projections together name a bucket.  Similar vectors fall into one
bucket with a known chance (p-stable hashing), so several such tables find nearly all of them.  The
number of projections grows with the logarithm of the number of vectors, which keeps unrelated
vectors apart, and the number of tables follows from the chance to miss a pair.

Vectors of a bucket are compared by their cosine.  A pair that meets in several tables counts in the
first one only.  Tasks emit link counts and a group number per vector, never the pairs themselves.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.llm.tables import in_block_pairs, key_runs
from marquee.sources.tables import stored

SIMILARITY = 0.98
STEP = 2.0
MISSED = 1e-4
BLOCK_VECTORS = 2048
_ROWS_AT_ONCE = 512


def _same_step(distance: float) -> float:
    """Chance that two points at this distance fall into one step of a random projection."""
    ratio = STEP / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


@dataclass
class Hashing:
    """How many projections make a bucket, and how many tables of buckets there are."""

    projections: int
    tables: int

    @staticmethod
    def plan(vectors: int) -> Hashing:
        """About one unrelated vector in a bucket; a pair at the threshold is missed with chance ``MISSED``."""
        projections = max(1, math.ceil(math.log(max(vectors, 2)) / -math.log(_same_step(math.sqrt(2)))))
        found = _same_step(math.sqrt(2 - 2 * SIMILARITY)) ** projections
        return Hashing(projections, math.ceil(math.log(MISSED) / math.log1p(-found)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector and table the 32-bit name of its bucket."""
        random = np.random.default_rng(vectors.shape[1])
        directions = random.standard_normal((vectors.shape[1], self.tables * self.projections))
        shifts = random.uniform(0, STEP, self.tables * self.projections)
        steps = np.floor((vectors @ directions + shifts) / STEP).astype(np.int64).astype(np.uint64)
        factors = random.integers(1, 1 << 63, self.projections, np.uint64) | np.uint64(1)
        mixed = (steps.reshape(len(vectors), self.tables, self.projections) * factors).sum(axis=2, dtype=np.uint64)
        return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _vector(values: list | None) -> np.ndarray | None:
    """The vector in double precision, or none if it has no direction."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    return vector if np.isfinite(vector).all() and vector.any() else None


def _hashed(hashing: Hashing) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [_vector(values) if label is not None else None for values, label in
                       zip(batch.column("embedding").to_pylist(), batch.column("label").to_pylist())]
            marks = [vector if vector is None else hashlib.blake2b(vector.tobytes(), digest_size=16).digest()
                     for vector in vectors]
            buckets: list = [None] * len(vectors)
            for size in {len(vector) for vector in vectors if vector is not None}:
                rows = [row for row, vector in enumerate(vectors) if vector is not None and len(vector) == size]
                block = np.array([vectors[row] for row in rows])
                block /= np.abs(block).max(axis=1, keepdims=True)
                for row, names in zip(rows, hashing.buckets(block / _lengths(block))):
                    buckets[row] = names
            yield pa.record_batch([*batch.columns, pa.array(marks, pa.binary()), pa.array(buckets, pa.list_(pa.int32()))],
                                  [*batch.schema.names, "mark", "buckets"])
    return run


def _together(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over links, given as a symmetric matrix."""
    reached = np.arange(len(linked))
    while True:
        lowest = np.array([reached[row].min(initial=len(linked)) for row in linked])
        after = np.minimum(reached, lowest)
        after = np.minimum(after, after[after])
        if (after == reached).all():
            return reached
        reached = after


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows of a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _linked(task: pa.Table) -> np.ndarray:
    """Which vectors of a task are similar and meet in no earlier table."""
    vectors = _matrix(task.column("embedding")).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= _lengths(vectors)
    buckets = _matrix(task.column("buckets"))
    table = task.column("table")[0].as_py()
    block, alone = task.column("block").to_numpy(), task.column("alone")[0].as_py()
    linked = np.zeros((len(vectors), len(vectors)), bool)
    for start in range(0, len(vectors), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        similar = vectors[rows] @ vectors.T >= SIMILARITY
        similar &= buckets[rows, None, table] == buckets[None, :, table]
        for earlier in range(table):
            similar &= buckets[rows, None, earlier] != buckets[None, :, earlier]
        if not alone:
            similar &= block[rows, None] != block[None, :]
        linked[rows] = similar
    # Rounding must not link one side only, and no vector links with itself.
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector of a task with links: how many vectors it is linked to, and one of its group."""
    for task in key_runs(batches, "task"):
        linked = _linked(task)
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            continue
        node, weight = task.column("node").to_numpy(), task.column("weight").to_numpy()
        yield pa.record_batch([pa.array(node[some]), pa.array(linked[some] @ weight),
                               pa.array(node[_together(linked)[some]])], ["node", "links", "leader"])


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``(node, table, bucket)`` for buckets of several vectors; of buckets with the same vectors, the first."""
    places = classes.select("node", "label", F.size("embedding").alias("size"), F.posexplode("buckets").alias("table", "name"))
    places = places.select("node", "table", F.xxhash64("label", "size", "table", "name").alias("bucket"))
    members = F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members")
    shared = (places.groupBy("table", "bucket").agg(F.count("*").alias("found"), members).where("found > 1")
              .groupBy("found", "members").agg(F.min(F.struct("table", "bucket")).alias("kept")).select("kept.*"))
    return places.join(shared, ["table", "bucket"])


def _grouped(classes: DataFrame) -> DataFrame:
    """For each distinct vector its links to all rows, its own copies included, and its component."""
    work = in_block_pairs(_shared_buckets(classes), "bucket", BLOCK_VECTORS).join(
        classes.select("node", "weight", "buckets", "embedding"), "node")
    found = stored(work.repartition("task").sortWithinPartitions("task").mapInArrow(
        _links, "node long, links long, leader long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("leader").alias("b")))
    placed = (classes.select("label", "mark", "node", "first_id", "weight")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (placed.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
            .join(smallest, "component")
            .select("label", "mark", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))


def near_vectors(rows: DataFrame) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.98, and group them.

    ``rows`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are
    ignored.  Returns for each row ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` reached over links) and ``kept`` (whether it is that one).  Null labels and
    vectors that are null, empty, zero or hold null or non-finite numbers link with nothing, nor do
    vectors of different length.  Equal vectors are compared once and count each time; rows that
    repeat a ``vec_id`` are vectors of their own.  An empty table gives an empty one.
    """
    rows = rows.select("vec_id", "embedding", "label")
    hashing = Hashing.plan(rows.count())
    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    hashed = stored(rows.mapInArrow(_hashed(hashing), f"{types}, mark binary, buckets array<int>"), "hashed-vectors")
    classes = stored(hashed.where("mark is not null").groupBy("label", "mark").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight"), F.first("buckets").alias("buckets"),
        F.first("embedding").alias("embedding")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    component = F.coalesce("component_id", "vec_id")
    return hashed.select("vec_id", "label", "mark").join(_grouped(classes), ["label", "mark"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
