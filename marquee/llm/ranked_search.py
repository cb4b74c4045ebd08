"""Ranked search for many items at once, pipelined through the owners of their terms.

Terms belong to ``OWNERS`` owners, each with about as many postings, the rarest terms first.  An
item travels as a bundle through all owners, one after the other.  Each owner adds the integer
contributions of its terms to the document scores that the bundle carries.  Bundles and postings are
cut into slices of documents, so a common term is never in one task.

A bundle only carries documents that can still reach the best ``TOP`` of its slice: every owner knows
how much the later ones can add at most.  Others are dropped without changing the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.llm.words import PUNCTUATION, byte_classes, slices, split_words
from marquee.sources.tables import stored

TOP = 10
OWNERS = 4
SLICE_POSTINGS = 1_000_000
ITEMS_TOGETHER = 512
# No term adds more than its weight times this, however often it occurs.
MOST_PER_WEIGHT = 1_000_000
_SLICE_BYTES = 1 << 20
# Stands for the document as a whole among its terms: it occurs once for each of them.
_ANY_TERM = 0

_BUNDLE = {"slice": "int", "block": "int", "item_id": None, "owners": "array<int>", "terms": "array<long>",
           "weights": "array<long>", "documents": "array<long>", "doc_ids": "array<long>", "scores": "array<long>"}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its number of terms and, for each distinct term, the hash and the occurrences."""
    classes = byte_classes(PUNCTUATION)
    for batch in slices(batches, "text", _SLICE_BYTES):
        words = split_words(batch.column("text"), classes)
        sizes = np.diff(words.first)
        text = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((words.hashes, text))
        hashes, text = words.hashes[order], text[order]
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(fresh)
        counts = np.diff(np.append(starts, len(hashes)))
        # The document itself comes first, with all its terms.
        first = np.searchsorted(text[starts], np.arange(len(sizes) + 1))
        some = np.flatnonzero(sizes)
        terms = np.insert(hashes[starts].view(np.int64), first[some], _ANY_TERM)
        counts = np.insert(counts, first[some], sizes[some])
        ends = first + np.concatenate([[0], np.cumsum(sizes > 0)])
        postings = pa.StructArray.from_arrays([pa.array(terms), pa.array(counts, pa.int64())], ["term", "tf"])
        yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()),
                               pa.ListArray.from_arrays(pa.array(ends, pa.int32()), postings)],
                              [batch.schema.names[0], "n", "postings"])


def _terms(texts: DataFrame, key: str) -> DataFrame:
    kind = texts.schema[key].dataType.simpleString()
    found = texts.select(key, "text").mapInArrow(
        _term_counts, f"{key} {kind}, n long, postings array<struct<term: long, tf: long>>")
    return found.withColumn("document", F.monotonically_increasing_id()).select(
        key, "document", "n", F.inline("postings"))


def _weighted(matched: DataFrame) -> tuple[DataFrame, int, int, int]:
    """Weight and owner of every term; number of documents, of all their terms, and of postings."""
    counts = stored(matched.groupBy("term").agg(F.count("*").alias("df"), F.sum("tf").alias("total")), "terms")
    total = counts.where(F.col("term") == _ANY_TERM).first()
    documents, length = (total.df, total.total) if total else (0, 0)
    terms = counts.where(F.col("term") != _ANY_TERM)
    shares = [share / OWNERS for share in range(1, OWNERS)]
    # Document frequencies that split the postings into equal shares.
    bounds, postings = terms.agg(F.percentile("df", F.lit(shares), F.col("df")), F.sum("df")).first()
    owner = reduce(lambda left, right: left + right, [(F.col("df") > bound).cast("int") for bound in bounds or []], F.lit(0))
    weight = F.floor(1000 * F.log((2 * documents + 2) / (2 * F.col("df") + 1)))
    return terms.select("term", weight.alias("weight"), owner.alias("owner")), documents, length, postings or 0


def _bundles(items: DataFrame, terms: DataFrame, slice_count: int, blocks: int) -> DataFrame:
    """One bundle per item and slice of documents, without scores yet; items fall into blocks."""
    lists = F.sort_array(F.collect_list(F.struct("owner", "term", "weight")))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    none = F.array().cast("array<long>")
    return (items.join(terms, "term").groupBy("item_id").agg(lists.alias("lists"))
            .select(F.explode(F.sequence(F.lit(0), F.lit(slice_count - 1))).alias("slice"), block.alias("block"), "item_id",
                    "lists.owner", "lists.term", "lists.weight", none, none, none)
            .toDF(*_BUNDLE))


class _Postings:
    """Postings of one owner in one slice, by term, with documents as places in ``documents``."""

    def __init__(self, rows: pa.Table, bundles: pa.Table) -> None:
        order = np.argsort(rows.column("term").to_numpy(), kind="stable")
        self.terms = rows.column("term").to_numpy()[order]
        self.points = rows.column("points").to_numpy()[order]
        carried = bundles.column("documents").combine_chunks().flatten().to_numpy()
        documents = np.concatenate([rows.column("document").to_numpy()[order], carried])
        doc_ids = np.concatenate([rows.column("doc_id").to_numpy()[order],
                                  bundles.column("doc_ids").combine_chunks().flatten().to_numpy()])
        self.documents, first, places = np.unique(documents, return_index=True, return_inverse=True)
        self.doc_ids = doc_ids[first]
        self.places, self.carried = places[:len(order)], places[len(order):]

    def add(self, terms: np.ndarray, carried: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Score per document: what the bundle carries plus what these terms contribute."""
        total = np.zeros(len(self.documents), np.int64)
        total[carried] = scores
        for start, end in zip(np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")):
            total[self.places[start:end]] += self.points[start:end]
        return total


def _best(total: np.ndarray, ahead: int) -> np.ndarray:
    """Documents that can still be among the best, if later owners add at most ``ahead``."""
    some = np.flatnonzero(total)
    if len(some) <= TOP:
        return some
    least = np.partition(total[some], -TOP)[-TOP]
    return some[total[some] + ahead >= least]


def _visit(owner: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The work of one owner on all bundles of a slice."""
    def run(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(bundles):
            return bundles
        index = _Postings(postings, bundles)
        done: list[tuple] = []
        at = 0
        for row in bundles.select(["owners", "terms", "weights", "scores"]).to_pylist():
            owners, weights = np.array(row["owners"]), np.array(row["weights"])
            carried = index.carried[at:at + len(row["scores"])]
            at += len(carried)
            total = index.add(np.array(row["terms"])[owners == owner], carried, np.array(row["scores"], np.int64))
            best = _best(total, int(weights[owners > owner].sum()) * MOST_PER_WEIGHT)
            done.append((index.documents[best], index.doc_ids[best], total[best]))
        for name, column in zip(("documents", "doc_ids", "scores"), zip(*done)):
            place = bundles.schema.get_field_index(name)
            bundles = bundles.set_column(place, name, pa.array(column, pa.list_(pa.int64())))
        return bundles
    return run


def ranked_search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``TOP`` documents that match each item's text best.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored.  Terms are runs of letters and digits (all non-ASCII characters included) with A-Z
    lower-cased.  A term weighs more the fewer documents hold it, and adds more the more often it
    occurs and the shorter the document is; all scores are integers.  Returns ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; equal scores rank by ``doc_id``, and documents without a common
    term have no row.  Null and empty texts have no terms.  Documents with the same ``doc_id`` are
    ranked one by one; items with the same ``item_id`` (also null) are one item with all their
    terms.  Empty tables give an empty result.  Terms are compared by 64-bit hashes.
    """
    wanted = stored(_terms(items, "item_id").select("item_id", "term").distinct(), "item-terms")
    matched = stored(_terms(docs, "doc_id").join(wanted.select("term").distinct(), "term"), "postings")
    terms, documents, length, postings = _weighted(matched)
    slice_count = max(1, -(-postings // SLICE_POSTINGS))
    blocks = max(1, -(-wanted.select("item_id").distinct().count() // ITEMS_TOGETHER))
    adjusted = 10 + F.expr(f"(90 * n * {documents}L) div {max(length, 1)}L")
    points = matched.join(terms, "term").withColumn("size", adjusted).select(
        F.pmod(F.xxhash64("document"), F.lit(slice_count)).cast("int").alias("slice"), "owner", "term", "document", "doc_id",
        F.expr("weight * ((1000000000L * tf) div (1000 * tf + 8 * size))").alias("points"))
    bundles = _bundles(wanted, terms, slice_count, blocks)
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    kinds = {**_BUNDLE, "item_id": wanted.schema["item_id"].dataType.simpleString()}
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    for owner in range(OWNERS):
        own = points.where(F.col("owner") == owner).drop("owner").select("*", every_block)
        bundles = (bundles.groupBy("slice", "block").cogroup(own.groupBy("slice", "block"))
                   .applyInArrow(_visit(owner), schema))
    found = bundles.select("item_id", F.inline(F.arrays_zip("doc_ids", "scores")))
    order = Window.partitionBy("item_id").orderBy(F.desc("scores"), "doc_ids")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
            .select("item_id", "rank", F.col("doc_ids").alias("doc_id"), F.col("scores").alias("score")))
