"""Groups of rows in tasks: large groups in pairs of blocks, and runs of one key in a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Share out each group so that every two of its rows meet in exactly one ``task``.

    A group of up to ``most`` rows is one task.  A larger one is cut into blocks, and each pair of
    blocks is a task; there, only rows of different ``block`` are to be compared, unless ``alone``
    says that the task holds a single block.
    """
    large = rows.groupBy(group).agg(F.count("*").alias("size")).where(F.col("size") > most)
    large = large.select(group, F.ceil(F.col("size") / most).cast("int").alias("blocks"))
    placed = (rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.col("blocks")).cast("int")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return placed.select("*", others).select(
        *rows.columns, "block", (F.col("block") == F.col("other")).alias("alone"),
        F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("task"))


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of a partition sorted by ``key``, as one table for each value of the key."""
    open_run: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if open_run and values[start] != last:
                yield pa.Table.from_batches(open_run)
                open_run = []
            open_run.append(batch.slice(start, end - start))
            last = values[start]
    if open_run:
        yield pa.Table.from_batches(open_run)
