"""Running totals of earlier rows per key, split so that a hot key is not one window partition.

``sum/max of value over rows of the same key with a smaller order`` is computed in two levels:
rows are cut into chunks of consecutive order values; a window inside each (key, chunk) gives
the part from the same chunk, and a window over the per-chunk totals of the key (one row per
chunk) gives the part from earlier chunks.  Both windows hold bounded partitions.  Several
totals over the same key are computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def prefix_totals(df: DataFrame, keys: list[str], order: str, specs: list[tuple[str, str, str]],
                  chunk_size: int = DEFAULT_CHUNK, tie: str | None = None) -> DataFrame:
    """Add, for each ``(value, out, how)`` in ``specs``, ``out`` = sum, max or min of ``value`` over
    rows with the same ``keys`` and a smaller ``order`` (ties broken by ``tie``); NULL when
    there is no such row."""
    aggs = {"sum": F.sum, "max": F.max, "min": F.min}
    ordering = [order] + ([tie] if tie else [])
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_size)).cast("long"))
    totals = chunked.groupBy(*keys, "_chunk").agg(
        *[aggs[how](value).alias(f"_t_{out}") for value, out, how in specs])
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before_chunk = totals.select(*keys, "_chunk", *[
        aggs[how](f"_t_{out}").over(across).alias(f"_b_{out}") for value, out, how in specs])
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    within = chunked.select("*", *[aggs[how](value).over(inside).alias(f"_w_{out}") for value, out, how in specs])
    combined = within.join(before_chunk, keys + ["_chunk"], "left")
    outs = {}
    for value, out, how in specs:
        w, b = F.col(f"_w_{out}"), F.col(f"_b_{out}")
        if how == "sum":
            outs[out] = F.when(w.isNull() & b.isNull(), F.lit(None)).otherwise(
                F.coalesce(w, F.lit(0)) + F.coalesce(b, F.lit(0)))
        elif how == "max":
            outs[out] = F.greatest(w, b)
        else:
            outs[out] = F.least(w, b)
    drop = ["_chunk"] + [f"_w_{o}" for _, o, _ in specs] + [f"_b_{o}" for _, o, _ in specs]
    return combined.withColumns(outs).drop(*drop)


def prefix_before(df: DataFrame, keys: list[str], order: str, value: str, out: str, how: str = "sum",
                  chunk_size: int = DEFAULT_CHUNK, tie: str | None = None) -> DataFrame:
    """One running total; see ``prefix_totals``."""
    return prefix_totals(df, keys, order, [(value, out, how)], chunk_size, tie)
