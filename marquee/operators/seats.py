"""Ordered seat accounting per flight, split so that no task holds a whole busy flight.

Requests on one flight must act as if applied one at a time: a reservation takes seats only
while enough remain, so a rejected request leaves seats for a smaller later one.  A running
sum cannot express that.  A flight with few events is one chunk, which starts from the seats it has.
The events of a busy flight are cut into chunks of consecutive ``seq`` values, and every such
chunk is summarised by its transfer table: for each possible number of available seats at the
chunk's start, the number left at its end.  The table's size is bounded by the flight's seat
range, not by the number of requests.

1. per (busy flight, chunk): build the transfer table (vectorized over all start values);
2. per busy flight: walk the chunk tables in order to get each chunk's starting seats (one small
   row per chunk);
3. replay each chunk from its known start and emit each event's outcome; a task runs through many
   chunks in one go, since most flights have few events.

Events are ``take`` (reserve if enough seats remain), ``check`` (would they be enough? none are
taken), ``add`` (seats returned, always applied) and ``observe`` (report the current count only).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000
TAKE, CHECK, ADD, OBSERVE = "take", "check", "add", "observe"

_TABLE_SCHEMA = "flight_id long, chunk long, lo long, hi long, adds long, takes long, table array<long>"
_START_SCHEMA = "flight_id long, chunk long, chunk_start long"
_OUT_SCHEMA = "flight_id long, seq long, request_id string, op string, seats long, accepted boolean, available_after long"


def _transfer(pdf: pd.DataFrame) -> pd.DataFrame:
    """Transfer table of one chunk over the start values where its outcome is not linear.

    Below ``-adds`` no reservation of the chunk can succeed (f(x) = x + adds) and above
    ``takes`` all of them do (f(x) = x - takes + adds), so only the window between, narrowed
    to the flight's possible range, is tabulated; its size is bounded by the chunk itself.
    """
    pdf = pdf.sort_values(["seq", "request_id"], kind="stable")
    ops, seats = pdf["op"].to_numpy(), pdf["seats"].to_numpy()
    adds, takes = int(seats[ops == ADD].sum()), int(seats[ops == TAKE].sum())
    lo = max(int(pdf["lo"].iloc[0]), -adds)
    hi = max(lo, min(int(pdf["hi"].iloc[0]), takes))
    xs = np.arange(lo, hi + 1, dtype=np.int64)
    for op, seats in zip(pdf["op"].to_numpy(), pdf["seats"].to_numpy()):
        if op == TAKE:
            xs = np.where(xs >= seats, xs - seats, xs)
        elif op == ADD:
            xs = xs + seats
    return pd.DataFrame({"flight_id": [pdf["flight_id"].iloc[0]], "chunk": [pdf["chunk"].iloc[0]],
                         "lo": [lo], "hi": [hi], "adds": [adds], "takes": [takes], "table": [xs]})


def _chunk_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("chunk")
    x = int(pdf["start"].iloc[0])
    starts = []
    for lo, hi, adds, takes, table in zip(pdf["lo"].to_numpy(), pdf["hi"].to_numpy(), pdf["adds"].to_numpy(),
                                          pdf["takes"].to_numpy(), pdf["table"].to_numpy()):
        starts.append(x)
        if x < lo:
            x += int(adds)
        elif x > hi:
            x += int(adds) - int(takes)
        else:
            x = int(table[x - int(lo)])
    return pd.DataFrame({"flight_id": pdf["flight_id"].to_numpy(), "chunk": pdf["chunk"].to_numpy(),
                         "chunk_start": starts})


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of the events of whole chunks, sorted by flight and chunk and then in the order to apply them."""
    chunk, x = None, 0
    for batch in batches:
        accepted, after = [], []
        columns = (batch[name].to_pylist() for name in ("flight_id", "chunk", "chunk_start", "op", "seats"))
        for flight_id, number, start, op, seats in zip(*columns):
            if (flight_id, number) != chunk:
                chunk, x = (flight_id, number), start
            ok = None
            if op in (TAKE, CHECK):
                ok = x >= seats
                if ok and op == TAKE:
                    x -= seats
            elif op == ADD:
                x += seats
            accepted.append(ok)
            after.append(x)
        kept = batch.select(["flight_id", "seq", "request_id", "op", "seats"])
        yield pa.record_batch([*kept.columns, pa.array(accepted, pa.bool_()), pa.array(after, pa.int64())],
                              [*kept.schema.names, "accepted", "available_after"])


def seat_fold(events: DataFrame, start: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Apply seat events in ``seq`` order per flight.

    ``events``: flight_id, seq, request_id, op, seats.  ``start``: flight_id, available.
    Returns every event with ``accepted`` (for takes and checks) and ``available_after``.
    """
    ev = events.select(F.col("flight_id").cast("long"), F.col("seq").cast("long"), "request_id", "op", F.col("seats").cast("long"))
    bounds = (ev.groupBy("flight_id").agg(F.sum(F.when(F.col("op") == ADD, F.col("seats")).otherwise(0)).alias("_adds"),
                                          (F.count("*") > chunk_size).alias("busy"))
              .join(start.select(F.col("flight_id").cast("long"), F.col("available").cast("long").alias("start")),
                    "flight_id")
              .select("flight_id", "start", "busy", F.least(F.col("start"), F.lit(0)).alias("lo"),
                      (F.greatest(F.col("start"), F.lit(0)) + F.col("_adds")).alias("hi")))
    ev = ev.join(bounds, "flight_id").withColumn(
        "chunk", F.when(F.col("busy"), F.floor(F.col("seq") / F.lit(chunk_size)).cast("long")).otherwise(F.lit(0)))
    tables = ev.where("busy").drop("busy").groupBy("flight_id", "chunk").applyInPandas(_transfer, _TABLE_SCHEMA)
    starts = (tables.join(bounds.select("flight_id", "start"), "flight_id")
              .groupBy("flight_id").applyInPandas(_chunk_starts, _START_SCHEMA))
    ready = ev.join(starts, ["flight_id", "chunk"], "left").select(
        "flight_id", "chunk", "seq", "request_id", "op", "seats", F.coalesce("chunk_start", "start").alias("chunk_start"))
    return (ready.repartition("flight_id", "chunk").sortWithinPartitions("flight_id", "chunk", "seq", "request_id")
            .mapInArrow(_replay, _OUT_SCHEMA))
