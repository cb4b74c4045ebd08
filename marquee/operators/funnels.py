"""How far viewings get through a sequence of steps, such as start, pause, resume, finish."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.checks import is_blank

STEPS = ("VIEW_STARTED", "VIEW_PAUSED", "VIEW_RESUMED", "VIEW_FINISHED")
VIEWING = ("user_id", "session_id", "movie_id")
LIMIT_MS = 3_600_000
# A chunk holds each step at most once a millisecond, so it fits a row however busy its viewing is.
CHUNK_MS = 60_000
EARLIEST_MS = -2**63


def _within(start: Column, at: Column, limit: int) -> Column:
    """Whether ``at`` is known and at most ``limit`` after ``start``, without overflow at the earliest times."""
    return at.isNotNull() & (start >= F.greatest(at, F.lit(EARLIEST_MS + limit)) - limit)


def _after_event(state: Column, event: Column, steps: int, limit: int) -> Column:
    """Let one event advance a chunk's matches.

    ``own_j`` is the latest start of a match that begins in the chunk and has reached step j.  ``from_i_j`` is
    the earliest time at which a match that came with step i has reached step j.
    """
    at, fields = event["at"], []
    for j in range(steps):
        here = event["steps_left"] == steps - 1 - j
        advanced = at if j == 0 else F.when(_within(state[f"own_{j - 1}"], at, limit), F.greatest(state[f"own_{j}"], state[f"own_{j - 1}"]))
        fields.append(F.when(here, F.coalesce(advanced, state[f"own_{j}"])).otherwise(state[f"own_{j}"]).alias(f"own_{j}"))
        for i in range(j):
            name = f"from_{i}_{j}"
            reached = at if i == j - 1 else F.when(state[f"from_{i}_{j - 1}"].isNotNull(), at)
            fields.append(F.when(here, F.coalesce(state[name], reached)).otherwise(state[name]).alias(name))
    return F.struct(*fields)


def _after_chunk(state: Column, chunk: Column, steps: int, limit: int) -> Column:
    """Latest start of a match per step reached, after one more chunk of the viewing."""
    fields = []
    for j in range(steps):
        carried = [F.when(_within(state[f"own_{i}"], chunk[f"from_{i}_{j}"], limit), state[f"own_{i}"]) for i in range(j)]
        latest = [state[f"own_{j}"], chunk[f"own_{j}"], *carried]
        fields.append(F.greatest(*latest).alias(f"own_{j}"))
    return F.struct(*fields)


def viewing_depths(decoded: DataFrame, steps: tuple[str, ...] = STEPS, limit: int = LIMIT_MS) -> DataFrame:
    """Per viewing with a first step, how many steps it got through.

    A viewing is all events of one user, session and movie; events that lack one of the three belong to none.
    The steps, all of different types, must follow each other at greater times, other events may lie between,
    and the last must come within ``limit`` milliseconds of the first; any first step may begin the match.
    Viewings are folded in chunks of a minute, each reduced to a few numbers, and repeated events change nothing.
    """
    none = F.lit(None).cast("long")
    owns = [f"own_{j}" for j in range(len(steps))]
    pairs = [f"from_{i}_{j}" for j in range(len(steps)) for i in range(j)]
    # Events of one time are folded from the last step to the first, so that none follows another.
    steps_left = len(steps) - F.array_position(F.array(*map(F.lit, steps)), F.col("event_type"))
    wanted = F.col("event_type").isin(*steps)
    for name in VIEWING:
        wanted &= ~is_blank(F.col(name))
    points = (decoded.where(wanted).select(*VIEWING, F.col("timestamp_ms").alias("at"), steps_left.alias("steps_left"))
              .withColumn("chunk", F.expr(f"at div {CHUNK_MS}")).distinct())
    empty = F.struct(*[none.alias(name) for j in range(len(steps)) for name in [f"own_{j}"] + [f"from_{i}_{j}" for i in range(j)]])
    chunks = points.groupBy(*VIEWING, "chunk").agg(F.sort_array(F.collect_list(F.struct("at", "steps_left"))).alias("events"))
    chunks = chunks.withColumn("chunk_state", F.aggregate("events", empty, lambda s, e: _after_event(s, e, len(steps), limit)))
    viewings = chunks.groupBy(*VIEWING).agg(
        F.sort_array(F.collect_list(F.struct("chunk", *[f"chunk_state.{name}" for name in owns + pairs]))).alias("chunks"))
    reached = F.aggregate("chunks", F.struct(*[none.alias(name) for name in owns]), lambda s, c: _after_chunk(s, c, len(steps), limit))
    return (viewings.withColumn("reached", reached)
            .select(*VIEWING, F.size(F.array_compact(F.array(*[f"reached.{name}" for name in owns]))).alias("depth")).where("depth > 0"))


def viewing_funnel(decoded: DataFrame, limit: int = LIMIT_MS) -> DataFrame:
    """Per movie, the viewings that were started, and of these those paused, resumed and at last finished."""
    reached = [F.count_if(F.col("depth") >= k).alias(name) for k, name in enumerate(("started", "paused", "resumed", "finished"), 1)]
    return viewing_depths(decoded, STEPS, limit).groupBy("movie_id").agg(*reached)


# Reference SQL (DuckDB) over a table ``decoded`` of decoded event records.
VIEWING_FUNNEL_SQL = f"""
WITH e AS (SELECT DISTINCT user_id, session_id, movie_id, event_type, timestamp_ms AS t FROM decoded
           WHERE trim(user_id) <> '' AND trim(session_id) <> '' AND trim(movie_id) <> ''),
a AS (SELECT user_id, session_id, movie_id, t AS t1, t AS t2 FROM e WHERE event_type = 'VIEW_STARTED'),
b AS (SELECT a.* REPLACE (e.t AS t2) FROM a JOIN e USING (user_id, session_id, movie_id)
      WHERE event_type = 'VIEW_PAUSED' AND t > t2 AND t - t1 <= {LIMIT_MS}),
c AS (SELECT b.* REPLACE (e.t AS t2) FROM b JOIN e USING (user_id, session_id, movie_id)
      WHERE event_type = 'VIEW_RESUMED' AND t > t2 AND t - t1 <= {LIMIT_MS}),
d AS (SELECT c.* REPLACE (e.t AS t2) FROM c JOIN e USING (user_id, session_id, movie_id)
      WHERE event_type = 'VIEW_FINISHED' AND t > t2 AND t - t1 <= {LIMIT_MS}),
r AS (SELECT DISTINCT 1 AS step, user_id, session_id, movie_id FROM a UNION SELECT 2, user_id, session_id, movie_id FROM b
      UNION SELECT 3, user_id, session_id, movie_id FROM c UNION SELECT 4, user_id, session_id, movie_id FROM d)
SELECT movie_id, count_if(step = 1)::BIGINT AS started, count_if(step = 2)::BIGINT AS paused,
       count_if(step = 3)::BIGINT AS resumed, count_if(step = 4)::BIGINT AS finished
FROM r GROUP BY movie_id
"""
