"""Brute-force pandas versions of the viewing metrics, computed from an independent decoder."""

import datetime as dt

import pandas as pd

from tests import wire


def load_records(folder):
    return pd.read_parquet(f"{folder}/event_records.parquet")


def decoded(records):
    rows, rejects = [], []
    seen = set()
    for rec in records.itertuples(index=False):
        key = (rec.topic, rec.partition, rec.offset)
        if key in seen:
            continue
        seen.add(key)
        try:
            if rec.value is None:
                raise wire.WireError("null")
            fields = wire.decode(rec.value)
        except wire.WireError:
            rejects.append((rec.partition, rec.offset))
            continue
        rows.append((rec.partition, rec.offset, rec.timestamp) + fields)
    cols = ["partition", "offset", "record_time", "event_id", "user_id", "movie_id", "event_type",
            "timestamp_ms", "device_type", "session_id", "progress_seconds"]
    return pd.DataFrame(rows, columns=cols), rejects


def events(dec):
    out = dec.copy()
    secs = [int(ms / 1000) if ms >= 0 else -((-ms) // 1000) for ms in out["timestamp_ms"]]
    out["seconds"] = secs
    out["date"] = [dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400) for s in secs]
    return out


def date_range(start, end):
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [d0 + dt.timedelta(days=i) for i in range((d1 - d0).days + 1)]


def daily(ev, start, end):
    out = {}
    for d in date_range(start, end):
        day = ev[ev["date"] == d]
        fin = day[day["event_type"] == "VIEW_FINISHED"]
        started = int((day["event_type"] == "VIEW_STARTED").sum())
        out[d] = {
            "dau": day["user_id"].nunique(),
            "avg": float(fin["progress_seconds"].astype("int64").sum()) / len(fin) if len(fin) else 0.0,
            "conv": len(fin) / max(started, 1),
        }
    return out


def first_views(ev):
    st = ev[ev["event_type"] == "VIEW_STARTED"]
    return st.groupby("user_id")["date"].min().to_dict()


def cohorts(ev, start, end):
    fv = first_views(ev)
    d0, d1 = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    active = set(zip(ev["user_id"], ev["date"]))
    cells, sizes = {}, {}
    for user, first in fv.items():
        if not d0 <= first <= d1:
            continue
        sizes[first] = sizes.get(first, 0) + 1
        for n in range(8):
            if (user, first + dt.timedelta(days=n)) in active:
                cells[(first, n)] = cells.get((first, n), 0) + 1
    return sizes, cells


def top_movies(ev, k=10):
    st = ev[ev["event_type"] == "VIEW_STARTED"]
    out = {}
    for d, grp in st.groupby("date"):
        stats = grp.groupby("movie_id").agg(viewers=("user_id", "nunique"), views=("user_id", "size"))
        ranked = sorted(stats.itertuples(), key=lambda r: (-r.viewers, r.Index.encode("utf-8")))
        out[d] = [(i + 1, r.Index, r.viewers, r.views) for i, r in enumerate(ranked[:k])]
    return out
