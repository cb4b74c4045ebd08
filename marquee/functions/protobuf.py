"""The MovieEvent Protobuf codec as Arrow-batched pandas UDFs.

Spark's own ``from_protobuf`` needs the spark-protobuf package on the cluster; these UDFs need only
the Python ``protobuf`` runtime on executors.  The message descriptor is built in code, so no
generated module or ``protoc`` is required.  Decoding follows standard proto3 wire rules: unknown
fields are skipped, absent fields take their defaults, enum numbers outside the declared values
are kept as decimal text, and any malformed message (truncated, bad UTF-8, corrupt tags) is
reported through ``ok = false`` instead of failing the task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import DEVICE_TYPES, EVENT_FIELDS, EVENT_TYPES

# MovieEvent fields: (name, field number, proto type).
_MOVIE_EVENT_FIELDS = [
    ("event_id", 1, "string"),
    ("user_id", 2, "string"),
    ("movie_id", 3, "string"),
    ("event_type", 4, "EventType"),
    ("timestamp", 5, "int64"),
    ("device_type", 6, "DeviceType"),
    ("session_id", 7, "string"),
    ("progress_seconds", 8, "int32"),
]


_CLASS_CACHE: dict = {}


def movie_event_class():
    """Build the MovieEvent message class once per Python worker."""
    if "MovieEvent" in _CLASS_CACHE:
        return _CLASS_CACHE["MovieEvent"]
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="marquee_movie_event.proto", package="marquee",
                                             syntax="proto3")
    for enum_name, values in (("EventType", EVENT_TYPES), ("DeviceType", DEVICE_TYPES)):
        enum = fdp.enum_type.add(name=enum_name)
        for number, value in enumerate(values):
            enum.value.add(name=value, number=number)
    message = fdp.message_type.add(name="MovieEvent")
    fdp_field = descriptor_pb2.FieldDescriptorProto
    scalar = {"string": fdp_field.TYPE_STRING, "int64": fdp_field.TYPE_INT64,
              "int32": fdp_field.TYPE_INT32}
    for name, number, kind in _MOVIE_EVENT_FIELDS:
        field = message.field.add(name=name, number=number, label=fdp_field.LABEL_OPTIONAL)
        if kind in scalar:
            field.type = scalar[kind]
        else:
            field.type = fdp_field.TYPE_ENUM
            field.type_name = f".marquee.{kind}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("marquee.MovieEvent"))
    _CLASS_CACHE["MovieEvent"] = cls
    return cls


def _enum_text(number: int, names: list[str]) -> str:
    return names[number] if 0 <= number < len(names) else str(number)


def _enum_number(text: str | None, names: list[str]) -> int:
    if text is None or text == "":
        return 0
    try:
        return names.index(text)
    except ValueError:
        return int(text)


def decode_values(values: pd.Series) -> pd.DataFrame:
    """Decode a batch of serialized MovieEvent values; one output row per input value."""
    cls = movie_event_class()
    columns: dict[str, list] = {f.name: [] for f in EVENT_FIELDS.fields}
    ok: list[bool] = []
    message = cls()
    for raw in values:
        parsed = raw is not None
        if parsed:
            try:
                message.Clear()
                message.ParseFromString(bytes(raw))
            except Exception:
                parsed = False
        ok.append(parsed)
        if not parsed:
            for col in columns.values():
                col.append(None)
            continue
        columns["event_id"].append(message.event_id)
        columns["user_id"].append(message.user_id)
        columns["movie_id"].append(message.movie_id)
        columns["event_type"].append(_enum_text(message.event_type, EVENT_TYPES))
        columns["timestamp_ms"].append(message.timestamp)
        columns["device_type"].append(_enum_text(message.device_type, DEVICE_TYPES))
        columns["session_id"].append(message.session_id)
        columns["progress_seconds"].append(message.progress_seconds)
    out = pd.DataFrame({"ok": ok})
    for name, col in columns.items():
        dtype = {"timestamp_ms": "Int64", "progress_seconds": "Int32"}.get(name, object)
        out[name] = pd.array(col, dtype=dtype)
    return out


def encode_frame(fields: pd.DataFrame) -> pd.Series:
    """Canonical proto3 encoding of a batch of decoded event rows."""
    cls = movie_event_class()
    encoded = []
    for row in fields.itertuples(index=False):
        message = cls(
            event_id=row.event_id or "",
            user_id=row.user_id or "",
            movie_id=row.movie_id or "",
            event_type=_enum_number(row.event_type, EVENT_TYPES),
            timestamp=0 if pd.isna(row.timestamp_ms) else int(row.timestamp_ms),
            device_type=_enum_number(row.device_type, DEVICE_TYPES),
            session_id=row.session_id or "",
            progress_seconds=0 if pd.isna(row.progress_seconds) else int(row.progress_seconds),
        )
        encoded.append(message.SerializeToString(deterministic=True))
    return pd.Series(encoded, dtype=object)


_DECODED = T.StructType([T.StructField("ok", T.BooleanType())] + list(EVENT_FIELDS.fields))


@F.pandas_udf(_DECODED)
def _decode_udf(values: pd.Series) -> pd.DataFrame:
    return decode_values(values)


@F.pandas_udf(T.BinaryType())
def _encode_udf(fields: pd.DataFrame) -> pd.Series:
    return encode_frame(fields)


# Declared non-deterministic only so that the optimizer never duplicates the UDF into a pushed
# filter: every record is decoded exactly once.
_decode_once = _decode_udf.asNondeterministic()


def decode_movie_event(value: Column) -> Column:
    """Struct column ``ok`` plus the eight MovieEvent fields decoded from a binary column."""
    return _decode_once(value)


def encode_movie_event(*columns) -> Column:
    """Binary column holding the canonical proto3 encoding of the eight event fields.

    ``columns`` are, in order, event_id, user_id, movie_id, event_type, timestamp_ms, device_type,
    session_id and progress_seconds, as names or Columns.
    """
    names = [f.name for f in EVENT_FIELDS.fields]
    if len(columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, got {len(columns)}")
    parts = [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(columns, names)]
    return _encode_udf(F.struct(*parts))
