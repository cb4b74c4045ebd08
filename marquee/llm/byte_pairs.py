"""Byte-level BPE encoding and decoding of whole texts, each distinct word encoded once.

1. Texts are cut into words: a piece starts at each single space that a visible character follows.
   No match of the split pattern crosses such a place, so encoding word by word changes nothing.
2. A task numbers the distinct words of a few megabytes of text (a chunk).  The words are shuffled by
   hash, packed by chunk and bucket; each bucket encodes its distinct words once.  On more shuffle partitions
   than buckets, several tasks share a bucket, each with its own part of the chunks.
3. The ids go back to the chunks they came from, where they meet the numbers of the words at every
   position of the text.  Putting each word's ids at its positions gives the ids of each document.

Decoding looks up each id in the table of token bytes and joins the bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.tables import key_runs
from marquee.llm.words import slices, text_bytes, whole_hashes

# How GPT-2's tokenizer splits text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 4 << 20
# With more buckets a chunk's rows would hold too few words to pack well.
MOST_BUCKETS = 1024
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
_REMEMBERED_WORDS = 200_000
# Longer words, such as passages without spaces, are rarely met again and would fill the memory.
_REMEMBERED_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Mergeable ranks of a ``.tiktoken`` file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def split_text(text: str) -> list[str]:
    """Words of a text.  The first gets two spaces in front, which no other word has."""
    words = _WORD_START.split(text) if _ODD_SPACE.search(text) else text.split(" ")
    words[0] = "  " + words[0]
    return words


def _original(word: str) -> str:
    return word[2:] if word.startswith("  ") else " " + word


def _pack(values: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte plane by byte plane."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def _ragged(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes ``first[i]`` to ``first[i] + sizes[i]`` for all i, end to end."""
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


_PACKED = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("payload", pa.binary()),
                     ("sizes", pa.binary()), ("sequence", pa.binary())])
_PACKED_SQL = "bucket long, chunk long, payload binary, sizes binary, sequence binary"


def _packed_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _PACKED)], schema=_PACKED)


def _number_words(buckets: int, documents: bool) -> Callable:
    """Number the distinct words of each chunk, bucket by bucket.

    Gives the words of each bucket as a row or, with ``documents``, one row with the chunk's documents:
    their ids, their numbers of words, and the sequence of word numbers.  A chunk's key is a digest of
    its documents, so rows of two readings only meet if both saw the same chunk.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CHUNK_BYTES):
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False).astype("<i8").tobytes()
            key = hashlib.blake2b(ids, digest_size=8)
            for part in text_bytes(batch.column("text")):
                key.update(part)
            chunk = int.from_bytes(key.digest(), signed=True)
            words, sequence, lengths = _Numbers(), [], []
            for text in batch.column("text"):
                found = split_text(text.as_py() or "")
                lengths.append(len(found))
                sequence.append(np.fromiter(map(words.__getitem__, found), np.int32, len(found)))
            names = pa.array(words, pa.large_string())
            bucket = (whole_hashes(names) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            if documents:
                place = np.empty(len(words), np.int32)
                place[order] = np.arange(len(words), dtype=np.int32)
                yield _packed_rows([(-1, chunk, ids, _pack(np.array(lengths)), _pack(place[np.concatenate(sequence)]))])
                continue
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            ordered, rows = names.take(pa.array(order)), []
            for here, (low, high) in enumerate(zip(edges, edges[1:])):
                if low < high:
                    own = ordered.slice(low, high - low)
                    text = "".join(own.to_pylist()).encode()
                    rows.append((here, chunk, zstandard.ZstdCompressor(level=1).compress(text),
                                 _pack(pc.binary_length(own).to_numpy()), None))
            yield _packed_rows(rows)

    return run


def _encode_words(ranks: dict[bytes, int]) -> Callable:
    """Replace the words of each row by their ids; a bucket encodes each distinct word once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                text = zstandard.ZstdDecompressor().decompress(row["payload"])
                ids: list[int] = []
                lengths, end = [], 0
                for size in _unpack(row["sizes"]).tolist():
                    word = text[end:end + size]
                    end += size
                    found = known.get(word)
                    if found is None:
                        found = encoding.encode_ordinary(_original(word.decode()))
                        if len(known) >= _REMEMBERED_WORDS:
                            known.clear()
                        if size <= _REMEMBERED_BYTES:
                            known[word] = found
                    ids += found
                    lengths.append(len(found))
                yield _packed_rows([(row["bucket"], row["chunk"], _pack(np.array(ids, np.int64)), _pack(np.array(lengths)), None)])

    return run


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of each document of a chunk, in order."""
    for chunk in key_runs(batches, "chunk"):
        rows = chunk.to_pylist()
        # Equal chunks share a key; their words are the same, so one copy is enough.
        words = {row["bucket"]: row for row in rows if row["bucket"] >= 0}
        copies = [row for row in rows if row["bucket"] < 0]
        if not words or not copies:
            raise ValueError("the documents changed between two readings; store them first")
        ids = np.concatenate([_unpack(words[bucket]["payload"]) for bucket in sorted(words)]).astype(np.int32)
        lengths = np.concatenate([_unpack(words[bucket]["sizes"]) for bucket in sorted(words)])
        first = np.cumsum(lengths) - lengths
        for documents in copies:
            sequence = _unpack(documents["sequence"])
            ends = np.concatenate([[0], np.cumsum(lengths[sequence])])
            edges = ends[np.concatenate([[0], np.cumsum(_unpack(documents["sizes"]))])]
            yield pa.record_batch({
                "doc_id": pa.array(np.frombuffer(documents["payload"], "<i8")),
                "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids[_ragged(first[sequence], lengths[sequence])]))})


def _by_chunk(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The ids of each chunk's words together with the sequences of words in its documents."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(partitions, MOST_BUCKETS)
    spread = F.pmod("chunk", F.lit(max(1, partitions // buckets)))
    texts = docs.select("doc_id", "text")
    words = texts.mapInArrow(_number_words(buckets, documents=False), _PACKED_SQL)
    encoded = words.repartition(partitions, "bucket", spread).mapInArrow(_encode_words(ranks), _PACKED_SQL)
    sequences = texts.mapInArrow(_number_words(buckets, documents=True), _PACKED_SQL)
    return encoded.unionByName(sequences).repartition(partitions, "chunk").sortWithinPartitions("chunk")


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``ids``, equal to what the tiktoken library gives without special tokens.  Null
    and empty texts have no ids; repeated rows each keep their own; an empty table gives an empty one.
    The documents are read twice and must come in the same order both times, as files do; a difference
    is an error.
    ``ranks`` is a vocabulary, which has a fixed size, so it travels with the tasks.
    """
    return _by_chunk(docs, ranks).mapInArrow(_reassemble, "doc_id long, ids array<int>")


def _decode_ids(ranks: dict[bytes, int]) -> Callable:
    """Look up each id in the table of token bytes and join the bytes of each row."""
    tokens = sorted(ranks, key=ranks.__getitem__)
    numbers = np.array([ranks[token] for token in tokens])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(int(numbers.max()) + 1, np.int64)
        sizes[numbers] = [len(token) for token in tokens]
        first = np.cumsum(sizes) - sizes
        table = np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            decoded = []
            for ids in batch.column("ids"):
                own = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                if len(own) and not sizes[own].all():
                    raise ValueError("an id is not in the vocabulary")
                decoded.append(table[_ragged(first[own], sizes[own])].tobytes())
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    return run


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of all ``ids``, joined from the table of token bytes.

    Rows without ids (null or empty) decode to no bytes.  An id outside the vocabulary is an error.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(_decode_ids(ranks), schema)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode all texts and decode the ids again, chunk by chunk; see ``encode`` and ``decode``."""
    decoder = _decode_ids(ranks)
    return _by_chunk(docs, ranks).mapInArrow(lambda batches: decoder(_reassemble(batches)),
                                             "doc_id long, ids array<int>, decoded binary")


def id_digest(ids: str = "ids") -> Column:
    """SHA-256 of the decimal ids joined by single spaces."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), " "), 256)
