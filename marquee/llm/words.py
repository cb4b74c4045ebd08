"""Words of whole Arrow text columns as numpy arrays: spans, 64-bit hashes and shingle hashes.

Texts are UTF-8, and every class of characters used here is decided by ASCII bytes alone, so all
work happens on the raw bytes of a column, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: space and tab to carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
# Bytes that are no part of an alphanumeric word: ASCII other than digits and lower-case letters.
PUNCTUATION = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


@dataclass
class Words:
    """Words of a run of texts, in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def byte_classes(separators: tuple[int, ...]) -> np.ndarray:
    """Per byte: 0 for separators, else the byte plus one, with A-Z lower-cased."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[0x41:0x5B] += 32
    lowered = [byte for byte in separators if not 0x41 <= byte <= 0x5A]
    table[lowered] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values, so that their order and low bits look random."""
    values = values ^ (values >> _SHIFT)
    values = values * _MIX
    values = values ^ (values >> _SHIFT)
    values = values * _MIX
    return values ^ (values >> _SHIFT)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the start of each text in them (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, classes: np.ndarray) -> Words:
    """Hash every word of every text, lower-casing A-Z."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    codes = classes[data]
    inside = codes != 0
    fresh = np.ones(len(data), bool)
    fresh[1:] = ~inside[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(inside & fresh)
    closing = np.ones(len(data), bool)
    closing[:-1] = ~inside[1:]
    closing[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(inside & closing) + 1
    return Words(_span_hashes(codes, starts, ends), np.searchsorted(starts, offsets))


def _span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of spans of codes, from prefix sums modulo 2**64."""
    up, down = _POWERS.reach(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes.astype(np.uint64) * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def whole_hashes(texts: pa.Array) -> np.ndarray:
    """Hash of each whole text, case and white space included."""
    data, offsets = text_bytes(texts)
    return _span_hashes(data.astype(np.uint16) + 1, offsets[:-1], offsets[1:])


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; of all words if there are fewer."""
    count = max(1, len(hashes) - size + 1) if len(hashes) else 0
    total = np.zeros(count, np.uint64)
    for place in range(min(size, len(hashes))):
        total = mix(total + hashes[place:place + count] + np.uint64(place + 1))
    return total


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice's texts total ``most_bytes`` at most, or are one text."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        totals = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(totals, totals[start] + most_bytes, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end
