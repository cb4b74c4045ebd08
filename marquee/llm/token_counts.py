"""Token counts from a byte-pair vocabulary compiled into a deterministic finite-state transducer.

Byte-pair encoding of a word has a local description: a sequence of tokens is the encoding exactly if
each two neighbours stay apart when merged on their own.  A state of the transducer therefore only
holds the tokens that are still open: the last token before each, the bytes read of it, and by how much
its count differs from that of the best parse so far.  Each transition carries the number of tokens
that one more byte adds.  States are compiled when a text first needs them.

Long texts are cut into chunks.  What a chunk does to the state left of it depends only on its first,
perhaps broken, word.  So its state map is that beginning, the tokens between, and the open end.
Such maps compose in any grouping, and a parallel prefix scan joins neighbours pair by pair.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from marquee.llm.words import slices

CHUNK_CHARS = 1 << 16
_MOST_STATES = 100_000
# Remembered counts per kind of text; longer texts are counted anew, which bounds their memory.
_MOST_KNOWN = 400_000
_KNOWN_CHARS = 32
_SLICE_BYTES = 4 << 20
# str.split() also splits at these separators, which the tokenizer's white space does not include.
_NOT_SPACE = re.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\s+")

# The open parses of a state: (last token before it, bytes read since, its count less the best count).
State = tuple[tuple[int, bytes, int], ...]
_START: State = ((-1, b"", 0),)


def default_vocabulary_path() -> str:
    """The word-end vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(hidden)}


class StateRow(dict):
    """Transitions of one state: from a byte to the row of the next state and the tokens added.

    Rows point at each other, so reading a byte is one look-up.  Missing ones are compiled.
    """

    __slots__ = ("state", "ends", "owner")

    def __init__(self, owner: Transducer, state: State) -> None:
        self.owner, self.state, self.ends = owner, state, {}

    def __missing__(self, byte: int) -> tuple[StateRow, int]:
        after, added = self.owner.compile_step(self.state, byte)
        self[byte] = step = (self.owner.row(after), added)
        return step


class Transducer:
    """Counts the tokens of single words, one byte at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str) -> None:
        letters = _byte_letters()
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.prefixes: set[bytes] = set()
        for token, number in vocabulary.items():
            ends = token.endswith(word_end) and token != word_end
            spelled = bytes(letters[letter] for letter in (token.removesuffix(word_end) if ends else token))
            (self.final if ends else self.inner)[spelled] = number
            self.prefixes.update(spelled[:size] for size in range(1, len(spelled)))
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = (vocabulary[left], vocabulary[right])
            self.rank[pair] = rank
            self.parts[vocabulary[left + right]] = (rank, *pair)
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[State, StateRow] = {}
        self.apart: dict[tuple[int, int], bool] = {}
        self.start = self.row(_START)

    def row(self, state: State) -> StateRow:
        """The one row of a state."""
        found = self.rows.get(state)
        if found is None:
            found = self.rows[state] = StateRow(self, state)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are their own encoding.

        Merges are undone from the latest on.  If the parts that then touch could have merged before
        the merge just undone, the encoder would have joined them instead.
        """
        known = self.apart.get((left, right))
        if known is not None or left < 0:
            return known is not False
        pair, before = (left, right), float("inf")
        while True:
            if self.rank.get((left, right), before) < before:
                self.apart[pair] = False
                return False
            one, two = self.parts.get(left), self.parts.get(right)
            if one is None and two is None:
                self.apart[pair] = True
                return True
            if two is None or (one is not None and one[0] > two[0]):
                before, left = one[0], one[2]
            else:
                # Equal merges run from left to right, so the left pair would have gone first.
                before, right = two[0] + 0.5, two[1]

    def compile_step(self, state: State, byte: int) -> tuple[State, int]:
        letter = bytes([byte])
        open_, closed = [], None
        for before, read, count in state:
            longer = read + letter
            token = self.inner.get(longer)
            if token is not None and closed is None and self._stay_apart(before, token):
                closed = (token, b"", count + 1)
            if longer in self.prefixes:
                open_.append((before, longer, count))
        open_.append(closed)
        added = closed[2]
        return tuple((before, read, count - added) for before, read, count in open_), added

    def _compile_end(self, state: State, byte: int) -> int:
        letter = bytes([byte])
        for before, read, count in state:
            token = self.final.get(read + letter)
            if token is not None and self._stay_apart(before, token):
                return count + 1
        raise ValueError("the vocabulary cannot spell this word")

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        if len(self.rows) > _MOST_STATES:
            self._forget()
        row, total = self.start, 0
        for byte in word[:-1]:
            row, added = row[byte]
            total += added
        last = word[-1]
        if last not in row.ends:
            row.ends[last] = self._compile_end(row.state, last)
        return total + row.ends[last]


class Known(dict):
    """Counts of short texts that came before; others are counted when asked for."""

    def __init__(self, count: Callable[[str], int]) -> None:
        self.count = count

    def __missing__(self, text: str) -> int:
        found = self.count(text)
        if len(text) <= _KNOWN_CHARS:
            if len(self) >= _MOST_KNOWN:
                self.clear()
            self[text] = found
        return found


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does to the count: its beginning up to the first white space, the tokens of the whole
    words after that, and its open end.  Without white space there is only a beginning."""

    begin: str
    tokens: int
    end: str | None


class TokenCounter:
    """Counts as the ``tokenizers`` library does for a vocabulary file of this kind, without added tokens.

    The text is brought to NFC, white space separates words, letters are lower-cased, and the file's
    split pattern cuts words into pieces.  Special tokens spelled out in a text count as one.
    """

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        merges = [tuple(merge) if isinstance(merge, list) else tuple(merge.split(" ")) for merge in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"])
        split = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        special = [re.escape(token["content"]) for token in definition["added_tokens"]]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        self.piece = Known(lambda piece: self.transducer.count(piece.encode()))
        self.word = Known(self._word)

    def _word(self, word: str) -> int:
        """Tokens of a run of text without white space."""
        parts = self.special.split(word) if self.special else [word]
        total = len(parts) // 2
        for part in parts[::2]:
            if not part.isascii():
                # Capital sigma has one lower-case form here, also at the end of a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            total += sum(map(self.piece.__getitem__, self.pieces.findall(part.lower())))
        return total

    def chunk(self, text: str) -> ChunkMap:
        """The state map of one chunk."""
        words = _SPACES.split(text) if _NOT_SPACE.search(text) else text.split()
        if not words or _SPACES.match(text):
            words = ["", *filter(None, words)]
        if _SPACES.match(text[-1:]) and words[-1]:
            words.append("")
        if len(words) == 1:
            return ChunkMap(words[0], 0, "" if _SPACES.search(text) else None)
        return ChunkMap(words[0], sum(map(self.word.__getitem__, words[1:-1])), words[-1])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The state map of two neighbouring chunks."""
        if left.end is None:
            return ChunkMap(left.begin + right.begin, right.tokens, right.end)
        if right.end is None:
            return ChunkMap(left.begin, left.tokens, left.end + right.begin)
        return ChunkMap(left.begin, left.tokens + self.word[left.end + right.begin] + right.tokens, right.end)

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        maps = [self.chunk(text[start:start + CHUNK_CHARS]) for start in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[place:place + 2]) for place in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[len(pairs) * 2:]
        return sum(one.tokens + self.word[one.begin] + self.word[one.end or ""] for one in maps)


_COUNTERS: dict[int, TokenCounter] = {}


def _count_batches(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Compiled states outlive a task, as later tasks of a worker meet the same words.
        key = hash(definition)
        if key not in _COUNTERS:
            _COUNTERS[key] = TokenCounter(json.loads(definition))
        counter = _COUNTERS[key]
        for batch in slices(batches, "text", _SLICE_BYTES):
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            sizes = pc.binary_length(batch.column("text")).fill_null(0)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": sizes.cast(pa.int64()),
                                   "n_tokens": pa.array(counts, pa.int64())})

    return run


def token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Count the bytes and tokens of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty texts have no
    bytes and no tokens, repeated rows are counted alike, and an empty table gives an empty one.
    The vocabulary file is read once and travels with the tasks.
    """
    with open(vocabulary_path or default_vocabulary_path(), encoding="utf-8") as file:
        definition = file.read()
    return docs.select("doc_id", "text").mapInArrow(_count_batches(definition), "doc_id long, n_bytes long, n_tokens long")
