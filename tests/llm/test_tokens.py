"""Encoding, decoding and counting tokens, against the tokenizers' own libraries."""

import json
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from marquee.llm import byte_pairs, token_counts

TEXTS = ["", None, " ", "  two", "a", "don't STOP", "trailing ", "a  b   c \n d\n\n e", "tab\tand space 　x", "x\x1cy \x1d z\x85q",
         "ΟΔΟΣ Σ İ ﬁ ǅ", "é ́x K", "日本語" * 50, "😂😂 ok", "a<|endoftext|>b", "1234 5.6", "nul\x00byte", "z" * 5000,
         "word " * 3000]
SCHEMA = "doc_id long, text string, ids string, chunk int"


def random_texts(count):
    """Made-up strings of letters, marks and white space that tokenizers treat differently."""
    rng = random.Random(5)
    return ["".join(rng.choice("abcdeinth  '\n.!é日😂ΣsS0123́<|>\x85\t") for _ in range(rng.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(byte_pairs.default_ranks_path())


def test_encoding_equals_tiktoken_and_decodes(spark, ranks):
    texts = dict(enumerate(TEXTS + random_texts(500)))
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], SCHEMA)
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: (row.ids, bytes(row.decoded)) for row in byte_pairs.encode_and_decode(docs, ranks).collect()}
    assert found == {i: (encoding.encode_ordinary(text or ""), (text or "").encode()) for i, text in texts.items()}


def test_repeated_rows_and_empty_tables(spark, ranks):
    rows = [(1, "one two", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    twice = byte_pairs.encode(docs.unionByName(docs), ranks).collect()
    assert len(twice) == 2 and twice[0].ids == twice[1].ids
    assert byte_pairs.encode(spark.createDataFrame([], SCHEMA), ranks).count() == 0


def test_more_partitions_than_buckets_change_nothing(spark, ranks, monkeypatch):
    """Rows of words stay as many as there are buckets, while the work spreads over all partitions."""
    monkeypatch.setattr(byte_pairs, "MOST_BUCKETS", 2)
    monkeypatch.setattr(byte_pairs, "CHUNK_BYTES", 2000)
    texts = dict(enumerate(TEXTS + random_texts(500)))
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], SCHEMA)
    encoding = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {row.doc_id: row.ids for row in byte_pairs.encode(docs, ranks).collect()}
    assert found == {i: encoding.encode_ordinary(text or "") for i, text in texts.items()}


def test_unknown_ids_are_an_error(spark, ranks):
    with pytest.raises(Exception):
        byte_pairs.decode(spark.createDataFrame([(1, [10_000_000])], "doc_id long, ids array<int>"), ranks).collect()


@pytest.fixture(scope="module")
def definition():
    with open(token_counts.default_vocabulary_path(), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("chunk", [token_counts.CHUNK_CHARS, 1, 7])
def test_counts_equal_the_library_for_any_chunks(monkeypatch, definition, chunk):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    counter, library = token_counts.TokenCounter(json.loads(definition)), Tokenizer.from_str(definition)
    for text in [text or "" for text in TEXTS] + random_texts(2000):
        if chunk == 1 and len(text) > 1000:
            continue
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_forgotten_states_are_compiled_again(monkeypatch, definition):
    counter = token_counts.TokenCounter(json.loads(definition))
    texts = random_texts(300)
    before = [counter.count(text) for text in texts]
    monkeypatch.setattr(token_counts, "_MOST_STATES", 20)
    monkeypatch.setattr(token_counts, "_MOST_KNOWN", 20)
    assert [counter.count(text) for text in texts] == before


def test_counts_of_a_table(spark):
    docs = spark.createDataFrame([(1, "Hello world", "x", 1), (2, None, "x", 1), (3, "é", "x", 1)], SCHEMA)
    found = {row.doc_id: (row.n_bytes, row.n_tokens) for row in token_counts.token_counts(docs).collect()}
    assert found == {1: (11, 2), 2: (0, 0), 3: (2, 1)}
