"""Near and exact duplicates and connected components, against brute force."""

import hashlib
import random
import re

import pytest

from marquee.llm import near_duplicates as near
from marquee.llm.exact_duplicates import DuplicateState, exact_duplicates, without_copies
from marquee.operators.components import connected_components

SCHEMA = "doc_id long, text string, component_id string, digest int"


def groups(edges, nodes):
    """Smallest node reachable from each node."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in nodes}


def linked(texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    edges = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    return sets, groups(edges, sets)


def varied_copies(seed):
    """Made-up texts: families of changed copies, short texts and texts that share one passage."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    passage = [word() for _ in range(30)]
    texts = []
    for size in (3, 8, 40, 120, 400):
        base = [word() for _ in range(size)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(20)]) for _ in range(30)]
    texts += ["", None, "  \n\t", "One two", "ONE  two", texts[5], texts[5].upper()]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block, sketches", [(near.BLOCK_SHINGLES, near.BLOCK_SKETCHES), (500, 9)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block, sketches):
    monkeypatch.setattr(near, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near, "BLOCK_SKETCHES", sketches)
    texts = varied_copies(block)
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], SCHEMA)
    sets, component = linked(texts)
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in texts}


def test_texts_that_share_common_phrases_are_no_family(spark):
    """Made-up texts of phrases from a common stock, and ten near copies of one of them."""
    rng = random.Random(6)
    stock = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(6, 12))) for _ in range(4000)]
    texts = [" ".join(rng.choices(stock, k=15)) for _ in range(4000)]
    texts += [texts[7] + f" new{i}" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = docs.mapInArrow(near._sketches, "doc_id long, n_shingles long, set_id binary, sketch array<long>")
    sizes = [row["count"] for row in near._families(sketches).groupBy("family").count().collect()]
    assert sum(size * size for size in sizes) < 4 * len(texts)
    dropped = {row.doc_id for row in near.near_duplicates(docs).where("not kept").collect()}
    assert dropped == set(range(4000, 4010))


def test_near_duplicates_of_nothing(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)]
    edges += [(500, i) for i in range(501, 560)] + edges[:20]
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    found = connected_components(spark.createDataFrame([*edges, (None, 1)], "a long, b long"))
    assert {row.node: row.component for row in found.collect()} == groups(edges, nodes)
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_exact_duplicates_ignore_white_space_only(spark):
    texts = {7: "a b", 3: "a \n b", 5: "A b", 9: None, 8: "", 1: " ", 2: "\t\n", 4: "a  b", 6: "x" * 100_000}
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], SCHEMA)
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for i, text in texts.items()}
    expected = {}
    for i, text in normal.items():
        same = [j for j in normal if normal[j] == text]
        expected[i] = (min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest())
    found = {row.doc_id: (row.keep_id, row.group_size, row.kept, row.text_sha256) for row in exact_duplicates(docs).collect()}
    assert found == expected
    assert {row.doc_id for row in without_copies(docs).collect()} == {i for i in texts if expected[i][2]}


def test_repeated_rows_are_one_document(spark):
    rows = [(4, "a b"), (4, "a  b"), (4, "a b"), (7, "a b"), (5, "c"), (5, "c"), (7, "d"), (8, "e")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    found = sorted((row.doc_id, row.keep_id, row.group_size, row.kept) for row in exact_duplicates(docs).collect())
    assert found == [(4, 4, 4, True), (5, 5, 2, True), (7, 4, 4, False), (7, 7, 1, True), (8, 8, 1, True)]
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text.replace("  ", " ")) for row in kept.collect()) == [(4, "a b"), (5, "c"), (7, "d"), (8, "e")]


def test_state_remembers_texts_of_earlier_runs(spark):
    state = DuplicateState(spark)
    state.add(spark.createDataFrame([(5, "same", "x", 1), (6, "other", "x", 1)], SCHEMA))
    assert state.hits().count() == 0
    again = DuplicateState(spark, state.folder)
    again.add(spark.createDataFrame([(9, "same", "x", 1), (2, "same", "x", 1)], SCHEMA))
    assert [(row.doc_id, row.copies) for row in again.hits().collect()] == [(2, 3)]
