"""Spelling variants, similar vectors and ranked search, against brute force."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import ranked_search as search
from marquee.llm import spelling, vector_duplicates
from tests.llm.test_duplicates import groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def spelling_by_force(texts):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)] += 1
    n = {word: count for word, count in counts.items() if len(word) >= 6 and count >= 5}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    form = {}
    for word in n:
        best = min(near[word], key=lambda other: (-n[other], other), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
    rows = {}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (form[word], root, n[word], len(near[word]), n.get(form[word]))
    return rows


def misspelled_words(seed):
    """Made-up words and variants of variants, with counts far apart, in texts of a few words."""
    rng = random.Random(seed)
    letters = "abcéÿ×"
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice(letters) for _ in range(rng.randrange(5, 12)))
        for count in (700, 100, 30, 6, 5):
            counts[word] = count + rng.randrange(3)
            place = rng.randrange(len(word))
            word = word[:place] + rng.choice(["", rng.choice(letters), word[place] + rng.choice(letters)]) + word[place + 1:]
    words = [word for word, count in counts.items() for _ in range(count)]
    rng.shuffle(words)
    return [" ".join(words[k:k + 50]) for k in range(0, len(words), 50)]


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 7])
def test_spelling_groups_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    texts = misspelled_words(block) + [None, "", "x" * 100_000, "Straße,straßen STRASSE日本語straßenĀstraßen" * 5]
    docs = spark.createDataFrame([(text, "w", 1) for text in texts], "text string, word string, n int")
    found = {row.word: tuple(row)[1:] for row in spelling.spelling_groups(docs).collect()}
    found = {word: (row[0], row[1], row[2], row[3], row[4]) for word, row in found.items()}
    assert found == spelling_by_force(texts)


def test_spelling_groups_of_nothing(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "text string")).count() == 0


def vectors_by_force(rows):
    """Links and components of (vec_id, embedding, label) rows with unique ids."""
    valid = {i: np.array(v, float) / np.linalg.norm(v) for i, v, label in rows
             if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: label for i, _, label in rows}
    edges = [(a, b) for a in valid for b in valid
             if a < b and label[a] == label[b] and len(valid[a]) == len(valid[b]) and valid[a] @ valid[b] >= 0.98]
    links = Counter(i for edge in edges for i in edge)
    root = groups(edges, list(label))
    return {i: (links[i], root[i], root[i] == i) for i in label}


@pytest.mark.parametrize("block", [vector_duplicates.BLOCK_VECTORS, 9])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_VECTORS", block)
    # The chance to miss a pair is lowered, so that the comparison with brute force is exact.
    monkeypatch.setattr(vector_duplicates, "MISSED", 1e-9)
    rng = np.random.default_rng(block)
    vectors = []
    for size in (1, 1, 2, 5, 60):
        for _ in range(6):
            centre = rng.standard_normal(16)
            vectors += [(centre + rng.standard_normal(16) * 0.12).tolist() for _ in range(size)]
    vectors += [vectors[3], vectors[3], [2 * x for x in vectors[3]], None, [], [0.0] * 16, [None] + [1.0] * 15,
                [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    order = rng.permutation(len(vectors)).tolist()
    rows = [(i, vectors[k], [1, 1, 1, 2, None][i % 5]) for i, k in enumerate(order)]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                  "vec_id long, embedding array<double>, label int, node int, bucket string")
    found = {row.vec_id: tuple(row)[1:] for row in vector_duplicates.near_vectors(table).collect()}
    assert found == vectors_by_force(rows)


def test_repeated_vector_ids_and_empty_tables(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (3, [-1.0, 0.0], 1)]
    schema = "vec_id long, embedding array<float>, label int"
    found = vector_duplicates.near_vectors(spark.createDataFrame(rows, schema))
    assert sorted(tuple(row) for row in found.collect()) == [
        (1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    assert vector_duplicates.near_vectors(spark.createDataFrame([], schema)).count() == 0


def search_by_force(docs, items):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = [(i, Counter(re.findall(pattern, (text or "").translate(lower)))) for i, text in docs]
    counts = [(i, terms) for i, terms in counts if terms]
    held = Counter(term for _, terms in counts for term in terms)
    total = sum(sum(terms.values()) for _, terms in counts)
    wanted = defaultdict(set)
    for i, text in items:
        wanted[i] |= set(re.findall(pattern, (text or "").translate(lower)))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for i, doc in counts:
            m = 10 + (90 * sum(doc.values()) * len(counts)) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
                                * ((10**9 * doc[term]) // (1000 * doc[term] + 8 * m)) for term in terms if doc[term]), i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1) if score < 0}
    return rows


@pytest.mark.parametrize("size", [(search.SLICE_POSTINGS, search.ITEMS_TOGETHER), (300, 3)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(search, "SLICE_POSTINGS", size[0])
    monkeypatch.setattr(search, "ITEMS_TOGETHER", size[1])
    rng = random.Random(size[1])
    # Made-up texts in which few words are frequent and most are rare.
    word = lambda: rng.choice(["The", "of-it", "é1", "日本"]) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.5))}"
    text = lambda most: " ".join(word() for _ in range(rng.randrange(most)))
    docs = [text(60) for _ in range(400)] + [None, "", "...", "the " * 50_000]
    docs = list(enumerate(docs + docs[:30]))
    items = [(f"i{k}", text(25)) for k in range(12)] + [("i1", "w1 w2 w3"), (None, "the w5"), ("none", None), ("odd", "zzz")]
    found = search.ranked_search(spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, n int, term string"),
                                 spark.createDataFrame([(*row, 1) for row in items], "item_id string, text string, owner int"))
    assert {tuple(row) for row in found.collect()} == search_by_force(docs, items)


def test_ranked_search_of_nothing(spark):
    some, none = [(1, "a b", "1")], []
    docs, items = "doc_id long, text string, x string", "x long, text string, item_id string"
    for left, right in ((some, none), (none, some), (none, none)):
        assert search.ranked_search(spark.createDataFrame(left, docs), spark.createDataFrame(right, items)).count() == 0
