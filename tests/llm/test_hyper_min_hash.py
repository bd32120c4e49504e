"""Groups by shared shingles against a brute-force version on made-up texts."""

import itertools
import random

import numpy as np
import pytest

from orderlens.llm.hyper_min_hash import REGISTERS, near_sets, similar_documents, similarity, sketch

DOCS = "doc_id long, text string, component_id string, node int"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(sets):
    """Smallest id reachable over links, for every id."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(sorted(sets), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)] + ["Ä", "É", "日本"]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "a b c d", "A  b\x0bc d", "a b c d e", "é", "É"]
    for size in (7, 11, 12, 40, 41, 150, 700, 700):
        base = rng.choices(vocabulary, k=size)
        texts += [" ".join(base), " ".join(base).upper(), "\n".join(base[:-1]), " ".join(["first", *base])]
        texts += [" ".join(edited(base, rng.choice([0, 1, 1, 2, 5]), rng)) for _ in range(20)]
    # A crowd of near copies of which neighbours are near and ends are not.
    window = rng.choices(vocabulary, k=500)
    texts += [" ".join(window[i : i + 200]) for i in range(0, 300, 12)]
    texts += ["long " * 200_000, "long " * 200_001]
    rng.shuffle(texts)
    return [(i * 3, text, "clash", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block_rows", [512, 7])
def test_groups_match_brute_force(spark, rows, block_rows):
    found = similar_documents(spark.createDataFrame(rows, DOCS).repartition(5), block_rows=block_rows).collect()
    sets = {i: shingles(text) for i, text, *_ in rows}
    groups = brute_components(sets)
    assert sorted(tuple(r) for r in found) == [(i, len(s), groups[i], groups[i] == i) for i, s in sorted(sets.items())]


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b", "", 1), (None, "a b", "", 1), (5, "a b", "", 1), (None, "c", "", 1), (7, "d", "", 1), (7, "d", "", 1), (None, None, "", 1)]
    found = [tuple(r) for r in similar_documents(spark.createDataFrame(rows, DOCS)).collect()]
    expected = [(None, 1, 5, False)] * 2 + [(5, 1, 5, True), (None, 1, None, True), (7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("size", [3, 20, 300, 20_000])
@pytest.mark.parametrize("shared", [0, 0.5, 0.9])
def test_estimates_are_near_the_truth(size, shared):
    rng = np.random.default_rng(size)
    both = round(size * shared)
    errors = []
    for _ in range(60):
        a, b = (rng.integers(0, 2**64, size, np.uint64) for _ in range(2))
        b[:both] = a[:both]
        registers = sketch([np.sort(a), np.sort(b)])
        equal = np.array([(registers[0] == registers[1]).sum()])
        errors.append(similarity(equal, np.array([size]), np.array([size]))[0] - both / (2 * size - both))
    assert abs(np.mean(errors)) < 0.02 + 0.5 / REGISTERS


def test_near_sets_finds_what_connects_every_pair():
    rng = np.random.default_rng(8)
    for size in (2, 3, 30):
        base = np.arange(100, dtype=np.uint64)
        sets = [np.union1d(base[rng.random(100) < 0.93], rng.integers(1000, 2000, 5).astype(np.uint64)) for _ in range(size)]
        plain = brute_components({i: set(s.tolist()) for i, s in enumerate(sets)})
        links = near_sets(sets, 85)
        root = {i: {i} for i in range(size)}
        for a, b in links:
            joined = root[a] | root[b]
            for i in joined:
                root[i] = joined
        assert {i: min(s) for i, s in root.items()} == plain
