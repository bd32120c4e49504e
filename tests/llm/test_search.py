"""Nearest vectors, edit-sensitive fingerprints and language-model scores on made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import language_model, nearest
from orderlens.llm.language_model import SMOOTHING, cross_entropy_difference
from orderlens.llm.nearest import nearest_vectors
from orderlens.llm.order_min_hash import add_fingerprints, likeness
from orderlens.tables import read_table


@pytest.mark.parametrize("block", [16_384, 150])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "VECTOR_BLOCK", block)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block // 8)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.1, 5, (600, 1))
    vectors[300:330] = vectors[7]  # ties
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    unusable = [None, [], [0.0] * 24, [1.0] * 23, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(1000 + i, v, "") for i, v in enumerate(unusable)] + [(None, [1.0] * 24, "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(5)
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 10 = 0"), 20).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(got) == list(range(0, 600, 10))
    hits = 0
    for q, found in got.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        assert sorted(found) == list(range(1, 21))
        assert all(score == pytest.approx(scores[i], abs=1e-12) for i, score in found.values())
        hits += len({i for i, _ in found.values()} & set(best))
    assert hits / (20 * len(got)) > 0.99


def test_nearest_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, 0.5)]
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def test_vectors_meet_those_of_their_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, [2.0]), (4, [1.0]), (5, [3.0]), (6, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in nearest_vectors(table, table, 1).collect())
    assert got == [(1, 1, 2, 0.5), (2, 1, 1, 0.5), (3, 1, 5, 6.0), (4, 1, 5, 3.0), (5, 1, 3, 6.0)]


def test_fingerprints_follow_edits(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(3000)]
    text = " ".join(rng.choices(words, k=900))
    half = len(text) // 2
    pairs = {
        "same": (text, text), "one word": (text, text.replace(text.split()[50], "changed", 1)), "half": (text, text[:half] + " ".join(rng.choices(words, k=450))),
        "other": (text, " ".join(rng.choices(words, k=900))), "null": (None, ""), "short": ("ab", "ab"), "unlike": ("ab", "ba"), "runs": ("a" * 5000, "a" * 5000), "turned": (text, text[half:] + text[:half]),
    }
    docs = spark.createDataFrame([(k, *v, 1) for k, v in pairs.items()], "name string, a string, b string, c int")
    got = add_fingerprints(docs, {"a": "c", "b": "d"}).select("name", likeness("c", "d").alias("near")).collect()
    near = {r.name: r.near for r in got}
    assert near["same"] == near["null"] == near["short"] == near["runs"] == 1
    assert near["one word"] > 0.8 > 0.5 > near["half"] > near["other"] and near["unlike"] == 0
    assert near["turned"] < 0.75  # the same k-mers, but passages changed places
    assert add_fingerprints(docs.limit(0), {"a": "c"}).collect() == []


@pytest.mark.parametrize("slice_bytes, set_slices", [(1 << 20, 4096), (8, 4096), (8, 3)])
def test_language_models_match_plain_counts(spark, monkeypatch, slice_bytes, set_slices):
    monkeypatch.setattr(language_model, "SET_SLICES", set_slices)
    texts = {0: None, 1: "", 2: "a b a b c", 3: "A  B\nrare", 4: "c c c", 5: "b a " * 30, 6: "c c a", 7: "c c a", None: "a c"}
    wanted = [4, 6, 6, 99, None]

    def pairs(text):
        words = (text or "").lower().split()
        return [*zip(["^", *words], [*words, "^"])] if words else []

    def counts(ids):
        found = Counter()
        for i in ids:
            for v, w in pairs(texts[i]):
                found.update([(v, w), w, "all words"])
        return found

    every = counts(texts)

    def expected(i):
        others, good = counts(j for j in texts if j != i), counts(j for j in (4, 6) if j != i)
        share = counts([4, 6])["all words"] / every["all words"]
        score = 0
        for v, w in pairs(texts[i]):
            base = every[w] / every["all words"]
            alone = (good[w] + SMOOTHING * base) / (good["all words"] + SMOOTHING)
            score -= math.log((good[v, w] + SMOOTHING * alone) / (good[v] + SMOOTHING))
            score += math.log((share * others[v, w] + SMOOTHING * base) / (share * others[v] + SMOOTHING))
        return score / max(len(pairs(texts[i])), 1)

    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, score string")
    ids = spark.createDataFrame([(i,) for i in wanted], "doc_id int")
    got = {r.doc_id: r for r in cross_entropy_difference(docs, ids, slice_bytes=slice_bytes).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert (got[i].n_words, got[i].score) == (len((text or "").split()), pytest.approx(expected(i), abs=1e-5))
    assert got[7].score < 0 < got[5].score
    assert {r.score for r in cross_entropy_difference(docs, ids.limit(0)).collect()} == {0}
    assert cross_entropy_difference(docs.limit(0), ids).collect() == []


def test_language_models_do_not_depend_on_partitions(spark, data_dir):
    docs = read_table(spark, str(data_dir / "sf0.001"), "documents")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        for partitions in (3, 40):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            scores.append(sorted(cross_entropy_difference(docs, docs.where("doc_id % 3 = 0")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1]
