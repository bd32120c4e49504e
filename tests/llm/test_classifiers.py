"""Quality and toxicity classifiers on held-out documents made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm.boosting import train
from orderlens.llm.quality import STATISTICS, score_quality, text_statistics, train_quality_model
from orderlens.llm.toxicity import SparseRows, fit, score_toxicity, swap_terms, train_toxicity_model

WORDS = "the river ran past a quiet mill where people met every morning to talk about weather bread and roads".split()
ODD = [None, "", " \n", "a", "é" * 20000, "word " * 50000]


def made_up(rng, spoilt):
    words = rng.choices(WORDS, k=rng.randint(5, 200))
    if spoilt:
        words = [w.upper() + "!!" for w in words] if rng.random() < 0.5 else [words[0]] * len(words)
    return " ".join(words)


def documents(spark, texts, start=0):
    rows = [(start + i, t, 0.5, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, label string").repartition(4)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(2)
    truth = [i % 3 > 0 for i in range(600)]
    docs = documents(spark, [made_up(rng, not good) for good in truth])
    labels = [(i, int(g)) for i, g in enumerate(truth[:400])] + [(None, 1), (3000, 0), (5, None)]
    model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, label int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert np.mean([(scores[i] > 0.5) == truth[i] for i in range(400, 600)]) > 0.97
    odd = score_quality(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(documents(spark, ODD).limit(0), model).count() == 0


def test_statistics():
    rows = dict(zip(STATISTICS, text_statistics(pa.array(["A b b\nc1é?", None])).T))
    assert rows["log_words"].tolist() == [np.log(5), 0]
    assert rows["same_as_last_word"].tolist() == [0.25, 0]
    assert rows["distinct_words"].tolist() == [0.75, 0]
    assert rows["other_alphabets"].tolist() == [2 / 11, 0]


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = train(rows[:3000], labels[:3000])
    assert np.mean((model.score(rows[3000:]) > 0.5) == labels[3000:]) > 0.97


@pytest.mark.parametrize("trainer", [train_quality_model, train_toxicity_model])
def test_without_labels_all_scores_are_equal(spark, trainer):
    docs = documents(spark, ODD)
    model = trainer(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert np.unique(model.score(text_statistics(pa.array(ODD)) if trainer is train_quality_model else pa.array(ODD))).tolist() == [0.5]


def abusive(rng, term, toxic):
    """A made-up sentence about a group, with an insult if toxic."""
    words = rng.choices(WORDS, k=12)
    return " ".join([*words, term, rng.choice(["foolscum", "vilelot"]) if toxic else "neighbours", *words[:4]]) + "."


def test_toxicity_ignores_which_group_is_named(spark):
    rng = random.Random(4)
    truth = [i % 4 == 0 for i in range(800)]
    # In training, one group is mostly named in insults: the bias to overcome.
    texts = [abusive(rng, "muslims" if toxic == (rng.random() < 0.9) else "christians", toxic) for toxic in truth]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(truth)], "doc_id long, label int")
    docs = documents(spark, texts)
    neutral = pa.array([abusive(rng, "muslims", False) for _ in range(50)])
    insults = pa.array([abusive(rng, "christians", True) for _ in range(50)])
    fair, biased = (train_toxicity_model(docs, labels, penalty=p) for p in (10.0, 0.0))
    swapped = pa.array([swap_terms(s, [("muslims", "christians")]) for s in neutral.to_pylist()])
    change = [np.abs(m.score(neutral) - m.score(swapped)).mean() for m in (fair, biased)]
    assert change[0] < 0.5 * change[1]
    assert (fair.score(neutral) < 0.5).all() and (fair.score(insults) > 0.7).all()
    odd = score_toxicity(documents(spark, ODD), fair).collect()
    assert len(odd) == len(ODD) and all(r.score < 0.5 for r in odd)


def test_long_texts_without_sentence_ends_and_no_documents(spark):
    rng = random.Random(9)
    texts = [abusive(rng, "women", i % 2 == 0).replace(".", " ") * (20_000 if i < 2 else 1) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(300)], "doc_id long, label int")
    model = train_toxicity_model(documents(spark, texts), labels)
    assert (model.score(pa.array(texts[:20])) > 0.5).tolist() == [i % 2 == 0 for i in range(20)]
    assert len(train_toxicity_model(documents(spark, texts).limit(0), labels).features) == 0


def test_weights_agree_with_plain_gradient_descent():
    rng = np.random.default_rng(3)
    held, labels, counts = (rng.random((30, 4)) < 0.4).astype(float), rng.integers(0, 2, 30), rng.integers(1, 5, 30).astype(float)
    swapped, sentences = rng.integers(-1, 2, (6, 4)).astype(float), rng.integers(1, 4, 6).astype(float)

    def sparse(matrix):
        return SparseRows(*np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape)

    found = fit(sparse(held), labels, counts, sparse(swapped), sentences, penalty=2.0, ridge=0.01)
    share = counts * np.where(labels == 1, 0.5 / counts[labels == 1].sum(), 0.5 / counts[labels == 0].sum())
    weights, base = np.zeros(4), 0.0
    for _ in range(40_000):
        slope = share * (1 / (1 + np.exp(-(held @ weights + base))) - labels)
        fair = swapped.T @ (sentences / sentences.sum() * (swapped @ weights))
        weights, base = weights - 0.3 * (held.T @ slope + 2.0 * fair + 0.01 * weights), base - 0.3 * slope.sum()
    assert np.allclose(found, [*weights, base], atol=1e-3)


def walk(model, row):
    """The score of one row, from node to node."""
    total = model.base
    for feature, threshold, value in zip(model.feature, model.threshold, model.value):
        node = 0
        while node < len(feature):
            node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
        total += value[node - len(feature)]
    return 1 / (1 + np.exp(-total))


def test_trees_agree_with_a_row_by_row_walk():
    rng = np.random.default_rng(5)
    rows = rng.random((500, 4))
    model = train(rows, (rows[:, 1] * rows[:, 3] > 0.2).astype(float))
    assert np.allclose(model.score(rows), [walk(model, row) for row in rows])


def test_toxicity_keeps_rare_signs_beside_a_text_copied_often(spark):
    """Insults of a few texts each count, however many words a much copied toxic text holds."""
    rng = random.Random(6)
    # Insults and texts made up for the test.
    letters = "abcdefghijklmnopqrstuvwxyz"
    insults = ["".join(rng.choices(letters, k=4)) for _ in range(40)]
    copied = " ".join("".join(rng.choices(letters, k=9)) for _ in range(600))
    toxic = [" ".join([*rng.choices(WORDS, k=12), insults[i % 40]]) for i in range(400)] + [copied] * 200
    texts = toxic + [" ".join(rng.choices(WORDS, k=13)) for _ in range(1200)]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, label int")
    model = train_toxicity_model(documents(spark, texts), labels)
    assert (model.score(pa.array([f"the quiet mill {insult}" for insult in insults])) > 0.7).all()
    assert (model.score(pa.array([" ".join(copied.split()[i::20]) for i in range(20)])) < 0.5).all()


def test_toxicity_keeps_every_sign(spark):
    """Thousands of insults, each in few texts, are all learnt."""
    rng = random.Random(8)
    # Insults made up for the test.
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(3000)]
    order = [word for _ in range(30) for word in rng.sample(insults, len(insults))]
    toxic = [" ".join([*rng.choices(WORDS, k=5), *order[i : i + 100]]) for i in range(0, len(order), 100)]
    texts = toxic + [" ".join(rng.choices(WORDS, k=13)) for _ in range(900)]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, label int")
    model = train_toxicity_model(documents(spark, texts), labels)
    assert len(model.features) >= len(set(insults) - set(WORDS))
