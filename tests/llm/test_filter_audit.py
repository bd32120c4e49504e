"""The filter audit against a row-by-row version on made-up texts."""

import itertools
import random
import re

from orderlens.llm.filter_audit import filter_interactions, mask_cells, text_failures

DOCS = "doc_id long, text string, source string, failed string, part int"
LABELS = "doc_id long, quality int, toxic int, part int"


def failures(rows):
    """The letters of the filters that each row fails."""
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    found = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in first and (i is None or first[text] < i),
        }
        found.append({letter for letter, failed in fails.items() if failed})
    return found


def audit(rows, labels):
    good = {i for i, quality, *_ in labels if quality == 1}
    toxic = {i for i, _, bad, *_ in labels if bad == 1}
    parts = {}
    for row, fails in zip(rows, failures(rows)):
        parts.setdefault(row[2] or "", []).append((row[0], fails))
    result = {}
    for part, docs in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                removed = [i for i, fails in left if letter in fails]
                left = [d for d in left if letter not in d[1]]
                failing = sum(letter in fails for _, fails in docs)
                alone = sum(fails == {letter} for _, fails in docs)
                lost = [sum(i in chosen for i in removed) for chosen in (good, toxic)]
                total[letter] += len(removed)
                result[part, "".join(order), step] = [len(left), len(removed), failing - len(removed), alone, *lost]
        for (of, order, step), row in result.items():
            if of == part:
                row.append(total[order[step - 1]])
    return result


def run(spark, rows, labels):
    docs = spark.createDataFrame([(*row, "clash", 7) for row in rows], DOCS).repartition(4)
    known = spark.createDataFrame([(*row, 7) for row in labels], LABELS)
    found = filter_interactions(mask_cells(text_failures(docs), known), "ABCDE").collect()
    assert len(found) == len({tuple(row[:3]) for row in found})
    return {tuple(row[:3]): list(row[3:]) for row in found}


def odd_texts():
    rng = random.Random(5)
    words = ["word", "Word", "mañana", "日本", "É", "#1", "LOUD", "x" * 30, *(f"w{i}" for i in range(200))]
    texts = [None, "", " \n\t", " a\x0bb ", "é" * 19 + "A", "é" * 18 + "A", "A" * 3, "one | two", "long " * 200_000]
    return texts + [" ".join(rng.choices(words, k=rng.choice([5, 49, 50, 120, 900]))) for _ in range(40)]


def test_every_order_matches_a_row_by_row_version(spark):
    rng = random.Random(6)
    texts = odd_texts()
    texts += rng.choices(texts, k=30)  # copies, of the null and empty text too
    rows = [(i * 3, text, rng.choice(["web", "news", "", None])) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in rng.choices(range(0, 300, 3), k=60)]
    assert run(spark, rows, labels) == audit(rows, labels)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b", "s"), (None, "a b", "s"), (None, "c", "s"), (None, "c", "t"), (4, "a b", "s"), (4, "a b", "s"), (5, "a b", "t")]
    assert run(spark, rows, [(4, 1, 0), (4, 0, 1), (None, 1, 1)]) == audit(rows, [(4, 1, 1)])


def test_empty_tables(spark):
    assert run(spark, [], []) == {}
    assert run(spark, [(1, "a", "s")], []) == audit([(1, "a", "s")], [])
