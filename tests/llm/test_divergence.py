"""Source divergences against a plain version in whole numbers, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm.divergence import source_divergences

DOCS = "doc_id long, text string, lang string, source string, item string, p double"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least=10, top=10):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang = lang or ""
        found = Counter(re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))
        counts[lang, source or ""].update(found)
        documents[lang].update(found.keys())
    result = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))

        def apart(a, b, t):
            return (a[t] - b[t]) ** 2 // (a[t] + b[t])

        for s, count in groups.items():
            pairs = [(sum(apart(p[s], p[o], t) for t in kept), o) for o in groups if o != s]
            terms = [(apart(p[s], q, t), t) for t in kept if count[t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                result |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    return result


def run(spark, rows, **sizes):
    docs = spark.createDataFrame([(i, *row, "clash", 0.5) for i, row in enumerate(rows)], DOCS).repartition(5)
    found = [tuple(r) for r in source_divergences(docs, **sizes).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "The", "mañana", "MAÑANA", "日本", "x1y", "it's", "42", "\x00a\x7fb", *(f"w{chr(97 + i)}" for i in range(26))]
    made = [(None, "en", "web"), ("", None, "web"), ("1 2 3", "fr", None), ("rare words", "de", "a"), (None, "de", "b")]
    for _ in range(300):
        source = rng.choice(["web", "news", "books", None, *"abcdefgh"])
        text = " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.choice([1, 5, 80])))
        made.append((text, rng.choice(["en", "en", "en", "fr", None]), source))
    return made + made[-40:] + [("the " * 300_000, "en", "web")]


@pytest.mark.parametrize("sizes", [{}, {"source_block": 3, "term_block": 4}])
def test_matches_plain_version_however_the_work_is_cut(spark, rows, sizes):
    assert run(spark, rows, **sizes) == plain(rows)


def test_no_kept_terms_and_no_documents(spark):
    few = [("one two", "en", "a"), ("three", "en", "b"), (None, "en", None)]
    assert run(spark, few) == plain(few)
    assert run(spark, []) == set()
