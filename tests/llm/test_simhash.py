"""SimHash groups against a brute-force version on made-up texts."""

import itertools
import random

import numpy as np
import xxhash

from orderlens.llm.components import connected_components
from orderlens.llm.simhash import covering_masks, fingerprint_links, near_duplicate_groups


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(bits, radius):
    """Smallest id reachable over links, for every id."""
    root = {i: i for i in bits}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(sorted(bits), 2):
        if (bits[i] ^ bits[j]).bit_count() <= radius:
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return {i: find(i) for i in bits}


def odd_texts():
    rng = random.Random(7)
    vocabulary = ["Wort", "mañana", "the", "of", "ship", "x" * 40, "日本", "A B", "#1"]
    texts = [None, "", " \n\t", "one", "one two", "One  TWO", "a b c", "é", "É", "a\x0bb\x0cc\rd"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 400]))
        texts += [" ".join(words), "\n".join(words), " ".join([*words[:-1], "changed"])]
    return texts


def test_groups_match_brute_force(spark):
    texts = odd_texts()
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, bits int").repartition(5)
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    bits = {i: brute_fingerprint(t) for i, t, *_ in rows}
    groups = brute_components(bits, 3)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{bits[i]:016x}", groups[i]) for i in bits
    }


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_some_mask_avoids_any_three_bits():
    masks = covering_masks(3)
    for bits in itertools.combinations(range(64), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_links_connect_crowded_buckets(spark):
    """Fingerprints crowded around few centres, dealt out in blocks far smaller than their buckets."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(150)}
    nodes = {i: b for i, b in enumerate(sorted(bits))}
    rows = [(i, int(np.uint64(b).astype(np.int64))) for i, b in nodes.items()]
    links = fingerprint_links(spark.createDataFrame(rows, "node long, bits long"), 3, block_rows=10)
    roots = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {i: roots.get(i, i) for i in nodes} == brute_components(nodes, 3)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (None, 3), (900, 901)], "a long, b long")
    roots = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert roots == {**{i: 0 for i in range(1, 201)}, 901: 900}
