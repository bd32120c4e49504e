"""Edit-sensitive fingerprints against a plain version, and around lengths where a hash could change."""

import random
from collections import Counter

import numpy as np
import pytest

from orderlens.llm.arrow_text import mix
from orderlens.llm.order_min_hash import BLOCK, COMPONENTS, KMER_BYTES, ORDERS, order_min_hash


def one(value):
    return int(mix(np.array([value % 2**64], np.uint64))[0])


def plain(data):
    """Each component by a sort of all numbered k-mers under its order."""
    kmers = [data[i : i + KMER_BYTES] for i in range(max(1, len(data) - KMER_BYTES + 1))]
    seen, numbered = Counter(), []
    for kmer in kmers:
        kmer = int.from_bytes(kmer.ljust(KMER_BYTES, b"\0"), "little")
        numbered.append(one(one(kmer) + seen[kmer] * 0xD1342543DE82EF95))
        seen[kmer] += 1
    result = []
    for factor in ORDERS[:, 0].tolist():
        first = sorted(range(len(numbered)), key=lambda i: (numbered[i] >> 32) * factor % 2**32)[:2]
        made = 0
        for i in sorted(first):
            made = one(made ^ numbered[i])
        result.append(made)
    return result


@pytest.mark.parametrize("text", ["", "a", "12345678", "123456789", "aaaaaaaaaaaaaaaaaaaa", "ab " * 300, "mañana 日本 " * 9])
def test_matches_a_plain_version(text):
    assert order_min_hash(np.frombuffer(text.encode(), np.uint8)).tolist() == plain(text.encode())


def test_matches_a_plain_version_over_several_blocks():
    data = bytes(random.Random(1).choices(b"abcdefgh", k=2 * BLOCK + 77))
    assert order_min_hash(np.frombuffer(data, np.uint8)).tolist() == plain(data)


@pytest.mark.parametrize("power", [6, 8, 10, 11, 12, 13, 16, 20])
def test_one_more_byte_changes_little_at_any_length(power):
    rng = np.random.default_rng(power)
    data = rng.integers(97, 123, 2**power + 20, np.uint8)
    for length in range(2**power - 2, 2**power + 18, 3):
        near = np.mean(order_min_hash(data[:length]) == order_min_hash(data[: length + 1]))
        assert near > 0.9 - (0.2 if power < 8 else 0)


@pytest.mark.parametrize("length", [40, 100, 1000])
def test_components_of_short_texts_are_independent(length):
    """The share of equal components scatters no more around its mean than independent ones would."""
    rng = np.random.default_rng(length)
    shares = []
    for _ in range(300):
        data = rng.integers(97, 123, length, np.uint8)
        changed = data.copy()
        changed[length // 2] += 1
        shares.append(np.mean(order_min_hash(data) == order_min_hash(changed)))
    mean = np.mean(shares)
    assert np.std(shares) < 1.25 * (mean * (1 - mean) / COMPONENTS) ** 0.5
