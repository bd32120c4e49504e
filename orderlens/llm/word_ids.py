"""Token ids of whole texts from the ids of their distinct words.

For tokenizers that drop white space and never look across it, a text's ids are
its words' ids in a row.  A word is encoded once, however often it
occurs, and a worker process remembers a bounded number of words from slice to
slice and task to task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from orderlens.llm.arrow_text import find_words
from orderlens.llm.ragged import offsets_of, take_rows

MOST_WORDS = 1_000_000


class WordIds:
    """Encodes texts with a function that gives the ids of a list of words as offsets and values."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode_words = encode_words
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int64)
        self.offsets = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text, as offsets and values; a null text is empty."""
        found = find_words(texts)
        hashes, firsts, codes = np.unique(found.hashes(), return_index=True, return_inverse=True)
        if len(self.keys) > MOST_WORDS:
            self.forget()
        new = ~np.isin(hashes, self.keys, assume_unique=True)
        if new.any():
            offsets, ids = self.encode_words(found.pick(firsts[new]))
            keys = np.concatenate([self.keys, hashes[new]])
            order = np.argsort(keys)
            self.rows = np.concatenate([self.rows, len(self.offsets) - 1 + np.arange(len(offsets) - 1)])[order]
            self.keys = keys[order]
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + offsets[1:]])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        rows = self.rows[np.searchsorted(self.keys, hashes)]
        offsets, ids = take_rows(self.offsets, self.ids, rows[codes] if len(codes) else codes)
        return offsets[found.bounds], ids


def ids_with_parts(
    words: list[str], special: dict[str, int], split: Callable[[str], list[str]], encode_words: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words of which some hold special tokens' texts: those give the tokens' ids, the rest is encoded around them."""
    parts: dict[int, list[int]] = {}
    plain = list(words)
    for i, word in enumerate(words):
        if any(s in word for s in special):
            parts[i] = []
            for part in filter(None, split(word)):
                parts[i].append(-special[part] - 1 if part in special else len(plain))
                if part not in special:
                    plain.append(part)
            plain[i] = ""
    offsets, ids = encode_words(plain)
    if not parts:
        return offsets, ids
    ids_of = [ids[offsets[i] : offsets[i + 1]] for i in range(len(words))]
    for i, made in parts.items():
        ids_of[i] = np.concatenate([[-p - 1] if p < 0 else ids[offsets[p] : offsets[p + 1]] for p in made])
    return offsets_of(np.array([len(x) for x in ids_of])), np.concatenate(ids_of).astype(np.int64)
