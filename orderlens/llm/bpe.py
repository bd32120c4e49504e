"""Byte-pair encoding of whole texts, and decoding, with a public tokenizer's vocabulary.

The encoder works on all distinct new words of a partition's slice at once.  An
index maps each mergeable pair to all its positions; pairs are applied in
ascending rank, everywhere at the same time, and each merge adds the pairs it
creates to the index.  Words are independent of each other and a merge only
creates pairs that are looked up again by rank, so the result equals that of
merging each word on its own.

Supported tokenizer files: byte-level BPE with an end-of-word suffix whose
normalizer and split pattern drop white space (``check_supported``).
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.arrow_text import text_slices
from orderlens.llm.ragged import offsets_of, take_rows
from orderlens.llm.word_ids import WordIds, ids_with_parts

DECODED_IDS_BYTES = 1 << 20
WORD_BREAK, MERGED = -1, -2


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def check_supported(spec: dict) -> None:
    """Raise ValueError unless this module encodes exactly as the tokenizer file asks."""
    steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    fine = (
        steps == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["behavior"] == "Removed"
        and splits[0]["invert"]
        and spec["model"]["type"] == "BPE"
        and spec["model"]["end_of_word_suffix"]
        and spec["decoder"] is None
        and not any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    )
    if not fine:
        raise ValueError("this tokenizer's normalizer, split, model or decoder is not supported")


class BytePairEncoder:
    """Encodes words and decodes ids with the vocabulary, merges and split pattern of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        check_supported(spec)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special or ["\n"])) + ")").split
        self.tokens = {i: t.encode() for t, i in {**vocab, **self.special}.items()}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.json = tokenizer_json
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + r"|\n")
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.final = np.array([vocab[c + suffix] for c in byte_characters()], np.int64)

        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.first = np.array([vocab[a] for a, _ in merges], np.int64)
        self.second = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.width = max(self.tokens) + 3  # leaves room for the two markers
        keys = self.first * self.width + self.second
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 where it has none."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0), self.by_key[at], -1)

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """Merge a row of symbols, in which ``WORD_BREAK`` follows each word, as far as the ranks allow."""
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = self.ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, start, end in zip(ranks[[0, *cuts]].tolist(), [0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[start:end])

        index(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else np.sort(found[0])
            a, b = self.first[rank], self.second[rank]
            at = at[symbols[at] == a]
            at = at[symbols[after[at]] == b]
            if a == b and len(at) > 1:  # in a run of one symbol every other pair merges
                run = np.flatnonzero(np.append(True, at[1:] != after[at[:-1]]))
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            following = after[gone]
            symbols[at], symbols[gone] = self.merged[rank], MERGED
            after[at], before[following] = following, at
            previous = before[at]
            index(np.unique(np.concatenate([previous[previous >= 0], at])))
        return symbols[symbols != MERGED]

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each non-empty piece of a word, as offsets and values."""
        _, offsets, data = pieces.cast(pa.large_string()).buffers()
        ends = np.frombuffer(offsets, np.int64)[1 : len(pieces) + 1]
        data = np.frombuffer(data, np.uint8)[: ends[-1]]
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        symbols = self.merge(np.insert(symbols, ends, WORD_BREAK))
        breaks = np.flatnonzero(symbols == WORD_BREAK)
        return np.append(0, breaks - np.arange(len(breaks))), symbols[symbols != WORD_BREAK]

    @cached_property
    def library(self) -> Tokenizer:
        """The ``tokenizers`` library's own encoder: large, and hardly ever needed."""
        return Tokenizer.from_str(self.json)

    def split_by_library(self, word: str) -> list[str]:
        """The pieces of a word as the ``tokenizers`` library normalizes and splits it."""
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return [bytes(self.byte_of[c] for c in piece).decode() for piece, _ in pieces]

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, as offsets and values; words hold no ASCII white space.

        Python and the tokenizers library know different versions of Unicode.
        Words with characters that Python does not know are split by the library.
        """
        unknown = {c for c in set().union(*words) if c > "\x7f" and unicodedata.category(c) == "Cn"}
        if not unknown:
            return self.encode_known(words)
        odd = [i for i, word in enumerate(words) if not unknown.isdisjoint(word)]
        pieces = [self.split_by_library(words[i]) for i in odd]
        words = list(words)
        for i in odd:
            words[i] = ""
        offsets, ids = self.encode_known(words)
        found = np.split(ids, offsets[1:-1])
        if any(pieces):
            piece_offsets, piece_ids = self.encode_pieces(pa.array([p for word in pieces for p in word]))
            ends = offsets_of(np.array([len(word) for word in pieces]))
            for i, a, b in zip(odd, ends[:-1], ends[1:]):
                found[i] = piece_ids[piece_offsets[a] : piece_offsets[b]]
        return offsets_of(np.array([len(x) for x in found])), np.concatenate(found)

    def encode_known(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode_plain`` for words whose characters Python knows."""
        joined = unicodedata.normalize("NFC", "\n".join([*words, ""])).replace("Σ", "σ").lower()
        pieces = pa.array(self.pieces.findall(joined), pa.large_string()).dictionary_encode()
        codes = pieces.indices.to_numpy()
        if not len(codes):
            return np.zeros(1, np.int64), np.zeros(0, np.int64)
        line_end = pieces.dictionary.index("\n").as_py()
        others = pc.filter(pieces.dictionary, pc.not_equal(pieces.dictionary, "\n"))
        ends = np.flatnonzero(codes == line_end)
        word_offsets = np.append(0, ends - np.arange(len(ends)))
        codes = codes[codes != line_end]
        codes = codes - (codes > line_end)
        if not len(codes):
            return word_offsets, np.zeros(0, np.int64)
        offsets, ids = take_rows(*self.encode_pieces(others), codes)
        return offsets[word_offsets], ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each word, as offsets and values, special tokens' texts included."""
        return ids_with_parts(words, self.special, self.split_special, self.encode_plain)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts with a space between two, special tokens included; unknown ids are left out."""
        return b" ".join([self.tokens[i] for i in ids.tolist() if i in self.tokens])


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[BytePairEncoder, WordIds]:
    """The encoder of a worker process, with the words it has met."""
    encoder = BytePairEncoder(tokenizer_json)
    return encoder, WordIds(encoder.encode_words)


def _broadcast_text(df: DataFrame, path: str):
    return df.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace the text column by its token ids.

    ``ids_col`` is binary: the ids as little-endian unsigned 32-bit integers.
    All other columns stay, apart from one already named ``ids_col``.  Null,
    empty and blank texts give no ids.
    """
    tokenizer = _broadcast_text(docs, tokenizer_path)
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(*(F.col(f"`{c}`") for c in others), F.col(f"`{text_col}`").alias(ids_col))
    schema = rows.withColumn(ids_col, F.lit(b"")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, words = _encoder(tokenizer.value)
        for part in text_slices(batches, ids_col):
            offsets, ids = words.encode(part[ids_col])
            data = pa.py_buffer(ids.astype("<u4"))
            packed = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 4).astype(np.int32)), data])
            yield pa.record_batch([*(part[c] for c in others), packed], [*others, ids_col])

    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids", decoded_col: str = "decoded") -> DataFrame:
    """Add the text of each row's ids: its tokens as the vocabulary writes them, with a space between two.

    Null ids give an empty text.  A column already named ``decoded_col`` is replaced.
    """
    tokenizer = _broadcast_text(encoded, tokenizer_path)
    others = [c for c in encoded.columns if c != decoded_col]
    rows = encoded.select(*(F.col(f"`{c}`") for c in others))
    schema = rows.withColumn(decoded_col, F.lit("")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _encoder(tokenizer.value)
        for part in text_slices(batches, ids_col, DECODED_IDS_BYTES):
            texts = [encoder.decode(np.frombuffer(x or b"", "<u4")) for x in part[ids_col].to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*others, decoded_col])

    return rows.mapInArrow(run, schema)
