"""Token ids of a corpus in raw binary files, with constant-time access by document id.

``write_token_store`` encodes documents and writes, below one folder,

* ``ids-<shard>.bin``: the token ids of consecutive documents, by ascending
  document id, as little-endian unsigned 16-bit integers (32-bit if the
  vocabulary needs them), without any framing;
* ``index-<part>.npz``: for the documents whose id hashes to that part, a
  minimal perfect hash function and, in its order, a fingerprint of each id, the
  shard and where in it the document's ids begin and how many there are.

The hash function maps the n ids of a part to 0..n-1 without storing them; the
fingerprint tells ids that are not in the store.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.arrow_text import key_groups, runs, text_slices
from orderlens.llm.id_ranges import id_bounds
from orderlens.llm.ragged import offsets_of
from orderlens.llm.word_ids import WordIds, ids_with_parts

SHARD_TEXT_BYTES = 64 << 20
PART_DOCUMENTS = 100_000
READ_IDS = 1 << 20
ABSENT = -1


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of integer keys (splitmix64)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n known distinct keys to 0..n-1, one each, in about three bits a key.

    Keys are hashed into a bit array of twice their number; those alone on their
    bit keep it, the others go on to a next, smaller array.  A key's value is the
    number of bits set before its own, counted from stored sums for every 64 bits.
    """

    def __init__(self, words: list[np.ndarray], before: list[np.ndarray]):
        self.words, self.before = words, before

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words, before, seen = [], [], 0
        while len(keys):
            size = 64 * (2 * len(keys) // 64 + 1)
            at = (mix(keys, len(words)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            counts = offsets_of(np.bitwise_count(words[-1]))
            before.append(seen + counts[:-1])
            seen += int(counts[-1])
            keys = keys[~alone[at]]
        return cls(words, before)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Value of each key; for keys never seen any value, or ``ABSENT``."""
        values, left = np.full(len(keys), ABSENT, np.int64), np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.words, self.before)):
            at = mix(keys[left], level) % np.uint64(64 * len(words))
            word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            values[left[hit]] = (before[word] + lower)[hit]
            left = left[~hit]
        return values


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


class _SharedFile:
    """A file that gets its name only once it is whole, so that a repeated or lost task leaves no part of one."""

    def __init__(self, folder: str, name: str):
        self.files, path = _open_folder(folder)
        self.path, self.made = f"{path}/{name}", f"{path}/.{name}.{uuid.uuid4().hex}"
        self.stream = self.files.open_output_stream(self.made)

    def write(self, data) -> None:
        self.stream.write(data)

    def close(self) -> None:
        self.stream.close()
        self.files.move(self.made, self.path)


class LibraryEncoder:
    """The ``tokenizers`` library over distinct words, each group of words in one call.

    A special token between two words marks where the next one begins.
    """

    GROUP = 200
    GROUPS_AT_ONCE = 50

    def __init__(self, tokenizer_json: str):
        # One thread per task: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.mark, self.mark_id = next(iter(self.special.items()))

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        groups = [self.mark.join([*words[i : i + self.GROUP], ""]) for i in range(0, len(words), self.GROUP)]
        made = [np.zeros(0, np.int64)]
        for i in range(0, len(groups), self.GROUPS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(groups[i : i + self.GROUPS_AT_ONCE], add_special_tokens=False)
            made += [np.array(x.ids, np.int64) for x in encoded]
        ids = np.concatenate(made)
        ends = np.flatnonzero(ids == self.mark_id)
        return np.append(0, ends - np.arange(len(ends))), ids[ids != self.mark_id]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return ids_with_parts(words, self.special, self.split, self.encode_plain)


@lru_cache(maxsize=1)
def _library_words(tokenizer_json: str) -> WordIds:
    """The encoder of a worker process, with the words it has met."""
    return WordIds(LibraryEncoder(tokenizer_json).encode_words)


def write_token_store(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode documents into a token store below ``folder``, a new path on storage that all executors share.

    The tokenizer must drop white space and never look across it.  ``end_id`` is
    written after each document.  Null texts are empty.  Rows with a null id are
    left out, since nothing could ask for them; of rows with the same id the
    index finds the first written.

    Returns one row per written document: ``doc_id``, ``shard``, ``offset``
    (ids of the shard before it), ``start`` (ids of all documents before it) and
    ``n_tokens``.
    """
    spark = docs.sparkSession
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    text = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    bounds = id_bounds(rows, SHARD_TEXT_BYTES)
    cuts = spark.sparkContext.broadcast(bounds)
    width = "<u2" if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 and (end_id or 0) < 1 << 16 else "<u4"
    files, path = _open_folder(folder)
    files.create_dir(path, recursive=True)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _library_words(text.value)
        for part in text_slices(batches, "text"):
            offsets, ids = words.encode(part["text"])
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            doc_ids = part["doc_id"].to_numpy()
            data = ids.astype(width)
            packed = pa.Array.from_buffers(
                pa.binary(), len(doc_ids), [None, pa.py_buffer((offsets * data.itemsize).astype(np.int32)), pa.py_buffer(data)]
            )
            shard = np.searchsorted(cuts.value, doc_ids, "right").astype(np.int32)
            yield pa.record_batch({"shard": shard, "doc_id": doc_ids, "ids": packed})

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, file, written = None, None, 0
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, end in runs(shards):
                if shards[start] != shard:
                    if file:
                        file.close()
                    shard, written = shards[start], 0
                    file = _SharedFile(folder, f"ids-{shard:05d}.bin")
                part = batch.slice(start, end - start)
                _, offsets, data = part["ids"].buffers()
                offsets = np.frombuffer(offsets, np.int32)[part["ids"].offset :][: len(part["ids"]) + 1].astype(np.int64)
                if data is not None:
                    file.write(data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])))
                offsets = (offsets - offsets[0]) // np.dtype(width).itemsize
                yield pa.record_batch({"doc_id": part["doc_id"], "shard": part["shard"], "offset": written + offsets[:-1], "n_tokens": np.diff(offsets)})
                written += int(offsets[-1])
        if file:
            file.close()

    encoded = rows.mapInArrow(encode, "shard int, doc_id long, ids binary")
    by_shard = encoded.repartitionById(len(bounds) + 1, "shard").sortWithinPartitions("shard", "doc_id", "ids")
    written = by_shard.mapInArrow(write, "doc_id long, shard int, offset long, n_tokens long").checkpoint()

    totals = written.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    # One row of two numbers per shard: small enough to sum in one task and to broadcast.
    earlier = F.sum("total").over(Window.orderBy("shard")) - F.col("total")
    totals = totals.select("shard", earlier.alias("first"))
    placed = written.join(F.broadcast(totals), "shard").withColumn("start", F.col("first") + F.col("offset")).drop("first")
    _write_index(placed, folder, width)
    return placed.select("doc_id", "shard", "offset", "start", "n_tokens")


def _part_of(parts: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")


COLUMNS = ("shard", "offset", "start", "n_tokens")


def _write_index(placed: DataFrame, folder: str, width: str) -> None:
    parts = placed.count() // PART_DOCUMENTS + 1

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in key_groups(batches, "part"):
            keys, firsts = np.unique(rows["doc_id"].to_numpy(), return_index=True)
            function = PerfectHash.build(keys)
            order = np.argsort(function(keys))
            levels = {f"words{i}": w for i, w in enumerate(function.words)} | {f"before{i}": b for i, b in enumerate(function.before)}
            data = io.BytesIO()
            fingerprints = (mix(keys[order], -2) >> np.uint64(32)).astype(np.uint32)
            np.savez(data, fingerprints=fingerprints, **levels, **{c: rows[c].to_numpy()[firsts[order]] for c in COLUMNS})
            file = _SharedFile(folder, f"index-{part:05d}.npz")
            file.write(data.getvalue())
            file.close()
            yield pa.record_batch({"part": pa.array([part], pa.int32())})

    rows = placed.select(_part_of(parts).alias("part"), "doc_id", *COLUMNS)
    rows = rows.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "start")
    rows.mapInArrow(build, "part int").count()
    file = _SharedFile(folder, "store.txt")
    file.write(f"{parts} {width}".encode())
    file.close()


def read_token_store(spark: SparkSession, folder: str, keys: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Look up documents by id in a token store and read their ids back from its files.

    Returns a row per key found: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, binary, as little-endian unsigned
    32-bit integers.  Null and unknown keys give no row; one in four billion
    unknown keys may be taken for a known one, whose fingerprint it shares.
    """
    files, path = _open_folder(folder)
    parts, width = files.open_input_stream(f"{path}/store.txt").read().decode().split()
    size = np.dtype(width).itemsize

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in key_groups(batches, "part"):
            files, path = _open_folder(folder)
            if files.get_file_info(f"{path}/index-{part:05d}.npz").type != fs.FileType.File:
                continue  # no document fell in this part
            with files.open_input_file(f"{path}/index-{part:05d}.npz") as file:
                index = np.load(io.BytesIO(file.read()))
                index = {name: index[name] for name in index.files}
            levels = sum(name.startswith("words") for name in index)
            function = PerfectHash([index[f"words{i}"] for i in range(levels)], [index[f"before{i}"] for i in range(levels)])
            doc_ids = rows["doc_id"].to_numpy()
            at = function(doc_ids)
            known = (at != ABSENT) & (index["fingerprints"][at] == (mix(doc_ids, -2) >> np.uint64(32)))
            yield pa.record_batch({"doc_id": doc_ids[known], **{c: index[c][at[known]] for c in COLUMNS}})

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, file = None, None
        for batch in batches:
            shards, offset, count = (batch[c].to_numpy() for c in ("shard", "offset", "n_tokens"))
            block = (np.cumsum(count) - count) // READ_IDS
            for start, end in runs(shards.astype(np.int64) << 32 | block):
                if shards[start] != shard:
                    shard = shards[start]
                    files, path = _open_folder(folder)
                    file = files.open_input_file(f"{path}/ids-{shard:05d}.bin")
                found = []
                for at, n in zip(offset[start:end].tolist(), count[start:end].tolist()):
                    if file.tell() != at * size:
                        file.seek(at * size)
                    found.append(np.frombuffer(file.read(n * size), width).astype("<u4").tobytes())
                part = batch.slice(start, end - start)
                yield pa.record_batch([part["doc_id"], part["start"], part["n_tokens"], pa.array(found, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    rows = keys.select(F.col(id_col).cast("long").alias("doc_id")).where("doc_id is not null")
    rows = rows.withColumn("part", _part_of(int(parts))).repartition(int(parts), "part").sortWithinPartitions("part")
    found = rows.mapInArrow(look_up, "doc_id long, shard int, offset long, start long, n_tokens long")
    in_order = found.repartition("shard").sortWithinPartitions("shard", "offset")
    return in_order.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
