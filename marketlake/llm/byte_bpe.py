"""Byte-level BPE with a rank queue on hierarchical bitmaps, and its inverse.

The pairs of neighbours that may merge wait in one bucket per merge rank. Two
levels of bitmaps tell which buckets hold any, so the next rank is two
find-first-set steps away however long the text is. Symbols form a linked
list; entries that an earlier merge has outdated are skipped when they come up.
"""

from __future__ import annotations

import base64
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.packing import SPLIT_PATTERN
from marketlake.llm.shingles import text_bytes

CACHED_WORDS = 1_000_000
CACHED_BYTES = 32
_GROUP = 8
_LOW = (1 << _GROUP) - 1
_BITS = [1 << bit for bit in range(1 << _GROUP)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankQueue:
    """Positions by merge rank; ``pop`` gives the lowest rank's first position.

    ``groups`` has a bit for every bucket in use, ``top`` one for every group. A
    queue that has been emptied can be used again.
    """

    def __init__(self, ranks: int):
        self.buckets: list[list[int]] = [[] for _ in range(ranks)]
        self.groups = [0] * ((ranks >> _GROUP) + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets[rank]
        if bucket:
            heappush(bucket, position)
            return
        bucket.append(position)
        group = rank >> _GROUP
        self.groups[group] |= _BITS[rank & _LOW]
        self.top |= 1 << group

    def pop(self) -> tuple[int, int]:
        top = self.top
        group = (top & -top).bit_length() - 1
        bits = self.groups[group]
        rank = (group << _GROUP) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        self.groups[group] = bits = bits & bits - 1
        if not bits:
            self.top = top & top - 1
        return rank, bucket.pop()


def merge_word(word: bytes, ranks: dict[bytes, int], queue: RankQueue) -> list[int]:
    """The ids of one pre-token: the lowest rank merges first, the leftmost of equals before the others.

    ``queue`` is empty, with a bucket for every rank, and is left empty.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after, before = list(range(1, size + 2)), list(range(-1, size))
    waiting = [-1] * (size + 1)  # the rank under which the pair beginning here now waits
    rank_of, push, pop = ranks.get, queue.push, queue.pop
    for i in range(size - 1):
        rank = rank_of(word[i: i + 2])
        if rank is not None:
            waiting[i] = rank
            push(rank, i)
    while queue.top:
        rank, i = pop()
        if waiting[i] != rank:
            continue
        gone = after[i]
        waiting[gone] = waiting[i] = -1
        after[i] = end = after[gone]
        before[end] = i
        if end < size:
            new = rank_of(word[i: after[end]])
            if new is not None:
                waiting[i] = new
                push(new, i)
        left = before[i]
        if left >= 0:
            new = rank_of(word[left:end])
            if new is None:
                waiting[left] = -1
            elif waiting[left] != new:
                waiting[left] = new
                push(new, left)
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i: after[i]]])
        i = after[i]
    return ids


class Encoder:
    """Encode whole texts; ids of short pre-tokens are remembered, up to a fixed number."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split, self.known = ranks, regex.compile(pattern), {}
        self.queue = RankQueue(max(ranks.values()) + 1)

    def _learn(self, word: str) -> bytes:
        raw = word.encode()
        merged = merge_word(raw, self.ranks, self.queue)
        ids = pack(f"<{len(merged)}i", *merged)
        if len(raw) <= CACHED_BYTES:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        known, learn = self.known.get, self._learn
        return b"".join([known(word) or learn(word) for word in self.split.findall(text)])


_encoders: dict[str, Encoder] = {}


def _encode(path: str):
    def run(batches):
        if path not in _encoders:
            _encoders[path] = Encoder(read_ranks(path))
        encode = _encoders[path].encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encode(text or "") for text in part.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), flat)],
                                                 names=["id", "ids"])
    return run


def _decode(path: str):
    def run(batches):
        ranks = read_ranks(path)
        listed = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            listed[rank] = token
        tokens = pa.array(listed, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(part.num_columns - 1)
                last = np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))
                flat = ids.flatten()
                raw, ends = text_bytes(tokens.take(flat)) if len(flat) else (np.zeros(0, np.uint8), np.zeros(1, int))
                ends = ends[np.concatenate([[0], last])]
                texts = [raw[a:b].tobytes() if known else None
                         for a, b, known in zip(ends[:-1], ends[1:], ids.is_valid().to_pylist())]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])
    return run


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the token ``ids`` (array of ints) of every whole text; NULL counts as the empty text.

    Pre-tokens are matches of the split pattern; text that looks like a special
    token is ordinary text. Ids may be NULL or repeat.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_encode(ranks_file), "id long, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each array of token ids stands for (NULL for NULL; NULL ids stand for nothing)."""
    ordered = encoded.select(*[c for c in encoded.columns if c != ids_col], ids_col)
    schema = ", ".join(f"`{n}` {t}" for n, t in ordered.dtypes) + ", decoded binary"
    return ordered.mapInArrow(_decode(ranks_file), schema)
