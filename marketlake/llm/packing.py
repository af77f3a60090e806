"""Pack tokenised documents into training sequences by bounded-space online best fit.

A task keeps a fixed number of open bins, filed by free space, with a bitset
of the spaces in use: the tightest bin that takes a piece is its lowest set
bit at or above the piece's length. When too many bins are open, the fullest
closes first. Pieces come longest first within a task, which leaves short
ones to fill the gaps.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "id long, piece int, start long, length long, ids binary"
LONG_BLANKS = 10_000
_encoders: dict[str, object] = {}


def vocabulary_encoder(path: str):
    """An encoder for the byte-level BPE vocabulary stored in a ``tokenizer.json`` file.

    Each byte stands in such a file as one printable character. The merge
    order is the order of ids, so the ids alone define the encoding; tiktoken
    applies it several times faster than the library that wrote the file.
    Special tokens in a text become their own ids, as that library has it.
    """
    if path not in _encoders:
        import tiktoken

        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items()
                 if token not in special}
        _encoders[path] = tiktoken.Encoding("stored", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return _encoders[path]


def encode(path: str, text: str) -> np.ndarray:
    """The ids of one text. A very long run of blanks overflows tiktoken's splitting, so such a text goes to tokenizers."""
    if len(text) > LONG_BLANKS and re.search(rf"\s{{{LONG_BLANKS}}}", text):
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    return vocabulary_encoder(path).encode_to_numpy(text, allowed_special="all")


def _cut(path: str, capacity: int, end_id: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out: list[list] = [[], [], [], [], []]
                part = batch.slice(at, 256)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encode(path, text or ""), end_id).astype("<u4")
                    first = (len(ids) - 1) % capacity + 1
                    ends = [first, *range(first + capacity, len(ids) + 1, capacity)]
                    for n, (a, b) in enumerate(zip([0, *ends], ends)):
                        for column, value in zip(out, (doc, n, a, b - a, ids[a:b].tobytes())):
                            column.append(value)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                                 names=["id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are cut; their first piece may be
    shorter than the rest. ``ids`` holds a piece's ids as little-endian
    unsigned 32-bit numbers. NULL counts as the empty text.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(_cut(tokenizer, capacity, end_id), _PIECE).withColumnRenamed("id", id_col)


class OpenBins:
    """At most ``limit`` open bins, each with its number and free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while some open bin has s free
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The bin that takes a piece of this length, and the offset in it."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(number)
            self.spaces |= 1 << left
            self.open += 1
        return number, self.capacity - space


def _pack(capacity: int, open_bins: int):
    def run(batches):
        bins = OpenBins(capacity, open_bins)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + b for b, _ in places], pa.int64()),
                 pa.array([o for _, o in places], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int = 2048, open_bins: int = 1 << 16,
         rows_per_task: int = 200_000) -> DataFrame:
    """Give every piece a place: adds ``sequence_id`` and a gapless ``offset`` in that sequence.

    ``pieces`` has a long ``length`` of 1 to ``capacity``; its other columns pass
    through, but for earlier places. Each task packs an even random share of the pieces by itself, so the loss
    is at most its few last sequences.
    """
    tasks = max(1, -(-pieces.count() // rows_per_task))
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    spread = pieces.withColumn("__deal", F.pmod(F.xxhash64(*columns), tasks))
    dealt = (spread.repartition("__deal") if tasks > 1 else spread.coalesce(1))
    ordered = dealt.sortWithinPartitions(F.desc("length"), *[c for c in columns if c != "length"]).select(*columns)
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return ordered.mapInArrow(_pack(capacity, open_bins), schema)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
