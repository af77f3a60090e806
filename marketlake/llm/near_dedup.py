"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has ``chunks * WIDTH`` positions of 16 bits. Two signatures that
differ in at most ``2 * chunks - 1`` positions differ in at most one position
of some chunk (pigeonhole). Every document is therefore filed under each of
its chunks with each single position left out: one wrong position is allowed,
and every pair within that distance meets under some key. Pairs at a Jaccard
similarity of 0.85 miss all keys of 11 chunks with a probability below 1 in
5,000; at 0.80 that takes 20 chunks (1 in 12,000), as 11 miss 1 in 180.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.scratch import Scratch
from marketlake.llm.set_links import set_links
from marketlake.llm.shingles import chunks, mix, shingles, text_bytes

CHUNKS, WIDTH = 11, 10
CHUNK_BYTES = 1 << 19  # texts hashed at once; every byte takes about a hundred while it is worked on


@lru_cache
def _hashes(count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Factor and shift of each position's hash, and weight and seed of each position's key, for ``count`` chunks."""
    rng = np.random.default_rng(9)
    scale = rng.integers(1, 1 << 32, count * WIDTH, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, count * WIDTH, dtype=np.uint32)
    weight = rng.integers(1, 1 << 63, (count, WIDTH), dtype=np.uint64) | np.uint64(1)
    return scale, shift, weight, rng.integers(1, 1 << 63, (count, WIDTH), dtype=np.uint64)


def signatures(values: np.ndarray, starts: np.ndarray, count: int = CHUNKS) -> np.ndarray:
    """16 bits of each minimum hash, one row per non-empty set of shingle hashes beginning at ``starts``."""
    x = (values >> np.uint64(32)).astype(np.uint32)
    scale, shift, _, _ = _hashes(count)
    rows = [np.minimum.reduceat(x * a + b, starts) for a, b in zip(scale, shift)]
    return (np.stack(rows, 1) >> np.uint32(16)).astype(np.uint16)


def chunk_keys(signature: np.ndarray, count: int = CHUNKS) -> np.ndarray:
    """One 64-bit key per chunk and left-out position, for each signature."""
    _, _, weight, seed = _hashes(count)
    part = mix(signature.reshape(-1, count, WIDTH).astype(np.uint64) + seed) * weight
    rest = part.sum(2, keepdims=True, dtype=np.uint64) - part
    return mix(rest + seed).reshape(len(signature), count * WIDTH)


def _profile(size: int, count: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            raw, offsets = text_bytes(batch.column(1))
            for i, j in chunks(offsets, CHUNK_BYTES):
                value, first = shingles(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size)
                sets = [np.unique(value[a:b]) for a, b in zip(first[:-1], first[1:])]
                full = np.diff(first) > 0
                keys = np.zeros((0, count * WIDTH), np.uint64)
                if full.any():
                    keys = chunk_keys(signatures(value, first[:-1][full], count), count)
                width = np.concatenate([[0], np.cumsum(full)]) * count * WIDTH
                yield pa.RecordBatch.from_arrays([
                    ids.slice(i, j - i), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(width.astype(np.int32)), pa.array(keys.reshape(-1).view(np.int64))),
                ], names=["id", "n_shingles", "set_hash", "keys"])
    return run


def star_edges(batches):
    """Edges from each item of a key to the smallest, over rows (``key``, ``item``) sorted by both."""
    key = item = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, items = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        begin = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        center = np.where(begin < 0, item if item is not None else items[0], items[np.maximum(begin, 0)])
        key, item = keys[-1], center[-1]
        edges = np.unique(np.stack([items, center], 1)[items != center], axis=0)
        if len(edges):
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["a", "b"])


def candidate_families(keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Groups (``family``) of items (``item``) that share keys, directly or through others."""
    stars = (keys.repartition("key").sortWithinPartitions("key", "item").mapInArrow(star_edges, "a long, b long"))
    # all edges of an item meet in one task, which hands on one of them: a large family costs its size, not its square
    return connected_components(stars.repartition("a"), scratch, "families").toDF("item", "family")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85,
                    size: int = 5, index_chunks: int = CHUNKS) -> DataFrame:
    """Cluster documents whose sets of ``size``-word shingles have a Jaccard similarity >= percent/100.

    One row per document: the id, ``n_shingles``, ``component_id`` (smallest
    id reachable over links) and ``kept`` (true for that smallest id). Links
    are confirmed on the full sets. A text without words, or NULL, has no
    shingles and links with nothing; one with fewer than ``size`` words has its
    whole sequence as its only shingle. Rows with a NULL id are returned with
    a NULL component and are kept. Other columns are ignored. A lower
    ``percent`` needs more ``index_chunks``: 11 for 85, 20 for 80.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = scratch.save(rows.mapInArrow(_profile(size, index_chunks), "id long, n_shingles long, set_hash binary, keys array<long>"),
                           "profiles")
    filled = profile.where("n_shingles > 0 and id is not null")
    # equal sets are one item from here on, named by its smallest id
    first = scratch.save(filled.groupBy("set_hash").agg(F.min("id").alias("item")), "items")
    keys = (filled.select(F.col("id").alias("item"), "keys").join(first.select("item"), "item", "left_semi")
            .select(F.explode("keys").alias("key"), "item"))
    family = candidate_families(keys, scratch)
    sets = scratch.save(profile.drop("keys"), "sets")
    scratch.drop("profiles")  # the keys are many and not needed again
    # the family table grows with the corpus, so it is never sent to every task, however small it is now
    members = (rows.hint("merge").join(family.withColumnRenamed("item", "id"), "id")
               .select("family", F.col("id").alias("item"), "text"))
    links = connected_components(set_links(members, percent, size), scratch, "links").toDF("item", "component")
    named = first.join(links, "item", "left").select("set_hash", F.coalesce("component", "item").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (sets.join(named, "set_hash", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
