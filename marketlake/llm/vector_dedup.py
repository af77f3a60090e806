"""Near-duplicate embeddings by cross-polytope hashing with several probes.

A vector is rotated at random (three rounds of sign flips and a fast Hadamard
transform) and falls into the cell of its nearest signed axis; two such cells
make a bucket. ``TABLES`` independent tables and, in each, the buckets of the
second-nearest axes let close vectors meet. Pairs that meet are verified by
their exact cosine and counted in one bucket only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.blocks import deal_blocks
from marketlake.llm.components import connected_components, forest
from marketlake.llm.scratch import Scratch
from marketlake.llm.shingles import mix

TABLES = 8
BLOCK_ROWS = 1000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    width = 1
    while width < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
        width *= 2
    return x


def bucket_keys(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Three buckets per table for each row: the nearest cells, and either cell replaced by the second-nearest."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, 2, 3, size))
    keys = []
    for table in range(tables):
        best, second = [], []
        for flips in signs[table]:
            x = padded
            for flip in flips:
                x = hadamard(x * flip)
            top = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            value = np.take_along_axis(x, top, 1)
            first = np.argmax(np.abs(value), axis=1)
            cell = 2 * top + (value < 0)
            best.append(cell[np.arange(len(x)), first])
            second.append(cell[np.arange(len(x)), 1 - first])
        for a, b in ((best[0], best[1]), (second[0], best[1]), (best[0], second[1])):
            keys.append((table * 2 * size + a) * 2 * size + b)
    return np.stack(keys, 1)


def _hash(tables: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                item, label, copies, vectors = part.columns
                lengths = np.asarray(vectors.value_lengths())
                flat = np.asarray(vectors.flatten())
                ends = np.cumsum(lengths)
                for length in np.unique(lengths):
                    rows = np.flatnonzero(lengths == length)
                    x = flat[(ends[rows] - length)[:, None] + np.arange(length)]
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
                    salt = mix(np.asarray(label)[rows].astype(np.uint64) * np.uint64(4099) + np.uint64(length))
                    keys = np.sort(mix(bucket_keys(x, tables).astype(np.uint64) + salt[:, None]).view(np.int64), 1)
                    taken = pa.array(rows)
                    fixed = lambda a: pa.ListArray.from_arrays(
                        pa.array((np.arange(len(a) + 1) * a.shape[1]).astype(np.int32)), pa.array(a.reshape(-1)))
                    yield pa.RecordBatch.from_arrays(
                        [item.take(taken), label.take(taken), copies.take(taken), fixed(x), fixed(keys)],
                        names=["item", "label", "copies", "vector", "keys"])
    return run


def _compare(threshold: float):
    def settle(rows: pa.Table):
        item, label, copies, own, home = (rows.column(c).to_numpy() for c in ("item", "label", "copies", "own", "home"))
        x, keys = (np.asarray(rows.column(c).combine_chunks().flatten()).reshape(len(item), -1) for c in ("vector", "keys"))
        a, b = np.nonzero(np.triu(x @ x.T >= threshold, 1))
        good = (label[a] == label[b]) & ((own[a] != own[b]) | home[a])
        a, b = a[good], b[good]
        key = rows.column("key")[0].as_py()
        # a pair that meets in several buckets counts in the one with the lowest key
        first = np.fromiter((key == next(k for k in keys[i] if k in keys[j]) for i, j in zip(a, b)), bool, len(a))
        a, b = a[first], b[first]
        if not len(a):
            return None
        links = np.bincount(a, copies[b], len(item)) + np.bincount(b, copies[a], len(item))
        node, root = forest(item[a], item[b])
        touched = np.unique(np.concatenate([a, b]))
        to = dict(zip(node.tolist(), root.tolist()))
        return pa.RecordBatch.from_arrays(
            [pa.array(item[touched]), pa.array([to.get(i, i) for i in item[touched].tolist()], pa.int64()),
             pa.array(links[touched].astype(np.int64))], names=["item", "root", "links"])

    def run(batches):
        held, last = [], None
        for batch in batches:
            spot = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in ("key", "low", "high")], 1)
            if not len(spot):
                continue
            cuts = [0, *(np.flatnonzero((spot[1:] != spot[:-1]).any(1)) + 1).tolist(), len(spot)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if held and tuple(spot[a]) != last:
                    out = settle(pa.Table.from_batches(held)) if sum(map(len, held)) > 1 else None
                    if out is not None:
                        yield out
                    held = []
                held.append(batch.slice(a, b - a))
                last = tuple(spot[a])
        out = settle(pa.Table.from_batches(held)) if sum(map(len, held)) > 1 else None
        if out is not None:
            yield out
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.93, tables: int = TABLES) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    One row per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links) and ``kept`` (true for
    that smallest id). Links are never below the threshold; about 98 in 100 of
    those at the default are found. A NULL label, and a vector that is NULL,
    empty, zero or holds NULL or non-finite components, link with nothing.
    Ids must be unique and not NULL. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "vector-dedup")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    # equal vectors are one item from here on, named by its smallest id
    equal = usable.groupBy("label", "vector").agg(F.min("id").alias("item"), F.count("*").alias("copies"))
    hashed = scratch.save(equal.select("item", "label", "copies", "vector").mapInArrow(
        _hash(tables), "item long, label long, copies long, vector array<double>, keys array<long>"), "hashed")
    filed = hashed.select("*", F.explode(F.array_distinct("keys")).alias("key"))
    load = filed.groupBy("key").agg(F.count("*").alias("n"))
    share = load.where(F.col("n") > BLOCK_ROWS).select("key", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = deal_blocks(filed.join(load.where("n > 1").select("key"), "key", "left_semi"), "key", "item", share)
    found = scratch.save(dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
                         .mapInArrow(_compare(threshold), "item long, root long, links long"), "found")
    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    component = connected_components(found.select("item", "root"), scratch).toDF("item", "component")
    named = equal.join(links, "item", "left").join(component, "item", "left")
    own = usable.join(named, ["label", "vector"]).select(
        "id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"))
    return rows.select("id").join(own, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
