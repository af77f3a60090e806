"""Exact links between texts whose word shingles overlap, inside groups of candidates.

A group may be of any size: one beyond a task's share is cut into blocks, and
every pair of blocks is compared in a task of its own. Tasks hand on a forest
of the links they found, never the pairs. Where many short texts meet although
few resemble each other, ``by_rare_shingles`` first parts them without losing a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.blocks import deal_blocks
from marketlake.llm.components import forest
from marketlake.llm.shingles import chunks, shingles, text_bytes

BLOCK_ROWS = 2000
BLOCK_BYTES = 16 << 20
FAMILY_ROWS = 100  # up to so many texts are compared with each other sooner than they are parted


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (two arrays of positions) that connect the sets as all pairs with Jaccard >= percent/100 do.

    Sets hold distinct values. Each set is compared once with those not yet
    reached, so sets that all resemble the first cost one comparison each.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    values, code = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    waiting = np.ones(len(sets), bool)
    mark = np.zeros(len(values), np.int32)
    left, right, queue = [], [], []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue.append(seed)
        while queue:
            i = queue.pop()
            low = np.searchsorted(sizes, -(-percent * sizes[i] // 100))
            high = np.searchsorted(sizes, 100 * sizes[i] // percent, "right")
            near = low + np.flatnonzero(waiting[low:high])
            if not len(near):
                continue
            own = code[ends[i] - sizes[i]: ends[i]]
            mark[own] = 1
            if 2 * len(near) > high - low:
                starts = ends[low:high] - sizes[low:high]
                common = np.add.reduceat(mark[code[starts[0]: ends[high - 1]]], starts - starts[0])[near - low]
            else:
                common = np.array([mark[code[ends[k] - sizes[k]: ends[k]]].sum() for k in near])
            mark[own] = 0
            hits = near[100 * common >= percent * (sizes[i] + sizes[near] - common)]
            waiting[hits] = False
            left.append(np.full(len(hits), i))
            right.append(hits)
            queue.extend(hits.tolist())
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate(left)], order[np.concatenate(right)]


def _distinct(value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order: the text's place, and the hash."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def _sets(batches, size: int):
    """Keys (the first three columns), items and shingle sets of some texts at a time."""
    for batch in batches:
        keys = np.stack([np.asarray(batch.column(i)) for i in range(3)], 1)
        items, (raw, offsets) = np.asarray(batch.column(3)), text_bytes(batch.column(4))
        for i, j in chunks(offsets):
            row, value = _distinct(*shingles(raw[offsets[i]: offsets[j]], offsets[i: j + 1] - offsets[i], size))
            ends = np.searchsorted(row, np.arange(j - i + 1)).tolist()
            yield keys[i:j], items[i:j], [value[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _groups(batches, size: int):
    """Items and sets of whole groups (equal keys, sorted)."""
    items, sets, key = [], [], None
    for keys, item, found in _sets(batches, size):
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if key is not None and tuple(keys[a]) != key:
                yield np.concatenate(items), sets
                items, sets = [], []
            key = tuple(keys[a])
            items.append(item[a:b])
            sets += found[a:b]
    if sets:
        yield np.concatenate(items), sets


def _link(percent: int, size: int):
    def run(batches):
        for item, sets in _groups(batches, size):
            a, b = linked(sets, percent)
            if len(a):
                node, root = forest(item[a], item[b])
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], names=["a", "b"])
    return run


def set_links(members: DataFrame, percent: int, size: int = 5) -> DataFrame:
    """Edges (``a``, ``b``) connecting items of one group as its links at Jaccard >= percent/100 do.

    ``members`` has the longs ``family`` and ``item`` and a string ``text``;
    sets are the distinct runs of ``size`` words.
    """
    share = members.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum(F.octet_length("text")) / BLOCK_BYTES),
                   F.lit(1)).cast("int").alias("blocks")).where("blocks > 1")
    dealt = deal_blocks(members, "family", "item", share).select("family", "low", "high", "item", "text")
    return (dealt.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
            .mapInArrow(_link(percent, size), "a long, b long"))


def _distinct_shingles(size: int):
    def run(batches):
        for batch in batches:
            row, value = _distinct(*shingles(*text_bytes(batch.column(2)), size))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                                              pa.array(value.view(np.int64))], names=["family", "item", "shingle"])
    return run


def by_rare_shingles(members: DataFrame, percent: int, size: int = 5, rows: int = FAMILY_ROWS) -> DataFrame:
    """Part families of more than ``rows`` short texts into smaller ones in which all their links are found.

    Of two sets that share ``percent`` of their shingles, each has a shared one
    among its rarest, as many as it may lack and one more. So a text joins one
    family per such shingle, and those that only have common ones alike never
    meet. ``members`` is as for ``set_links``, each item once per family, and is read several times.
    """
    many = members.groupBy("family").count().where(F.col("count") > rows).select("family")
    large = members.join(many, "family", "left_semi").select("family", "item", "text")
    held = large.mapInArrow(_distinct_shingles(size), "family long, item long, shingle long")
    spread = held.groupBy("family", "shingle").agg(F.count("*").alias("texts"))
    sets = held.join(spread, ["family", "shingle"]).groupBy("family", "item").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("rarest"))
    lacking = F.size("rarest") - F.ceil(F.size("rarest") * percent / 100).cast("int")
    filed = sets.select("family", "item", F.explode(F.slice("rarest", 1, lacking + 1)).alias("rare")).where("rare.texts > 1")
    parted = large.join(filed, ["family", "item"]).select(F.xxhash64("family", "rare.shingle").alias("family"), "item", "text")
    return members.join(many, "family", "left_anti").select("family", "item", "text").union(parted)
