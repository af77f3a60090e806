"""Gradient-boosted trees for a 0/1 label, grown from histograms that Spark tasks add up.

Every row is reduced once to a small code per input column. One Spark job then
serves one level of the current trees of all models that are fitted together:
each task sums gradients, curvatures and rows per tree node and code of its
own rows, and the splits are chosen from these sums. What a job returns grows
with the number of nodes and codes, never with the rows. Up to ``TASK_ROWS``
rows take less time than the jobs would: each model then grows whole in a task
of its own.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1_000_000  # most rows that one task holds
TASK_ROWS = 400_000  # so many (some 10 MB) take less time in one task than a job per level takes to start
ROUND_TREES = 5  # trees after which margins are rounded to single precision
RESTART_ROUNDS = 50  # trees after which margins are computed from the first rows, which keeps the lineage short
LAST = np.iinfo(np.int32).max


@dataclass(frozen=True)
class TreeSettings:
    """Settings of one model; ``inputs`` names the columns that it may split on."""

    rounds: int
    learning_rate: float
    min_leaf_rows: int
    max_depth: int
    inputs: tuple[str, ...]
    l2: float = 0.0


@dataclass
class Coding:
    """The codes of every column, each from 0: ranges of a number's values, or the slots of a category."""

    edges: dict[str, list[float]]  # upper edges of the ranges but the last
    slots: dict[str, int]  # numbers of slots; rows without one have code 0

    def __post_init__(self):
        self.columns = [*self.edges, *self.slots]
        self.widths = np.array([len(e) + 1 for e in self.edges.values()] + [n + 1 for n in self.slots.values()])

    def encode(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """One row of codes per column."""
        found = [np.searchsorted(e, v) for e, v in zip(self.edges.values(), values)] + list(values[len(self.edges):])
        return np.stack(found).astype(np.min_scalar_type(int(self.widths.max())))


@dataclass
class Trees:
    """Complete binary trees: rows whose code lies in (low, high] go left; the children of node i are 2 i + 1 and 2 i + 2."""

    column: np.ndarray
    low: np.ndarray
    high: np.ndarray
    leaf: np.ndarray

    def part(self, first: int, last: int | None = None) -> "Trees":
        return Trees(*(a[first:last] for a in (self.column, self.low, self.high, self.leaf)))

    def place(self, tree: int, codes: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row reaches after some levels, counted from the level's first."""
        node = np.zeros(codes.shape[1], np.int64)
        for level in range(levels):
            node = self.descend(tree, codes, node, level)
        return node

    def descend(self, tree: int, codes: np.ndarray, node: np.ndarray, level: int) -> np.ndarray:
        """The child that each row of a level's nodes goes to."""
        nodes, rows = slice(2**level - 1, 2 ** (level + 1) - 1), codes.shape[1]
        column, low, high = (a[tree][nodes] for a in (self.column, self.low, self.high))
        code = codes.ravel().take((column * rows).take(node) + np.arange(rows))
        right = code > high.take(node)
        if (low >= 0).any():
            right |= code <= low.take(node)
        return 2 * node + right

    def margin(self, codes: np.ndarray) -> np.ndarray:
        total = np.zeros(codes.shape[1])
        for tree, leaf in enumerate(self.leaf):
            total += leaf[self.place(tree, codes, len(leaf).bit_length() - 1)]
        return total


@dataclass
class BoostedTrees:
    """A fitted model; ``probability`` takes the columns of its coding in order."""

    coding: Coding
    trees: Trees

    def probability(self, values: Sequence[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.trees.margin(self.coding.encode(values))))

    def to_dict(self) -> dict:
        return {"edges": self.coding.edges, "slots": self.coding.slots,
                "trees": {k: v.tolist() for k, v in vars(self.trees).items()}}

    @staticmethod
    def from_dict(stored: dict) -> "BoostedTrees":
        trees = {k: np.array(v, float if k == "leaf" else np.int64) for k, v in stored["trees"].items()}
        return BoostedTrees(Coding(stored["edges"], stored["slots"]), Trees(**trees))


class _Grower:
    """The trees of one model, grown level by level from sums over the rows."""

    def __init__(self, coding: Coding, settings: TreeSettings):
        self.settings = settings
        self.used = np.array([coding.columns.index(c) for c in settings.inputs])
        self.widths = widths = coding.widths[self.used]
        self.code = np.concatenate([np.arange(w) for w in widths])
        self.column = np.repeat(self.used, widths)
        self.begin = np.cumsum(widths) - widths
        self.ordered = self.column < len(coding.edges)
        self.first = widths[0]
        inner, many = 2**settings.max_depth - 1, settings.rounds
        self.trees = Trees(np.zeros((many, inner), np.int64), np.full((many, inner), -1), np.full((many, inner), LAST),
                           np.zeros((many, inner + 1)))

    def start(self, tree: int) -> None:
        self.tree, self.level, self.nodes, self.sums = tree, 0, np.zeros(1, np.int64), None
        self.asked = self.nodes

    def grow(self, sums: np.ndarray) -> None:
        """Split the level's nodes; ``sums`` (gradient, curvature, rows) covers the lesser child of each split node."""
        if self.sums is not None:  # the other child has the rest of its parent
            lesser, at = sums, 2 * np.arange(len(self.asked)) + self.asked % 2
            sums = np.empty((3, 2 * len(at), lesser.shape[-1]))
            sums[:, at], sums[:, at ^ 1] = lesser, self.sums - lesser
        s, level, depth = self.settings, self.level, self.settings.max_depth
        left = np.cumsum(sums, 2)
        left[:, :, self.first :] -= np.repeat(left[:, :, self.begin[1:] - 1], self.widths[1:], 2)
        left[:, :, ~self.ordered] = sums[:, :, ~self.ordered]
        total = sums[:, :, : self.first].sum(2)
        right = total[:, :, None] - left

        def worth(part):
            return part[0] ** 2 / (np.maximum(part[1], 1e-12) + s.l2)

        gain = worth(left) + worth(right) - worth(total)[:, None]
        least = max(s.min_leaf_rows, 1)
        gain[(left[2] < least) | (right[2] < least)] = -1.0
        best = gain.argmax(1)
        every = np.arange(len(best))
        split = gain[every, best] > 1e-9

        def value(part):
            return s.learning_rate * part[0] / (np.maximum(part[1], 1e-12) + s.l2)

        # a node that is not split passes its rows on to its leftmost leaf
        self.trees.leaf[self.tree, self.nodes[~split] << (depth - level)] = value(total)[~split]
        at, code = self.nodes[split] + 2**level - 1, best[split]
        self.trees.column[self.tree, at] = self.column[code]
        self.trees.high[self.tree, at] = self.code[code]
        self.trees.low[self.tree, at] = np.where(self.ordered[code], -1, self.code[code] - 1)
        children = 2 * self.nodes[split]
        left, right = left[:, every[split], code], right[:, every[split], code]
        self.level += 1
        if self.level == depth:
            self.trees.leaf[self.tree, children], self.trees.leaf[self.tree, children + 1] = value(left), value(right)
            children = children[:0]
        self.nodes = np.stack([children, children + 1], 1).ravel()
        self.asked = children + (right[2] < left[2])[: len(children)]
        self.sums = sums[:, split]

    def places(self) -> np.ndarray:
        """For each node of the level its place among those to sum, -1 for the others."""
        place = np.full(2**self.level, -1)
        place[self.asked] = np.arange(len(self.asked))
        return place

    def request(self):
        """What a task needs to know: the current tree, its level, the nodes to sum and the columns."""
        return self.trees.part(self.tree, self.tree + 1), self.level, self.places(), self.used


def _by_code(codes: np.ndarray, node: np.ndarray, places: np.ndarray, gradient, curvature, used, widths) -> np.ndarray:
    """Gradients, curvatures and rows by code of the used columns, for each node that has a place."""
    many, rows, place = places.max() + 1, None, places.take(node)
    if places.min() < 0:
        rows = np.flatnonzero(place >= 0)
        place, gradient, curvature = place.take(rows), gradient.take(rows), curvature.take(rows)
    sums, begin = np.empty((3, many, widths[used].sum())), 0
    for column in used:
        width = widths[column]
        code = codes[column] if rows is None else codes[column].take(rows)
        at = place * width + code if many > 1 else code.astype(np.int64)
        for i, w in enumerate((gradient, curvature, None)):
            sums[i, :, begin : begin + width] = np.bincount(at, w, many * width).reshape(many, width)
        begin += width
    return sums


def _slopes(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the weighted logistic loss."""
    chance = 1 / (1 + np.exp(-margin))
    return weight * (label - chance), weight * chance * (1 - chance)


def _sums(requests: dict, widths: np.ndarray):
    """Per model: gradients, curvatures and rows of the nodes asked for, by code."""
    def run(block):
        codes, label, weight, margins = block
        return {model: _by_code(codes, tree.place(0, codes, level), places, *_slopes(margins[model], label, weight), used, widths)
                for model, (tree, level, places, used) in requests.items()}
    return run


def _add(a: dict, b: dict) -> dict:
    return {model: a[model] + b[model] for model in a}


def _advance(trees: Sequence[Trees], anew: bool, rounded: bool):
    """Add the margins of further trees to each row, or set those of all trees anew."""
    def run(block):
        codes, label, weight, margins = block
        margins = np.stack([(0 if anew else m) + t.margin(codes) for m, t in zip(margins, trees)])
        return codes, label, weight, margins.astype(np.float32).astype(float) if rounded else margins
    return run


def _grow_whole(coding: Coding, settings: TreeSettings, block) -> Trees:
    """All trees of one model, from a block that holds every row."""
    codes, label, weight, _ = block
    grower = _Grower(coding, settings)
    trees = grower.trees
    total, since, stored = np.zeros((3, len(label)))
    for tree in range(settings.rounds):
        if tree and tree % ROUND_TREES == 0:  # as where tasks share the rows: the trees are the same
            stored = (total if tree % RESTART_ROUNDS == 0 else stored + since).astype(np.float32).astype(float)
            since = np.zeros(len(label))
        slopes = _slopes(stored + since, label, weight)
        node = np.zeros(len(label), np.int64)
        grower.start(tree)
        while len(grower.nodes):
            level = grower.level
            grower.grow(_by_code(codes, node, grower.places(), *slopes, grower.used, coding.widths))
            node = trees.descend(tree, codes, node, level)
        leaf = trees.leaf[tree].take(node << (settings.max_depth - grower.level))
        total, since = total + leaf, since + leaf
    return trees


def _pack(coding: Coding, models: int):
    """All rows of a task as one block: codes, labels, weights and a margin per model."""
    def run(batches):
        parts = []
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            parts.append((coding.encode(columns[2:]), columns[0], columns[1]))
        if parts:
            codes, label, weight = (np.concatenate(p, -1) for p in zip(*parts))
            block = codes, label, weight, np.zeros((models, len(label)))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], names=["block"])
    return run


def code_columns(rows: DataFrame, numeric: Sequence[str], slots: dict[str, int], codes: int) -> tuple[Coding, int]:
    """Ranges of about equal numbers of rows for every number, and the number of rows."""
    shares = [i / codes for i in range(1, codes)]
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *[F.percentile_approx(c, shares, 20 * codes).alias(c) for c in numeric]).first()
    return Coding({c: sorted(set(found[c] or [])) for c in numeric}, slots), found["rows"]


def fit_boosted_trees(rows: DataFrame, numeric: Sequence[str], slots: dict[str, int], models: Sequence[TreeSettings],
                      codes: int = 255) -> list[BoostedTrees]:
    """Fit several models on the same rows by Newton boosting of the logistic loss.

    ``rows`` holds ``label``, ``weight``, the ``numeric`` columns and the slot
    number of each category in ``slots`` (0 for none, else up to the number
    given). A number is split between two of its ranges, a category into one
    slot and all others. Every tree learns from every row.
    """
    context = rows.sparkSession.sparkContext
    coding, many = code_columns(rows, numeric, slots, codes)
    whole = many <= TASK_ROWS
    tasks = 1 if whole else max(min(context.defaultParallelism, -(-many // (TASK_ROWS // 8))), -(-many // BLOCK_ROWS))
    blocks = (rows.select(F.col("label").cast("double"), F.col("weight").cast("double"), *coding.columns).repartition(tasks)
              .mapInArrow(_pack(coding, 0 if whole else len(models)), "block binary").rdd.map(lambda r: pickle.loads(r.block)))
    if whole:
        copies = blocks.flatMap(lambda b: [(i, b) for i in range(len(models))]).partitionBy(len(models), int)
        grown = dict(copies.map(lambda c: (c[0], _grow_whole(coding, models[c[0]], c[1]))).collect())
        return [BoostedTrees(coding, grown[i] if grown else _Grower(coding, s).trees) for i, s in enumerate(models)]
    growers = [_Grower(coding, s) for s in models]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    state, kept = blocks, [blocks]
    for tree in range(max(s.rounds for s in models)):
        if tree:
            anew = tree % RESTART_ROUNDS == 0
            new = [g.trees.part(0 if anew else tree - 1, tree) for g in growers]
            state = (blocks if anew else state).map(_advance(new, anew, tree % ROUND_TREES == 0)).persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(state)
        growing = {i: g for i, g in enumerate(growers) if tree < g.settings.rounds}
        for g in growing.values():
            g.start(tree)
        while growing:
            sums = state.map(_sums({i: g.request() for i, g in growing.items()}, coding.widths))
            sums = sums.treeReduce(_add) if tasks > 32 else reduce(_add, sums.collect())
            for i, g in growing.items():
                g.grow(sums[i])
            growing = {i: g for i, g in growing.items() if len(g.nodes)}
        if len(kept) > 2:  # the newest rows are stored by now
            kept.pop(1).unpersist()
    for old in kept:
        old.unpersist()
    return [BoostedTrees(coding, g.trees) for g in growers]
