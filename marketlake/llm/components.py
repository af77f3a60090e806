"""Connected components of a large edge list, by alternating star contractions.

Each round is two grouped minima and joins over the remaining edges, so a
node with very many neighbours is combined map-side and its join can be
split. Rounds are written to the shared folder, which keeps plans short and
lets a job go on after an executor is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch


EDGES_PER_TASK = 500_000


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node reachable) for every node of these edges that is not itself the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _contract(batches):
    """Replace a task's edges by forests that connect the same nodes, holding about EDGES_PER_TASK at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(np.stack([np.asarray(batch.column(i)) for i in (0, 1)]))
        size += batch.num_rows
        if size > EDGES_PER_TASK:
            held = [np.stack(forest(*np.concatenate(held, 1)))]
            size = held[0].shape[1]
            if 2 * size > EDGES_PER_TASK:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], names=["a", "b"])
                held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in forest(*np.concatenate(held, 1))], names=["a", "b"])


def _settled(state: DataFrame) -> bool:
    """Whether every node points at one other at most, which itself points nowhere."""
    return (state.groupBy("a").count().where("count > 1").isEmpty()
            and state.join(state.select(F.col("a").alias("b")), "b", "left_semi").isEmpty())


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """One row (``node``, ``component``) for each node of ``edges`` (two columns of longs).

    ``component`` is the smallest node reachable, itself included. Edges with
    a NULL end and loops are ignored; repeated edges do no harm.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a != b")
    state = scratch.save(pairs.mapInArrow(_contract, "a long, b long"), f"{name}-0")
    step, before, edges_left = 0, None, state.count()
    # tasks merge their forests while that still halves them; a small graph is solved by this alone
    while before is None or (before > EDGES_PER_TASK and edges_left < before / 2):
        tasks, before = max(1, -(-edges_left // EDGES_PER_TASK)), edges_left
        step += 1
        state = scratch.save(state.coalesce(tasks).mapInArrow(_contract, "a long, b long"), f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
        edges_left = state.count()
    while not _settled(state):
        # every node points its larger neighbours at its smallest neighbour, then its smaller ones at it
        both = state.union(state.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = large.where("u != v").distinct()
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = down.join(least, "u")
        new = (small.select(F.col("v").alias("a"), F.col("m").alias("b"))
               .union(least.select("u", "m")).where("a != b").distinct())
        step += 1
        state = scratch.save(new, f"{name}-{step}")
        scratch.drop(f"{name}-{step - 1}")
    return (state.union(state.select("b", "b").distinct())).toDF("node", "component")
