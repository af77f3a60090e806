"""Quality rules on whole texts, and an isolation forest over their statistics.

Every text gets a few counts; fixed rules on these reject the plainly bad.
The rest is judged by an isolation forest: trees of random splits, grown on
small samples of texts. A text that few splits set apart is unlike the
others. The least path length that keeps a text is calibrated on all labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
TREES, SAMPLE = 200, 256
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHAPE = ("n_upper", "n_marks")
_UPPER = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_BLANKS = b" \t\n\x0b\f\r"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a UTF-8 character after its first


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of ``WINDOW`` words that occur at least twice in the list, the first occurrence included."""
    if len(words) <= WINDOW:
        return 0
    number: dict[bytes, int] = {}
    word = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    run = word
    for size in range(1, WINDOW):  # number equal runs alike, one word longer each time
        _, run = np.unique(run[: len(words) - size] * len(number) + word[size:], return_inverse=True)
    twice = np.bincount(run)[run] > 1
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(twice), 1)
    np.subtract.at(covered, np.flatnonzero(twice) + WINDOW, 1)
    return int((np.cumsum(covered)[:-1] > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` and ``SHAPE`` for one whole text."""
    raw = text.encode()
    words = raw.split()  # of bytes: exactly the blanks 9 to 13 and 32 separate
    lines = [line for line in raw.split(b"\n") if line.strip(_BLANKS)]
    solid = raw.translate(None, _BLANKS + _CONTINUED)
    kinds = [len(raw) - len(raw.translate(None, kind)) for kind in (SYMBOLS, _UPPER, _MARKS)]
    return len(words), len(solid), kinds[0], len(lines) - len(set(lines)), repeated_words(words), *kinds[1:]


def _count(batches):
    names = COUNTS + SHAPE
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            counts = np.array([text_counts(text or "") for text in part.column(1).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c) for c in counts.reshape(-1, len(names)).T]],
                                             names=["id", *names])


def features(counts: np.ndarray) -> np.ndarray:
    """Word length and shares of symbols, capitals and marks, from columns ``COUNTS`` and ``SHAPE``.

    Shares are damped, so that one mark in a very short text does not stand out.
    """
    words, chars, symbols, _, _, upper, marks = counts.astype(float).T
    return np.stack([chars / np.maximum(words, 1), symbols / (words + 10), upper / (chars + 50), marks / (chars + 50)], 1)


def _usual_depth(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random tree over n rows sets a row apart."""
    m = np.maximum(n, 2).astype(float)
    return np.where(n > 1, 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m, 0.0)


@dataclass
class IsolationForest:
    """Trees as arrays, one row per tree."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray  # path length that ends at a leaf; children of node i are 2 i + 1 and 2 i + 2

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that set each row apart."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, depth in zip(self.feature, self.split, self.depth):
            node = np.zeros(len(rows), np.int64)
            while True:
                inner = feature[node] >= 0
                if not inner.any():
                    break
                right = rows[every, np.maximum(feature[node], 0)] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += depth[node]
        return total / max(len(self.feature), 1)


def grow_forest(rows: np.ndarray, trees: int = TREES, sample: int = SAMPLE, seed: int = 11) -> IsolationForest:
    """Random trees, each on ``sample`` rows of its own where there are enough, and as deep as log2 of that."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    order = rng.permutation(len(rows))
    own = len(rows) >= trees * sample
    levels = int(np.ceil(np.log2(max(sample, 2))))
    nodes = 2 ** (levels + 1) - 1
    feature, split, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        drawn = order[tree * sample: (tree + 1) * sample] if own else rng.choice(len(rows), sample, replace=False)
        held = {0: rows[drawn]}
        for node in range(nodes):
            here = held.pop(node, None)
            if here is None:
                continue
            level = (node + 1).bit_length() - 1
            spread = np.flatnonzero(here.max(0) > here.min(0)) if len(here) > 1 and level < levels else []
            if not len(spread):
                depth[tree, node] = level + _usual_depth(np.array(len(here)))
                continue
            f = rng.choice(spread)
            at = rng.uniform(here[:, f].min(), here[:, f].max())
            feature[tree, node], split[tree, node] = f, at
            right = here[:, f] >= at
            held[2 * node + 1], held[2 * node + 2] = here[~right], here[right]
    return IsolationForest(feature, split, depth)


def calibrate(limits: np.ndarray, good: np.ndarray, poor: np.ndarray, most_lost: float) -> float:
    """The least path length to keep: best at telling the labels apart while losing at most ``most_lost`` of the good.

    ``good`` and ``poor`` count the rows of each label at every path length in ``limits`` (ascending). Without poor
    rows it is the greatest length that loses no more than that.
    """
    if not good.sum():
        return 0.0
    lost = (np.cumsum(good) - good) / good.sum()
    if not poor.sum():
        return float(limits[lost <= most_lost][-1])
    caught = (np.cumsum(poor) - poor) / poor.sum()
    return float(limits[np.argmax(np.where(lost <= most_lost, caught - lost, -1.0))])


def fit_forest(known: DataFrame) -> IsolationForest:
    """Grow a forest on rows drawn from all labelled ones, enough for every tree to have its own.

    Rows labelled 0 are at most one in twenty, since what is common is not
    isolated. With fewer than two rows the forest is empty and keeps everything.
    """
    def draw(label, most):
        rows = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id", *COUNTS, *SHAPE).limit(most)
        return features(rows.select(*COUNTS, *SHAPE).toPandas().to_numpy())

    normal = draw(1, TREES * SAMPLE)
    rows = np.concatenate([normal, draw(0, len(normal) // 20 + 1)])
    return grow_forest(rows) if len(rows) > 1 else IsolationForest(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 1)))


def least_path_length(known: DataFrame, most_lost: float) -> float:
    """Calibrate the limit on every labelled row, from their numbers per path length and label."""
    found = known.groupBy("path_length").agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("poor")) \
        .orderBy("path_length").toPandas()  # path lengths have three decimals, which bounds their number
    return calibrate(*(found[c].to_numpy() for c in ("path_length", "good", "poor")), most_lost)


def _measure(forest: IsolationForest):
    def run(batches):
        for batch in batches:
            counts = np.stack([np.asarray(batch.column(n)) for n in COUNTS + SHAPE], 1)
            lengths = np.round(forest.path_length(features(counts)), 3)
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in ("id", *COUNTS)], pa.array(lengths)],
                                             names=["id", *COUNTS, "path_length"])
    return run


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = 10, most_repeated: int = 20, label_col: str = "quality", most_lost: float = 0.01) -> DataFrame:
    """Counts and verdict for every row of ``docs``, whatever its id.

    ``base_failed`` is true for fewer than ``least_words`` words or over
    ``most_repeated`` percent of them in repeated runs of five; ``kept`` is
    false for these and for texts whose ``path_length`` is below the calibrated
    limit, which loses at most ``most_lost`` of the texts labelled 1. A NULL text counts as empty. A label of an id that several rows have
    counts for each of them; labels without a document are ignored. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, " + ", ".join(f"{n} long" for n in COUNTS + SHAPE)
    scratch = Scratch(docs.sparkSession, "quality")
    counts = scratch.save(rows.mapInArrow(_count, schema), "counts")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    labelled = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label")).where("label in (0, 1)")
    forest = fit_forest(counts.where(~failed).join(labelled, "id"))
    measured = scratch.save(counts.mapInArrow(_measure(forest), "id long, " + ", ".join(f"{n} long" for n in COUNTS)
                                              + ", path_length double"), "measured")
    least = least_path_length(measured.where(~failed).join(labelled, "id"), most_lost)
    return measured.select(F.col("id").alias(id_col), *COUNTS, "path_length", failed.alias("base_failed"),
                           (~failed & (F.col("path_length") >= least)).alias("kept"))
