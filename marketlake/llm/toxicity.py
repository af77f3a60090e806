"""Toxic texts by a linear classifier over character n-grams scaled with naive Bayes log-count ratios.

A text's features are the byte n-grams that occur in it, hashed into a table
of fixed size. Each is scaled by the log ratio of its smoothed document shares
among toxic and other labelled texts; a logistic regression on the scaled
features gives the score. Both are learnt from a sample of at most ``max_rows``
labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.shingles import chunks, text_bytes

LENGTHS = (4, 6)
TABLE_BITS = 22
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] = _LOWER[97:123]
_MULT = np.uint32(0x9E3779B1)


def ngram_slots(raw: np.ndarray) -> np.ndarray:
    """The slot of every n-gram of one text, framed by a blank on each side; slots repeat."""
    text = np.concatenate([[np.uint32(32)], _LOWER[raw], [np.uint32(32)]]).astype(np.uint32)
    found, value = [], np.full(len(text), 17, np.uint32)
    for n in range(1, max(LENGTHS) + 1):
        if len(text) < n:
            break
        value = value[: len(text) - n + 1] * _MULT + text[n - 1:]
        value ^= value >> np.uint32(15)
        if n in LENGTHS:
            found.append((value * _MULT) >> np.uint32(32 - TABLE_BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def _texts(column):
    raw, offsets = text_bytes(column)
    return [raw[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def _count(batches):
    """Documents of either label in which each slot occurs, summed within the task."""
    counts = np.zeros((2, 1 << TABLE_BITS), np.int32)
    for batch in batches:
        for label, raw in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
            counts[label, np.unique(ngram_slots(raw))] += 1
    slots = np.flatnonzero(counts.any(0))
    for at in range(0, len(slots), 1 << 16):
        part = slots[at: at + (1 << 16)]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[0, part].astype(np.int64)),
                                          pa.array(counts[1, part].astype(np.int64))], names=["slot", "other", "toxic"])


def _present(chosen: np.ndarray):
    def run(batches):
        for batch in batches:
            slots = [np.unique(s[chosen[s]]).astype(np.int32) for s in map(ngram_slots, _texts(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(slots, pa.list_(pa.int32()))],
                                             names=["label", "slots"])
    return run


@dataclass
class ToxicityModel:
    """The weight of every slot (most are zero) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, raw: np.ndarray) -> float:
        """Probability that a text (its bytes) is toxic."""
        slots = ngram_slots(raw)
        slots = np.unique(slots[self.weights[slots] != 0])
        return float(1 / (1 + np.exp(-(self.intercept + self.weights[slots].sum(dtype=np.float64)))))


def _regress(rows: np.ndarray, columns: np.ndarray, scale: np.ndarray, labels: np.ndarray, penalty: float,
             steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows (scaled by ``scale`` per column) by accelerated gradient steps."""
    n, value = len(labels), scale[columns]
    weight, ahead, bias, bias_ahead, momentum = np.zeros(len(scale)), np.zeros(len(scale)), 0.0, 0.0, 1.0
    share = np.bincount(rows, value * value, n)
    step = 4 / (share.mean() * 4 + 1 + penalty)
    last = np.inf
    for _ in range(steps):
        z = np.bincount(rows, value * ahead[columns], n) + bias_ahead
        loss = np.logaddexp(0, np.where(labels > 0, -z, z)).mean() + penalty / 2 * (ahead @ ahead)
        if loss > last:  # too long a step: halve it and start again from the last good point
            step, momentum, ahead, bias_ahead, last = step / 2, 1.0, weight, bias, np.inf
            continue
        if last - loss < 1e-4 * loss:
            break
        last = loss
        error = 1 / (1 + np.exp(-z)) - labels
        new = ahead - step * (np.bincount(columns, value * error[rows], len(scale)) / n + penalty * ahead)
        new_bias = bias_ahead - step * error.mean()
        grown = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = new + (momentum - 1) / grown * (new - weight)
        bias_ahead = new_bias + (momentum - 1) / grown * (new_bias - bias)
        weight, bias, momentum = new, new_bias, grown
    return weight, bias


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", max_rows: int = 20_000) -> DataFrame:
    """``label`` and ``text`` of at most ``max_rows`` labelled documents, drawn by a hash of the id.

    The drawn labels are bounded by that number, so they go to the texts and no text is shuffled.
    """
    known = labels.select(F.col(id_col), F.col(label_col).alias("label")).where("label in (0, 1)")
    drawn = known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("label", "text")


def fit_toxicity(labelled: DataFrame, max_features: int = 20_000, least_docs: int = 4,
                 least_ratio: float = 1.0, penalty: float = 1e-4) -> ToxicityModel:
    """Fit on ``labelled``: an int ``label`` (1 toxic, 0 not; others are ignored) and a string ``text``.

    ``max_features`` bounds the features to the best attested of those
    whose log ratio is at least ``least_ratio`` either way in ``least_docs`` texts. Without rows of both labels every
    text scores the share of toxic rows, or 0 without any row.
    """
    rows = labelled.select(F.col("label").cast("int").alias("label"), F.col("text").cast("string").alias("text")) \
        .where("label in (0, 1)")
    totals = dict(rows.groupBy("label").count().collect())
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    if not n0 or not n1:
        return ToxicityModel(weights, 50.0 if n1 else -50.0)
    ratio = F.log((F.col("toxic") + 1) / (n1 + 2)) - F.log((F.col("other") + 1) / (n0 + 2))
    counted = (rows.mapInArrow(_count, "slot int, other long, toxic long").groupBy("slot")
               .agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).where(f"other + toxic >= {least_docs}"))
    evidence = F.abs("ratio") * F.sqrt(F.col("other") * F.lit(n1 / n0) + F.col("toxic"))
    chosen = (counted.withColumn("ratio", ratio).where(F.abs("ratio") >= least_ratio).orderBy(evidence.desc(), "slot").limit(max_features)
              .select("slot", "ratio").toPandas())
    slots, ratios = chosen["slot"].to_numpy(), chosen["ratio"].to_numpy()
    mask = np.zeros(1 << TABLE_BITS, bool)
    mask[slots] = True
    seen = rows.mapInArrow(_present(mask), "label int, slots array<int>").toArrow()
    lists = seen.column("slots").combine_chunks()
    place = np.zeros(1 << TABLE_BITS, np.int32)
    place[slots] = np.arange(len(slots))
    row = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
    weight, bias = _regress(row, place[np.asarray(lists.flatten())], ratios,
                            np.asarray(seen.column("label")).astype(float), penalty)
    weights[slots] = weight * ratios
    return ToxicityModel(weights, bias)


def _score(model):
    def run(batches):
        fitted = model.value
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            scores = [fitted.score(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``score`` (0 to 1) of every whole text; NULL counts as the empty text.

    The model's table has a fixed size (16 MB) and is sent to each executor once.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_score(sent), "id long, score double").withColumnRenamed("id", id_col)


def _drop(model, column: int, limit: float):
    def run(batches):
        fitted = model.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                raw, offsets = text_bytes(part.column(column))
                passes = [fitted.score(raw[a:b]) < limit for a, b in zip(offsets[:-1], offsets[1:])]
                yield part.filter(pa.array(passes, pa.bool_()))
    return run


def drop_toxic_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns; ids play no part."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_drop(sent, docs.columns.index(text_col), limit), docs.schema)
