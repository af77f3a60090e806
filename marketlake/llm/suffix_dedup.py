"""Remove every byte of a long passage that also occurs elsewhere in a corpus.

Two equal windows of ``length`` bytes have the same smallest hashed
``GRAM``-byte substring at the same offset, their anchor. Texts are cut into
passages whose windows share one anchor; passages are filed by it, so equal
windows always meet. Identical passages are settled by their fingerprint and
only one of each goes on. The rest of an anchor's passages are indexed
together, column by column from the right: each round puts one more symbol
in front of every passage's suffix and updates their sorted order (the
transform) and the common prefixes of neighbours. A window is repeated where
a neighbour shares ``length`` symbols. Spark's sorted shuffle files feed the
passages to a task in sequence, so a task holds one batch of anchors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch
from marketlake.llm.shingles import mix, text_bytes

GRAM = 16
PART = 1 << 22
BATCH_BYTES = 8 << 20
CROWD = 20_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(raw: np.ndarray, size: int = GRAM) -> np.ndarray:
    """64-bit hash of every substring of ``size`` bytes, a power of two."""
    value, width = raw.astype(np.uint64) + np.uint64(1), 1
    factor = _STEP
    with np.errstate(over="ignore"):
        while width < size:
            value = value[:-width] * factor + value[width:]
            factor, width = factor * factor, 2 * width
    return mix(value)


def passages(raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, number of windows, anchor position, anchor, fingerprint."""
    grams = gram_hashes(raw)
    span = length - GRAM + 1
    place = np.arange(len(grams), dtype=np.uint64)
    low = (grams >> np.uint64(24) << np.uint64(24)) | place
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width:])
    anchor = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(start, len(anchor)))
    at = anchor[start]
    size = count + length - 1
    # the fingerprint covers all bytes: every GRAM-th substring, then the last one
    print_ = mix(size.astype(np.uint64)) + grams[start + size - GRAM]
    with np.errstate(over="ignore"):
        for offset in range(0, 2 * length, GRAM):
            inside = offset + GRAM <= size
            if not inside.any():
                break
            print_ = np.where(inside, mix(print_ * _STEP + grams[np.where(inside, start + offset, 0)]), print_)
    return start, count, at, grams[at], print_


def _anchors(length: int):
    def run(batches):
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            out, total = [], 0
            for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                for low in range(a, b - length + 1, PART - length + 1):
                    start, count, at, anchor, print_ = passages(raw[low: min(b, low + PART)], length)
                    out.append((np.full(len(start), row), start + (low - a), count, at - start, anchor, print_))
                    total += len(start)
                if out and (total > 100_000 or row == batch.num_rows - 1):
                    yield _anchor_batch(batch.column(0), out)
                    out, total = [], 0
            if out:
                yield _anchor_batch(batch.column(0), out)
    return run


def _anchor_batch(ids, out):
    row, start, count, left, anchor, print_ = (np.concatenate(c) for c in zip(*out))
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(row)), pa.array(start), pa.array(count.astype(np.int32)), pa.array(left.astype(np.int32)),
         pa.array(anchor.view(np.int64)), pa.array(print_.view(np.int64))],
        names=["row", "start", "windows", "left", "anchor", "print"])


def repeated_windows(group: np.ndarray, texts: list[bytes], left: np.ndarray, windows: np.ndarray,
                     length: int) -> np.ndarray:
    """For each text and window (one row each), whether another text of its group has the same window.

    ``group`` is sorted; ``left`` is where the anchor lies in each text.
    """
    many, before = len(texts), int(left.max())
    sizes = np.array([len(t) for t in texts])
    columns = before + int((sizes - left).max())
    table = np.zeros((many, columns), np.int32)
    cell = np.arange(columns)[None, :] - (before - left)[:, None]
    table[(cell >= 0) & (cell < sizes[:, None])] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int32) + 1
    table = np.ascontiguousarray(table.T)
    number = np.cumsum(np.concatenate([[0], group[1:] != group[:-1]])).astype(np.int64) * 257
    found = np.zeros((many, int(windows.max())), bool)
    order, common = np.arange(many), np.zeros(many + 1, np.int32)
    for column in range(columns - 1, -1, -1):
        symbol = table[column, order]
        key = number[order] + symbol
        moved = np.argsort(key, kind="stable")
        key, order = key[moved], order[moved]
        joined = np.flatnonzero((key[1:] == key[:-1]) & (symbol[moved][1:] > 0)) + 1
        new = np.zeros(many + 1, np.int32)
        if len(joined):
            between = np.stack([moved[joined - 1] + 1, moved[joined] + 1], 1).reshape(-1)
            new[joined] = np.minimum.reduceat(common, between)[::2] + 1
        common = new
        if column <= before:
            hit = np.maximum(common[:-1], common[1:]) >= length
            text = order[hit]
            window = column - (before - left[text])
            good = (window >= 0) & (window < windows[text])
            found[text[good], window[good]] = True
    return found


def _spans(found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of each run of repeated windows."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, begin = np.nonzero(edge == 1)
    return row, begin, np.nonzero(edge == -1)[1] + length - 1


def _index(length: int):
    def settle(parts):
        table = pa.Table.from_batches(parts)
        anchor, windows, left, start = (table.column(c).to_numpy() for c in ("anchor", "windows", "left", "start"))
        if len(anchor) < 2:
            return None
        found = repeated_windows(anchor, table.column("passage").to_pylist(), left, windows, length)
        row, begin, end = _spans(found, length)
        return pa.RecordBatch.from_arrays(
            [table.column("row").combine_chunks().take(pa.array(row)), pa.array(start[row] + begin),
             pa.array(start[row] + end)], names=["row", "begin", "end"])

    def run(batches):
        held, size, last = [], 0, None
        for batch in batches:
            anchor = np.asarray(batch.column(0))
            if not len(anchor):
                continue
            # the held anchors are complete once another one begins
            cut = int(np.searchsorted(anchor != last, True)) if last is not None else 0
            if held and size > BATCH_BYTES and cut < len(anchor):
                if cut:
                    held.append(batch.slice(0, cut))
                out = settle(held)
                if out is not None:
                    yield out
                held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += batch.nbytes
            last = anchor[-1]
        if held:
            out = settle(held)
            if out is not None:
                yield out
    return run


def _cut_passages(length: int):
    """The bytes of the wanted passages of each text."""
    def run(batches):
        for batch in batches:
            for row, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                raw = text.as_buffer().to_pybytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([row] * len(wanted), pa.int64()),
                     pa.array([w["start"] for w in wanted], pa.int64()),
                     pa.array([w["windows"] for w in wanted], pa.int32()),
                     pa.array([w["left"] for w in wanted], pa.int32()), pa.array([w["crowded"] for w in wanted]),
                     pa.array([raw[w["start"]: w["start"] + w["windows"] + length - 1] for w in wanted], pa.binary())],
                    names=["anchor", "row", "start", "windows", "left", "crowded", "passage"])
    return run


def _window_prints(length: int):
    """A 64-bit fingerprint of every window of a passage, from the hashes of the substrings that cover it."""
    def run(batches):
        for batch in batches:
            for row, start, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                grams = gram_hashes(np.frombuffer(text.as_buffer(), np.uint8))
                many = len(grams) + GRAM - length
                value = grams[length - GRAM: length - GRAM + many].copy()
                for offset in range(0, length - GRAM + 1, GRAM):
                    value = mix(value * _STEP + grams[offset: offset + many])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(many, row)), pa.array(start + np.arange(many)), pa.array(value.view(np.int64))],
                    names=["row", "begin", "print"])
    return run


def _without(raw: bytes, spans) -> tuple[list[bytes], int]:
    """What remains of a text beside the union of the spans, and the number of gaps."""
    kept, done, gaps = [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
        if not gaps or begin > done:
            kept.append(raw[done:begin])
            gaps += 1
            done = end
        else:
            done = max(done, end)
    return [*kept, raw[done:]], gaps


def _erase(batches):
    """Delete the covered bytes of each text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            out: list[list] = [[], [], [], []]
            for text, spans in zip(part.column(1), part.column(2).to_pylist()):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, gaps = _without(raw, spans)
                for column, value in zip(out, (len(raw), len(raw) - sum(map(len, kept)), gaps, b"".join(kept))):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), *[pa.array(c, t) for c, t in zip(out, types)]],
                                             names=["row", "n_bytes", "n_removed", "n_spans", "kept_bytes"])


def repeated_passages(docs: DataFrame, scratch: Scratch, length: int = 200, crowd: int = CROWD) -> DataFrame:
    """Byte ranges (``row``, ``begin``, ``end``) that repeated windows cover; ranges may overlap.

    ``docs`` has a unique long ``row`` and a binary ``text``. An anchor with
    more than ``crowd`` different passages would fill a task: its windows are
    counted by fingerprint instead, which any number of tasks can share.
    """
    runs = docs.mapInArrow(_anchors(length), "row long, start long, windows int, left int, anchor long, print long")
    by_anchor, by_print = Window.partitionBy("anchor"), Window.partitionBy("anchor", "print")
    judged = (runs.withColumns({"copies": F.count("*").over(by_print),
                                "nth": F.row_number().over(by_print.orderBy("row", "start"))})
              .withColumn("different", F.sum(F.when(F.col("nth") == 1, 1).otherwise(0)).over(by_anchor))
              .where("copies > 1 or different > 1"))
    judged = scratch.save(judged.drop("print"), "passages")
    whole = judged.where("copies > 1").select("row", F.col("start").alias("begin"),
                                              (F.col("start") + F.col("windows") + length - 1).alias("end"))
    wanted = (judged.where("nth = 1 and different > 1").groupBy("row")
              .agg(F.collect_list(F.struct("anchor", "start", "windows", "left",
                                           (F.col("different") > crowd).alias("crowded"))).alias("wanted")))
    cut = docs.join(wanted, "row").select("row", "text", "wanted").mapInArrow(
        _cut_passages(length), "anchor long, row long, start long, windows int, left int, crowded boolean, passage binary")
    cut = scratch.save(cut, "cut")
    indexed = (cut.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index(length), "row long, begin long, end long"))
    prints = cut.where("crowded").select("row", "start", "passage").mapInArrow(
        _window_prints(length), "row long, begin long, print long")
    seen = prints.groupBy("print").agg(F.count("*").alias("times")).where("times > 1")
    counted = prints.join(seen, "print").select("row", "begin", (F.col("begin") + length).alias("end"))
    return whole.union(indexed).union(counted)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                             crowd: int = CROWD) -> DataFrame:
    """Delete each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes; matches never cross documents, but may lie in the
    same one, and strings are judged on the input. One row per document: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_bytes``, which may begin or end inside a character. NULL counts as
    the empty text. Ids must be unique and not NULL. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).cast("string").cast("binary").alias("text"))
    spans = scratch.save(repeated_passages(rows, scratch, length, crowd), "spans")
    scratch.drop("passages", "cut")
    listed = spans.distinct().groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return (rows.join(listed, "row", "left").select("row", "text", "spans")
            .mapInArrow(_erase, "row long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
            .withColumnRenamed("row", id_col))
