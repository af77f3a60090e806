"""Near-duplicate passages inside documents, by MinHash banding.

Repeated passages rarely begin and end with a line, so a text's paragraphs are
taken where its content says: in each band, the smallest hash among ``RUN``
consecutive shingles (the run's MinHash) marks a paragraph of ``WORDS`` words.
Two texts that share a passage of ``RUN + WORDS`` words or more mark the same
paragraph in every band. Further bands with other hashes keep recall high
where words differ. Shorter passages are found where the text itself bounds
them: lines and texts of less than that length, and the last ``WORDS`` words of
a text that a mark falls into, are paragraphs of their own, each marked by its
smallest shingle in every band. Paragraphs collide when the same shingle marks them, in
whatever band. They are verified by the exact Jaccard similarity of their
shingles and clustered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.scratch import Scratch
from marketlake.llm.set_links import by_rare_shingles, set_links
from marketlake.llm.shingles import chunks, mix, text_bytes, words

WORDS, RUN, SIZE, BANDS = 20, 30, 5, 2
_ODD = np.random.default_rng(4).integers(1, 1 << 63, 2 * WORDS, dtype=np.uint64) | np.uint64(1)
_SEEDS = np.random.default_rng(44).integers(1, 1 << 63, 16, dtype=np.uint64)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_PLACE = np.random.default_rng(45).integers(1, 1 << 63, RUN + WORDS, dtype=np.uint64) | np.uint64(1)


def marked_paragraphs(word: np.ndarray, first: np.ndarray, bands: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the paragraphs that the bands mark, the hash of the shingle that marks each, and closing paragraphs.

    A mark with fewer than WORDS words after it has no paragraph; instead its text's last WORDS words are one, and
    their position is among the third.

    ``word`` holds the words of several texts, ``first`` the number of words before each and in all. A text with
    fewer than RUN shingles is one run.
    """
    counts = np.diff(first)
    first, counts = first[:-1][counts >= WORDS], counts[counts >= WORDS]
    if not len(counts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    many = len(word) - SIZE + 1
    shingle = sum(word[j: j + many] * _ODD[j] for j in range(SIZE))
    short = counts < RUN + SIZE - 1
    bounds = np.stack([first[short], first[short] + counts[short] - SIZE + 1], 1).ravel()
    inside = np.zeros(len(word) + 1, np.int8)
    inside[first[~short]] += 1
    inside[(first + counts - RUN - SIZE + 2)[~short]] -= 1
    whole = np.cumsum(inside)[: max(many - RUN + 1, 0)] > 0
    lowest = []
    for seed in _SEEDS[:bands]:
        # the place in the low half makes the smallest value name its position, the leftmost on a tie
        low = (mix(shingle ^ seed) & _HIGH) | np.arange(many, dtype=np.uint64)
        if len(bounds):
            lowest.append(np.minimum.reduceat(np.append(low, _HIGH), bounds)[::2])
        if len(whole):
            width = 1
            while width < RUN:
                step = min(width, RUN - width)
                low, width = np.minimum(low[:-step], low[step:]), width + step
            lowest.append(low[whole])
    at = np.unique(np.concatenate(lowest) & ~_HIGH).astype(np.int64)
    text = np.searchsorted(first, at, "right") - 1
    last = (first + counts)[text] - WORDS
    closing = np.unique(last[at > last])
    at = at[at <= last]
    return at, shingle[at], closing


def bounded_paragraphs(raw: np.ndarray, starts: np.ndarray, first: np.ndarray,
                       closing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the lines and texts that are too short for marks, and of the closing paragraphs."""
    cuts = np.unique(np.concatenate([first, np.searchsorted(starts, np.flatnonzero(raw == 10))]))
    begin = np.concatenate([cuts[:-1], first[:-1][np.diff(first) < WORDS], closing])
    end = np.concatenate([cuts[1:], first[1:][np.diff(first) < WORDS], closing + WORDS])
    fits = (end - begin >= SIZE) & (end - begin < RUN + WORDS)
    return tuple(np.unique(np.stack([begin[fits], end[fits]]), axis=1))


def smallest_shingles(word: np.ndarray, begin: np.ndarray, end: np.ndarray, bands: int) -> np.ndarray:
    """For each band (rows) and paragraph the smallest hash of its shingles."""
    shingle = sum(word[j: j + len(word) - SIZE + 1] * _ODD[j] for j in range(SIZE))
    bounds = np.stack([begin, end - SIZE + 1], 1).ravel()
    return np.stack([np.minimum.reduceat(np.append(mix(shingle ^ seed), _HIGH), bounds)[::2] for seed in _SEEDS[:bands]])


def _mark(bands: int):
    def run(batches):
        item = TaskContext.get().partitionId() << 40
        for batch in batches:
            raw, offsets = text_bytes(batch.column(1))
            ids = np.asarray(batch.column(0))
            for i, j in chunks(offsets):
                span = offsets[i:j + 1] - offsets[i]
                word, starts, first = words(raw[offsets[i]:offsets[j]], span)
                at, key, closing = marked_paragraphs(word, first, bands)
                print_ = mix(sum(word[at + k] * _ODD[WORDS + k] for k in range(WORDS))) if len(at) else key
                begin, end = bounded_paragraphs(raw[offsets[i]:offsets[j]], starts, first, closing)
                number = np.arange(len(at))
                if len(begin):
                    low = smallest_shingles(word, begin, end, bands)
                    size = end - begin
                    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    whole = np.add.reduceat(word[np.repeat(begin, size) + place] * _PLACE[place], np.cumsum(size) - size)
                    # one item, filed under the key of every band, and under its mark where it has one
                    marked = np.isin(begin, at) & (size == WORDS)
                    own = np.where(marked, np.searchsorted(at, begin), len(at) + np.arange(len(begin)))
                    number = np.concatenate([number, np.tile(own, bands)])
                    key = np.concatenate([key, low.ravel()])
                    print_ = np.concatenate([print_, np.tile(mix(whole + size.astype(np.uint64)), bands)])
                at, stop = np.concatenate([at, begin]), np.concatenate([at + WORDS, end])
                if not len(at):
                    continue
                text = np.searchsorted(first, at, "right") - 1
                # a paragraph ends where the next word begins, or with its text
                ends = np.minimum(np.append(starts, span[-1])[stop], span[text + 1])
                columns = [ids[i + text], item + np.arange(len(at)), at - first[text], starts[at] - span[text],
                           ends - span[text]]
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c[number]) for c in columns], pa.array(key.view(np.int64)), pa.array(print_.view(np.int64))],
                    names=["doc", "item", "word", "begin", "end", "key", "print"])
                item += len(at)
    return run


def _cut(batches):
    """The text of the wanted paragraphs of each document."""
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist()):
            raw = text.as_buffer().to_pybytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([w["key"] for w in wanted], pa.int64()), pa.array([w["item"] for w in wanted], pa.int64()),
                 pa.array([raw[w["begin"]: w["end"]].decode() for w in wanted])], names=["family", "item", "text"])


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                        bands: int = BANDS) -> DataFrame:
    """Paragraphs that occur, exactly or nearly, in more than one document.

    One row per paragraph: the document's id, ``word`` (its first word's place in
    the text, from 0), ``begin`` and ``end`` (UTF-8 bytes), ``component_id`` of its
    cluster, ``keep_id`` (smallest document id in the cluster) and ``kept`` (true
    in that document). Paragraphs may overlap. Texts of fewer than SIZE words, NULL
    among them, have no paragraph; rows with a NULL id are left out. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "passage-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text")) \
        .where("doc is not null")
    marked = rows.mapInArrow(_mark(bands), "doc long, item long, word long, begin long, end long, key long, print long")
    alike, same = Window.partitionBy("key"), Window.partitionBy("key", "print")
    met = (marked.repartition("key").sortWithinPartitions("key", "print")
           .withColumn("differ", F.min("print").over(alike) < F.max("print").over(alike))
           .withColumns({"first": F.min("item").over(same), "copies": F.count("*").over(same),
                         "first_doc": F.min("doc").over(same), "last_doc": F.max("doc").over(same)})
           .where("copies > 1 or differ").drop("print", "copies"))
    met = scratch.save(met, "met")
    # equal paragraphs are named by their first; only that one is compared with others
    group = met.where("item = first")
    wanted = group.where("differ").groupBy("doc").agg(
        F.collect_set(F.struct("key", "item", "begin", "end")).alias("wanted"))
    texts = rows.join(wanted, "doc").select("text", "wanted").mapInArrow(_cut, "family long, item long, text string")
    # a common phrase marks very many paragraphs that have nothing else in common
    texts = by_rare_shingles(scratch.save(texts, "texts"), percent, SIZE)
    # a paragraph filed in two ways may have two names
    names = met.groupBy("item").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("a", "b")
    links = connected_components(set_links(texts, percent, SIZE).union(names), scratch).toDF("first", "component")
    named = group.join(links, "first", "left").select(
        "first", F.coalesce("component", "first").alias("component_id"), "first_doc", "last_doc")
    spread = named.groupBy("component_id").agg(F.min("first_doc").alias("keep_id"), F.max("last_doc").alias("last")) \
        .where("keep_id < last").drop("last")
    found = (met.dropDuplicates(["item"])
             .join(named.select("first", "component_id").distinct().join(spread, "component_id"), "first"))
    return found.select(F.col("doc").alias(id_col), "word", "begin", "end", "component_id", "keep_id",
                        (F.col("doc") == F.col("keep_id")).alias("kept"))
