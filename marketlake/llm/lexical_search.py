"""Ranked lexical search, term at a time with a limited set of accumulators.

The items to look up come in blocks of bounded size and meet all documents.
A first pass keeps, for every document, its length and the terms that a block
asks for; their document frequencies give the weights. Then each task turns
its documents into posting lists and takes an item's terms from the rarest
on. A document gets an accumulator while the terms still to come could lift
it to the item's k-th score; later terms only update those that exist, so
their scores are exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch

BLOCK_BYTES = 4 << 20
CHUNK_ROWS = 1 << 14
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_MATCHES = "id long, length long, terms array<int>, counts array<int>"


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with only A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _match(vocabulary: dict[bytes, int]):
    """Length and wanted terms of every text that has a term."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids, lengths, found, counts = [], [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = terms(text)
                    if not words:
                        continue
                    wanted = np.fromiter((n for n in map(vocabulary.get, words) if n is not None), np.int32)
                    term, count = np.unique(wanted, return_counts=True)
                    ids.append(doc)
                    lengths.append(len(words))
                    found.append(term)
                    counts.append(count.astype(np.int32))
                lists = pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(found, lists), pa.array(counts, lists)],
                    names=["id", "length", "terms", "counts"])
    return run


def _frequencies(size: int):
    """How many documents of the task hold each term."""
    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column(0).flatten()), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["term", "df"])
    return run


class Postings:
    """Posting lists of a chunk of documents, with each document's share of a term's score."""

    def __init__(self, ids, lengths, sizes, term, count, weight: np.ndarray, docs: int, all_terms: int):
        self.ids = ids
        norm = 25 + (75 * lengths * docs) // all_terms
        doc = np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(term, kind="stable")
        term, self.doc, count = term[order], doc[order], count[order].astype(np.int64)
        self.score = weight[term] * ((1_000_000_000 * count) // (1000 * count + 8 * norm[self.doc]))
        self.start = np.searchsorted(term, np.arange(len(weight) + 1))
        self.most = np.zeros(len(weight), np.int64)  # the most that a term can add to a document here
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.score, self.start[held])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.start[term], self.start[term + 1])
        return self.doc[part], self.score[part]


def best_documents(lists: Postings, item: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the item's best ``k``, and their exact scores.

    ``item`` has the item's terms from the rarest on, ``repeats`` how often it
    has each. ``least`` is the k-th best score known from other documents (0 if there is none).
    """
    ahead = np.concatenate([np.cumsum((lists.most[item] * repeats)[::-1])[::-1], [0]])
    total = np.zeros(len(lists.ids), np.int64)
    closed = len(item)
    for number, (term, times) in enumerate(zip(item, repeats)):
        bar = least
        if number and ahead[number] >= least:
            top = total[total > 0]
            bar = max(least, int(np.partition(top, -k)[-k])) if len(top) >= k else least
        if ahead[number] < bar:  # no new document can reach the k-th partial score
            closed = number
            break
        doc, score = lists.of(term)
        total[doc] += score * times  # a document occurs once in a list
    alive = np.flatnonzero(total)
    if closed < len(item):
        place = np.full(len(total), -1)
        place[alive] = np.arange(len(alive))
        kept = total[alive]
        for term, times in zip(item[closed:], repeats[closed:]):
            doc, score = lists.of(term)
            at = place[doc]
            kept[at[at >= 0]] += score[at >= 0] * times
        return alive, kept
    return alive, total[alive]


def _rank(items: list[tuple[int, np.ndarray, np.ndarray]], weight: np.ndarray, docs: int, all_terms: int, k: int):
    """The best ``k`` documents of every item among those of the task."""
    def run(batches):
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number, _, _ in items}
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(at, CHUNK_ROWS)
                lists = Postings(np.asarray(part.column(0)), np.asarray(part.column(1)), np.asarray(part.column(2).value_lengths()),
                                 np.asarray(part.column(2).flatten()), np.asarray(part.column(3).flatten()), weight, docs, all_terms)
                for number, item, repeats in items:
                    ids, scores = best[number]
                    found, new = best_documents(lists, item, repeats, k, int(scores[-1]) if len(scores) == k else 0)
                    ids, scores = np.concatenate([ids, lists.ids[found]]), np.concatenate([scores, new])
                    top = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[top], scores[top]
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)],
                                             names=["number", "id", "score"])
    return run


def _search_block(docs: DataFrame, rows: list, k: int, scratch: Scratch, name: str) -> DataFrame:
    """Best documents of the items ``rows`` (number, text)."""
    vocabulary: dict[bytes, int] = {}
    asked = [(number, [vocabulary.setdefault(t, len(vocabulary)) for t in terms(text)]) for number, text in rows]
    matches = scratch.save(docs.mapInArrow(_match(vocabulary), _MATCHES), name)
    docs_with_terms, all_terms = matches.agg(F.count("*"), F.sum("length")).first()
    held = matches.select("terms").mapInArrow(_frequencies(len(vocabulary)), "term int, df long").groupBy("term").agg(F.sum("df"))
    df = np.zeros(len(vocabulary), np.int64)
    for term, count in held.collect():  # at most the terms of one block of items
        df[term] = count
    weight = np.floor(1000 * np.log((2 * (docs_with_terms or 0) + 2) / (2 * df + 1))).astype(np.int64)
    items = []
    for number, found in asked:
        term, repeats = np.unique(np.array(found, np.int64), return_counts=True)
        rarest = np.lexsort((term, df[term]))
        items.append((number, term[rarest], repeats[rarest]))
    return (matches.where("id is not null and size(terms) > 0")
            .mapInArrow(_rank(items, weight, docs_with_terms, all_terms, k), "number long, id long, score long"))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents that score highest for each item: the item's id, ``rank`` from 1, the document's id, ``score``.

    With N documents that have a term, L terms in all, n terms in a document
    and df documents with a term, a term weighs w = floor(1000 ln((2N+2)/(2df+1))).
    A document in which it occurs tf times gains
    w * (10^9 tf div (1000 tf + 8 m)) from it, with m = 25 + (75 n N div L), once per occurrence in the item.

    Only scores above 0 count; equal ones rank by ascending id. A NULL text has
    no terms. Every row of ``docs`` counts in the statistics, also if its id is
    repeated; rows without an id are never returned. Equal items are answered
    once, and several texts under one item id each get their own ranks. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "search")
    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = (items.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).distinct()
             .withColumn("number", F.monotonically_increasing_id()))
    asked = scratch.save(asked, "items")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = []
    for block in range(blocks):  # a block's texts are bounded, so they may pass through the driver
        rows = asked.where(F.pmod(F.xxhash64("number"), F.lit(blocks)) == block).select("number", "text").collect()
        if any(terms(text) for _, text in rows):
            found.append(scratch.save(_search_block(plain, rows, k, scratch, f"matches-{block}"), f"best-{block}"))
            scratch.drop(f"matches-{block}")
    best = reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], "number long, id long, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = best.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked, "number").select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
