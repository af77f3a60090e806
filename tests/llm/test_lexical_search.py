"""Ranked search against plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from marketlake.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    held = [(doc, Counter(terms(text))) for doc, text in docs]
    held = [(doc, c) for doc, c in held if c]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in held:
            m = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_search_against_plain_scores(spark, block_bytes):
    random.seed(12)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "X9", "x9", "ß𝒳"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, random.choice([" ", ", ", "-\n"]).join(random.choices(words, weights, k=random.randrange(1, 60)))) for i in range(700)]
    docs += [(7, docs[7][1]), (None, "w50 w51"), (900, None), (901, ""), (902, "-- !"), (903, "w59 " * 30_000), (904, docs[3][1])]
    items = [(i, " ".join(random.choices(words, weights, k=12))) for i in range(25)]
    items += [(3, items[3][1]), (None, "w40 w41"), (50, None), (51, "unheard of"), (52, "?"), (53, "w0")]
    table = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, score double").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(table, asked, k=4, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == expected(docs, items, 4)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(none, asked).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), asked.where("item_id > 1")).count() == 0
