"""Quality counts against plain Python, and the forest on held-out made-up texts."""

import random
import re
from collections import Counter

from marketlake.llm.quality import COUNTS, judge_quality, least_path_length

BLANK = "\x20\x09-\x0d"


def counts(text):
    text = text or ""
    words = re.findall(f"[^{BLANK}]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(f"[^{BLANK}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_of_odd_texts(spark):
    random.seed(8)
    texts = [None, "", " \t\n", "é ö \x1c x\x85y", "a b c d e f a b c d e", "a a a a a a", "a a a a a", "x\ny\nx\n\n\nx \nX|<>",
             "a\r\nb\r\na\r\n", "long " * 50_000, "𝒳 " * 7]
    texts += ["".join(random.choices(["a ", "b ", "a b ", "ñ\n", "#$", "\x0b"], k=40)) for _ in range(200)]
    docs = spark.createDataFrame([(i % 150 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    got = judge_quality(docs, labels).collect()
    assert Counter(tuple(r[c] for c in ("doc_id", *COUNTS)) for r in got) == Counter(
        (i % 150 or None, *counts(t)) for i, t in enumerate(texts))
    for r in got:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed)  # no labels: the forest rejects nothing


def test_forest_on_held_out_texts(spark):
    random.seed(9)
    rows = []
    for i in range(3000):  # made-up texts; every eighth shouts or is full of symbols
        words = ["".join(random.choices("aeioulnrst", k=random.randrange(2, 9))) for _ in range(random.randrange(20, 200))]
        if i % 16 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 8 == 0:
            words = [w + "$$$" for w in words]
        text = re.sub("(^|[.] )([a-z])", lambda m: m[0].upper(), " ".join(w + "." * (random.random() < 0.1) for w in words))
        rows.append((i, text, int(i % 8 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.where("doc_id < 2000").drop("text").union(spark.sql("select 9999L, 1"))
    held_out = [r for r in judge_quality(table.drop("quality"), labels).collect() if r.doc_id >= 2000]
    good, bad = [r.kept for r in held_out if r.doc_id % 8], [r.kept for r in held_out if r.doc_id % 8 == 0]
    assert sum(good) / len(good) > 0.96 and sum(bad) / len(bad) < 0.05


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0


def test_every_labelled_row_sets_the_limit(spark):
    # of 30,000 good rows 300 may be lost; only all rows together tell 300 from 301
    rows = spark.range(30_200).selectExpr("int(id < 30000) label", "case when id < 300 then 1.0D when id < 301 then 2.0D "
                                          "when id < 30000 then 5.0D else 1.0D end path_length")
    assert least_path_length(rows, 0.01) == 2.0
    assert least_path_length(rows.where("label = 1"), 0.01) == 2.0
    assert least_path_length(rows.where("label = 0"), 0.01) == 0.0
