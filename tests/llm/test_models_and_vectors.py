"""Classifiers on held-out made-up rows, and sharding and vectors against plain Python."""

import random
from collections import Counter

import numpy as np

from marketlake.llm.sharding import assign_shards, fill_table
from marketlake.llm.toxicity import fit_toxicity, score_toxicity
from marketlake.llm.url_filter import judge_urls
from marketlake.llm.vector_dedup import near_duplicate_vectors


def test_toxicity_on_held_out_texts(spark):
    random.seed(1)
    words = ["".join(random.choices("aeiourstln", k=6)) for _ in range(300)]
    rows = []
    for i in range(400):  # made-up texts; every fourth holds an insult
        text = random.choices(words, k=40)
        if i % 4 == 0:
            text[random.randrange(40)] = random.choice(["grumblefink", "snotwick"])
        rows.append((i, int(i % 4 == 0), " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, label int, text string")
    model = fit_toxicity(table.where("doc_id < 300"))
    scored = {r.doc_id: r.score for r in score_toxicity(table.union(spark.sql("select 999L, 0, null")), model).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert 0 <= scored[999] < 0.5


def test_toxicity_without_labels(spark):
    table = spark.createDataFrame([(1, None, "a")], "doc_id long, label int, text string")
    assert score_toxicity(table, fit_toxicity(table)).first().score < 0.5


def test_url_rules_and_models(spark):
    rules = [("allow", "org/"), ("block", "example.org/bad/"), ("block", "biz/")]
    urls = [f"http://good{i % 7}.org/page/{i}" for i in range(200)] + [f"http://x{i}.biz/win-$$$/{i}" for i in range(200)]
    urls += ["http://A.Example.ORG/bad/1?x#y", "http://example.org/BAD/", "http://org", "no scheme", None, "",
             "http://good1.net/page/7", "http://x5.net/win-$$$/9"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    assert tuple(got[400])[1:5] == ("a.example.org", "/bad/1", "example.org/bad/", "block")
    assert got[401].rule == "org/" and got[402].rule is None and (got[402].host, got[402].path) == ("org", "")
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (403, 404, 405))
    assert (got[406].verdict, got[407].verdict) == ("allow", "block")


def test_url_scores_count_every_context_apart(spark):
    random.seed(3)
    letters = [chr(c) for c in range(33, 127)] + ["é"]
    urls = [f"http://{kind}/" + "".join(random.choices(letters, k=60)) for kind in ("a.org", "b.biz") for _ in range(400)]
    urls += [urls[0], None]
    rows = spark.createDataFrame([(None if i % 9 == 0 else i % 50, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = judge_urls(rows, [("allow", "org/"), ("block", "biz/")]).collect()
    aside = {r.url for r in rows.where("pmod(xxhash64(url), 5) = 0").collect()}
    models = []
    for end in ("a.org", "b.biz"):
        seen = [Counter() for _ in range(6)]
        for url in urls:
            if url and url not in aside and end in url[:12]:
                text = b"\2" * 5 + url.encode() + b"\3"
                for at in range(5, len(text)):
                    for n in range(6):
                        seen[n][text[at - n: at + 1]] += 1
        models.append([(c, Counter(), Counter()) for c in seen])
        for counts, total, variety in models[-1]:
            for gram, n in counts.items():
                total[gram[:-1]] += n
                variety[gram[:-1]] += 1
    expected = []
    for row in rows.collect():
        text, score = b"\2" * 5 + (row.url or "").encode() + b"\3", 0
        for at in range(5, len(text)):
            for sign, model in zip((1, -1), models):
                share = 1 / 256
                for n, (counts, total, variety) in enumerate(model):
                    gram = text[at - n: at + 1]
                    if total[gram[:-1]]:
                        share = (counts[gram] + variety[gram[:-1]] * share) / (total[gram[:-1]] + variety[gram[:-1]])
                score += sign * np.log(share)
        expected.append((str(row.page_id), (row.url or "")[7:12], round(score / (len(text) - 5), 6)))
    assert sorted((str(r.page_id), r.host, round(r.score, 6)) for r in got) == sorted(expected)


def test_shards(spark):
    names = [f"s{i}" for i in range(10)]
    table, fewer = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert set(Counter(table).values()) == {100, 101}
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.15 * 1009  # only some of the other shards' slots change hands
    rows = spark.createDataFrame([(i % 50 if i % 3 else None, i, "old") for i in range(600)], "k long, v long, shard string")
    placed = assign_shards(rows, names, ["k"], 1009).collect()
    assert len(placed) == 600 and all(r.shard == names[table[r.slot]] for r in placed)
    assert len({(r.k, r.shard) for r in placed if r.k is not None}) == 50
    assert len({r.shard for r in placed if r.k is None}) == 10


def test_vectors_reach_recall_and_stay_above_threshold(spark):
    rng = np.random.default_rng(2)
    centers = np.repeat(rng.normal(size=(60, 48)), 6, 0)
    x = np.vstack([centers + rng.normal(size=centers.shape) * 0.22, np.tile(rng.normal(size=48), (20, 1))])
    label = np.arange(len(x)) // 6 % 3
    rows = [(i, v.tolist(), int(g)) for i, (v, g) in enumerate(zip(x, label))]
    odd = [None, [], [0.0] * 48, [None] * 48, [float("nan")] * 48, [float("inf")] * 48]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, x[0].tolist(), None)]
    got = {r[0]: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = near.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert links.sum() > 800 and (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(tuple(got[i])[1:] == (0, i, True) for i in [*range(1000, 1006), 2000])
