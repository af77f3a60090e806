"""The stages from documents to packed sequences, on small made-up tables."""

import random

import pytest

from corpus_pipeline import STAGES, run

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdeéo", k=random.randint(2, 7))) for _ in range(400)]


def prose(words):
    return " ".join(random.choices(VOCABULARY, k=words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: one row arrives three times, one text twice without an id, one id with two texts."""
    random.seed(8)
    rows = [(i, prose(120)) for i in range(12)]
    rows += [rows[3], rows[3], (None, prose(90)), (7, prose(110))]
    rows.append(rows[14])
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.repartition(3).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path), rows


def test_one_of_equal_rows_passes_all_stages(spark, folder):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, path).collect(), docs.schema)
        if name == "exact dedup":
            assert sorted(map(str, docs.select("doc_id", "text").collect())) == \
                sorted(map(str, spark.createDataFrame(list(set(rows)), "doc_id long, text string").collect()))
    left = [r.text for r in docs.collect() if r.doc_id == 3]
    assert left == [rows[3][1]]
    assert {r.doc_id for r in run(spark, path).collect()} == {i for i, _ in rows}


def test_near_copies_from_80_percent_go(spark):
    words = [f"w{i}" for i in range(204)]  # 200 shingles; four changed words far apart leave 180 of 220 in common
    changed = [w + "x" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    more = [w + "x" if i in (20, 60, 100, 140, 180) else w for i, w in enumerate(words)]  # 175 of 225
    for other, left in ((changed, {1}), (more, {1, 2})):
        docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(other))], "doc_id long, text string")
        assert {r.doc_id for r in dict(STAGES)["near dedup"](spark, docs, "").collect()} == left


def test_texts_that_share_an_id_are_judged_apart(spark):
    random.seed(3)
    passage, first, second, third = prose(80), prose(150), prose(150), prose(150)
    rows = [(1, first), (1, second), (2, first + " more"), (1, f"{second[:50]} \ufffd {passage}"), (None, f"{passage} {third}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    stages = dict(STAGES)
    left = sorted(r.text for r in stages["near dedup"](spark, docs, "").collect())
    assert left == sorted(t for _, t in rows if t != first + " more")
    kept = docs.where("doc_id is null or doc_id = 1")
    cut = {(r.doc_id, r.text) for r in stages["repeated passages"](spark, kept, "").collect()}
    assert cut == {(1, first), (1, second), (1, f"{second[:50]} \ufffd "), (None, f" {third}")}
