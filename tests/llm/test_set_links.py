"""Links between short texts that share a common phrase."""

from __future__ import annotations

from marketlake.llm.set_links import by_rare_shingles, set_links


def test_a_common_phrase_does_not_compare_all_texts(spark):
    # made-up texts: 15 words of their own after a common phrase; every tenth resembles the one before
    def text(i):
        own = [f"w{i - (i % 10 == 9)}x{j}" for j in range(15)]
        return " ".join(["thank", "you", "for", "your", "order", *own[: 14], "end" if i % 10 == 9 else own[14]])

    members = spark.createDataFrame([(7, i, text(i)) for i in range(1000)] + [(8, 0, text(8)), (8, 1, text(9))],
                                    "family long, item long, text string")
    parted = by_rare_shingles(members, 80)
    assert max(r["count"] for r in parted.groupBy("family").count().collect()) <= 2
    links = {tuple(sorted(r)) for r in set_links(parted, 80).collect()}
    assert links == {tuple(sorted(r)) for r in set_links(members, 80).collect()}
    assert links == {(i - 1, i) for i in range(9, 1000, 10)} | {(0, 1)}
