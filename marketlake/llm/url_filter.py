"""Judge URLs by host rules, and the rest by two character language models.

Smoothed variable-order Markov models are trained on accepted and on rejected
URLs. A URL's score is the difference of its log-likelihoods per character;
the cut between allow and block is calibrated on URLs kept out of training.

The models are a table of grams: a byte with the ORDER bytes before it, as one
number. Counts of shorter contexts are sums over it, so every context has its
own and the table grows with what the URLs hold. URLs are dealt into small
runs; each is sent the values of its own grams once, so a gram that all URLs
share travels once per run.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch
from marketlake.llm.shingles import chunks, text_bytes

ORDER = 5
RUN_BITS = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (``verdict``, ``rule``) that fits, or NULL.

    A rule such as ``("block", "example.org/en/")`` fits its host and all
    subdomains where the path begins with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):  # the longest is tried first
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte of each text and of its end, and the number of grams before each text."""
    many = np.diff(offsets)
    first = offsets + np.arange(len(offsets))
    padded = np.full(len(raw) + (ORDER + 1) * len(many), 2, np.int64)
    text = np.repeat(np.arange(len(many)), many)
    padded[np.arange(len(raw)) + (ORDER + 1) * text + ORDER] = raw
    padded[offsets[1:] + (ORDER + 1) * np.arange(1, len(many) + 1) - 1] = 3
    at = np.arange(first[-1]) + ORDER * (np.repeat(np.arange(len(many)), many + 1) + 1)
    gram = np.zeros(len(at), np.int64)
    for back in range(ORDER, -1, -1):
        gram = gram << 8 | padded[at - back]
    return gram, first


def _count(batches):
    """The grams of each run of URLs, with how often accepted and rejected URLs have them."""
    for batch in batches:
        raw, offsets = text_bytes(batch.column(1))
        runs, kinds = np.asarray(batch.column(0)), np.asarray(batch.column(2))
        for i, j in chunks(offsets):
            gram, first = url_grams(raw[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            run, kind = (np.repeat(c[i:j], np.diff(first)) for c in (runs, kinds))
            for number in np.unique(runs[i:j]):
                own = run == number
                found, place = np.unique(gram[own], return_inverse=True)
                counts = [np.bincount(place, kind[own] == k, len(found)).astype(np.int64) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), number)), pa.array(found), *map(pa.array, counts)],
                    names=["run", "gram", "accepted", "rejected"])


def gram_values(grams: DataFrame) -> DataFrame:
    """For each ``gram`` the log ratio (``value``) of its last byte's chances in ``accepted`` and ``rejected`` URLs.

    Witten-Bell smoothing: each context falls back on the next shorter one as
    far as it varies. A context is followed by at most 256 bytes, and goes on
    to at most 256 longer ones, so no key of these steps is large.
    """
    kinds, shorter = ("accepted", "rejected"), None
    for length in range(ORDER + 1):
        tail = F.col("gram").bitwiseAND((1 << 8 * (length + 1)) - 1)
        level = grams.groupBy(tail.alias("tail")).agg(*[F.sum(k).alias(k) for k in kinds])
        context = Window.partitionBy(F.shiftright("tail", 8))
        level = level.withColumns({f"{k}_total": F.sum(k).over(context) for k in kinds}
                                  | {f"{k}_variety": F.sum((F.col(k) > 0).cast("long")).over(context) for k in kinds})
        if shorter is None:
            level = level.withColumns({f"{k}_before": F.lit(1 / 256) for k in kinds})
        else:
            level = level.withColumn("end", F.col("tail").bitwiseAND((1 << 8 * length) - 1)).join(shorter.hint("merge"), "end")
        share = {k: F.when(F.col(f"{k}_total") > 0, (F.col(k) + F.col(f"{k}_variety") * F.col(f"{k}_before"))
                           / (F.col(f"{k}_total") + F.col(f"{k}_variety"))).otherwise(F.col(f"{k}_before")) for k in kinds}
        shorter = level.select(F.col("tail").alias("end"), *[share[k].alias(f"{k}_before") for k in kinds])
    return shorter.select(F.col("end").alias("gram"), (F.log("accepted_before") - F.log("rejected_before")).alias("value"))


def _score(batches):
    """Score the URLs of each run, whose rows follow its grams (sorted) and their values."""
    current, held, table = None, [], None
    for batch in batches:
        runs, is_url = np.asarray(batch.column(0)), np.asarray(batch.column(1).is_null())
        cuts = np.flatnonzero((runs[1:] != runs[:-1]) | (is_url[1:] != is_url[:-1])) + 1
        for i, j in zip([0, *cuts], [*cuts, len(runs)]):
            if i == j:
                continue
            if runs[i] != current:
                current, held, table = runs[i], [], None
            part = batch.slice(i, j - i)
            if not is_url[i]:
                held.append((np.asarray(part.column(1)), np.asarray(part.column(2))))
                continue
            if table is None:
                table = [np.concatenate(c) for c in zip(*held)]
            raw, offsets = text_bytes(part.column(4))
            scores = []
            for a, b in chunks(offsets):
                gram, first = url_grams(raw[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                value = table[1][np.searchsorted(table[0], gram)]
                scores.append(np.add.reduceat(value, first[:-1]) / np.diff(first))
            yield pa.RecordBatch.from_arrays([part.column(3), part.column(4), pa.array(np.concatenate(scores))],
                                             names=["id", "url", "score"])


def score_urls(urls: DataFrame, scratch: Scratch) -> DataFrame:
    """``id``, ``url`` and ``score`` of every row of ``urls`` (``id``, ``url``, ``kind``); a NULL URL counts as empty.

    URLs of ``kind`` 1 train the model of accepted URLs, those of 0 that of
    rejected ones, and others neither. Without both every score is 0.
    """
    # consecutive rows form a run; the table fixes which
    rows = scratch.save(urls.withColumn("run", F.shiftright(F.monotonically_increasing_id(), RUN_BITS)), "urls")
    if rows.where("kind in (0, 1)").select("kind").distinct().count() < 2:
        return rows.select("id", "url", F.lit(0.0).alias("score"))
    grams = scratch.save(rows.select("run", "url", "kind").mapInArrow(
        _count, "run long, gram long, accepted long, rejected long"), "grams")
    values = scratch.save(gram_values(grams), "values")
    needed = grams.select("run", "gram").distinct().join(values.hint("merge"), "gram")
    both = needed.select("run", "gram", "value", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("url")) \
        .union(rows.select("run", F.lit(None).cast("long"), F.lit(None).cast("double"), "id", "url"))
    return (both.repartition("run").sortWithinPartitions("run", F.col("gram").asc_nulls_last())
            .mapInArrow(_score, "id long, url string, score double"))


def best_cut(tried: DataFrame, bins: int = 2000) -> float:
    """The score where the shares of ``accepted`` and of other URLs judged wrong add up to the least; 0 without both."""
    steps = tried.groupBy("accepted", F.floor(F.greatest(F.lit(0.0), F.least(F.lit(1.0), (F.col("score") + 5) / 10)) * bins)
                          .cast("int").alias("bin")).count().toPandas()
    kinds = [steps[steps["accepted"] == kind] for kind in (False, True)]
    if any(k.empty for k in kinds):
        return 0.0
    rejected, accepted = (np.bincount(k["bin"], k["count"], bins + 2) / k["count"].sum() for k in kinds)
    wrong = np.concatenate([[0], np.cumsum(accepted)]) + 1 - np.concatenate([[0], np.cumsum(rejected)])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(best[len(best) // 2]) / bins * 10 - 5


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    One row per page: the id, ``host``, ``path``, ``rule`` (NULL where none
    fits), ``verdict`` and the models' ``score``. URLs that a rule decides train
    the models that decide the others; a fifth of them, by hash, calibrates the
    cut instead. NULL and texts without ``://`` have an empty host and path.
    Ids may repeat or be NULL. Other columns are ignored.
    """
    scratch = Scratch(pages.sparkSession, "url-filter")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"))
    found = matching_rule(url_host("url"), url_path("url"), rules)
    aside = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    kind = F.when(found.isNull() | aside, -1).when(found["verdict"] == "allow", 1).otherwise(0)
    scored = score_urls(rows.withColumn("kind", kind), scratch)
    judged = scratch.save(scored.select("id", url_host("url").alias("host"), url_path("url").alias("path"),
                                        found.alias("found"), aside.alias("aside"), "score"), "scored")
    cut = best_cut(judged.where("aside and found is not null")
                   .select((F.col("found.verdict") == "allow").alias("accepted"), "score"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.when(F.col("score") >= cut, "allow").otherwise("block"))
                         .alias("verdict"), "score")
