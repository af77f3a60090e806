"""Exact duplicates through an extendible-hash index on files that all executors share.

Texts are filed by a 64-bit hash of their normalised bytes. A directory of
2^depth entries leads from the leading hash bits to buckets; a bucket holding
more bytes than a task should read is split on its next bit, which doubles
the directory where needed. The owner of a bucket chains texts of equal hash
and compares their bytes, so a hash collision never joins two texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.scratch import Scratch

BUCKET_BYTES = 64 << 20
_BLANKS = b" \t\n\x0b\x0c\r"
_ENTRY = "id long, points long, entry long, text_sha256 string, hash long, body binary"


def text_digest(text: str | Column) -> Column:
    """The ``text_sha256`` that ``exact_duplicates`` gives a text."""
    body = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("string")
    for blank in _BLANKS.decode():
        body = F.replace(body, F.lit(blank), F.lit(""))
    return F.sha2(body.cast("binary"), 256)


def _file_texts(batches):
    """Hash every text; only the first of equal texts in a task carries its bytes to the index."""
    seen: dict[bytes, int] = {}
    entry = TaskContext.get().partitionId() << 36
    for batch in batches:
        texts = batch.column(1)
        step = 512
        for at in range(0, len(texts), step):
            points, entries, hexes, hashes, bodies = [], [], [], [], []
            for text in texts.slice(at, step).to_pylist():
                text = text or ""
                body = text.encode().translate(None, _BLANKS)
                digest = hashlib.sha256(body)
                key = digest.digest()
                new = key not in seen
                if new:
                    seen[key] = entry
                    entry += 1
                points.append(len(text))
                entries.append(seen[key])
                hexes.append(digest.hexdigest())
                hashes.append(int.from_bytes(hashlib.blake2b(body, digest_size=8).digest(), "big", signed=True)
                              if new else None)
                bodies.append(body if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, step), pa.array(points, pa.int64()), pa.array(entries, pa.int64()),
                 pa.array(hexes, pa.string()), pa.array(hashes, pa.int64()), pa.array(bodies, pa.binary())],
                names=["id", "points", "entry", "text_sha256", "hash", "body"])


def build_directory(load: dict[int, int], depth: int, bucket_bytes: int) -> list[int]:
    """The directory: for each leading ``depth``-bit value, the number of its bucket.

    ``load`` has the bytes filed under each such value. The index starts as
    one bucket; an overfull bucket splits on its next bit until it fits or
    ``depth`` bits are used.
    """
    total = [0]
    for value in range(1 << depth):
        total.append(total[-1] + load.get(value, 0))
    directory, bits, buckets = [0], 0, [(0, 0)]  # a bucket: its leading bits and how many they are
    full = [0]
    while full:
        number = full.pop()
        prefix, local = buckets[number]
        span = depth - local
        if total[(prefix + 1) << span] - total[prefix << span] <= bucket_bytes or local == depth:
            continue
        if local == bits:
            directory = [b for b in directory for _ in range(2)]
            bits += 1
        buckets[number] = (2 * prefix, local + 1)
        buckets.append((2 * prefix + 1, local + 1))
        span = bits - local - 1
        for value in range((2 * prefix + 1) << span, (2 * prefix + 2) << span):
            directory[value] = len(buckets) - 1
        full += [number, len(buckets) - 1]
    return [b for b in directory for _ in range(1 << (depth - bits))]


def _chain(batches):
    """Entries of one hash in a row: each joins the first earlier entry whose bytes are the same."""
    current, chain = None, []
    for batch in batches:
        entries, groups = [], []
        for value, entry, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if value != current:
                current, chain = value, []
            body = body.as_buffer()
            group = next((g for g, known in chain if known.equals(body)), None)
            if group is None:
                group = entry
                chain.append((entry, pa.py_buffer(body.to_pybytes())))
            entries.append(entry)
            groups.append(group)
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.int64()), pa.array(groups, pa.int64())],
                                         names=["entry", "group"])


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group documents whose texts are equal once blanks (space and bytes 9 to 13) are deleted.

    One row per document, dropped ones included: the id, ``keep_id`` (of the
    row that stays: most code points in the original text, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    NULL counts as the empty text. A row with a NULL id stays only if its whole
    group has none. Repeated ids are rows of their own, which share a fate.
    Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    index = scratch.save(rows.mapInArrow(_file_texts, _ENTRY), "index")
    filed = index.where("hash is not null")

    size = filed.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    depth = max(1, (4 * size // bucket_bytes).bit_length())
    leading = F.shiftrightunsigned("hash", 64 - depth).cast("int")
    load = filed.groupBy(leading.alias("value")).agg(F.sum(F.octet_length("body")).alias("load"))
    directory = build_directory(dict(load.collect()), depth, bucket_bytes)
    bucket = F.element_at(F.split(F.lit(",".join(map(str, directory))), ","), leading + 1).cast("int")

    owned = (filed.select(bucket.alias("bucket"), "hash", "entry", "body").repartition("bucket")
             .sortWithinPartitions("hash", "entry").select("hash", "entry", "body"))
    groups = scratch.save(owned.mapInArrow(_chain, "entry long, `group` long"), "groups")

    members = scratch.save(index.select("id", "points", "entry", "text_sha256").join(groups, "entry"), "members")
    scratch.drop("index", "groups")  # the texts are not needed again
    best = members.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("id").isNull(), -F.col("points"), "id")).getField("id").alias("keep_id"))
    return members.join(best, "group").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
