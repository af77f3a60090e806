"""Turn a table of documents into packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of corpus tables. ``run`` writes every stage's result to the shared
folder and reads it again, so a lost executor never sends the job back to the
start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.exact_dedup import exact_duplicates, text_digest
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.queries import pack_documents, toxicity_model
from marketlake.llm.scratch import Scratch
from marketlake.llm.suffix_dedup import remove_repeated_passages
from marketlake.llm.toxicity import drop_toxic_texts
from marketlake.sources.landing import read_landing

ROW = "__row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own each, since ids may repeat or be missing.

    They are stored, so a task that runs again finds the same numbers.
    """
    return Scratch(docs.sparkSession, "numbered").save(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    return drop_toxic_texts(docs, toxicity_model(docs, read_landing(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, also where equal rows share their id or have none."""
    def key(sha256: Column) -> Column:
        return F.concat_ws(" ", F.col("doc_id").cast("long").cast("string"), sha256).alias("key")

    kept = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")))
    # rows of one key are combined before the shuffle, so a row may arrive any number of times
    longest = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), F.xxhash64("text")))
    rows = docs.groupBy(key(text_digest("text"))).agg(longest.alias("row"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each cluster of texts that share 80 % of their five-word shingles."""
    rows = numbered(docs)
    copies = near_duplicates(rows, ROW, percent=80, index_chunks=20).where("not kept").select(ROW)
    return rows.join(copies, ROW, "left_anti").drop(ROW)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once.

    Every copy of such a passage goes, the first one too. A character of which
    only a part is cut goes as a whole; other characters stay as they are.
    """
    rows = numbered(docs)
    # a replacement character of the text itself is set aside while cut characters turn into one
    own, mark = "\ufffd", "\ue000\ue001\ue000"
    held = F.replace(F.col("kept_bytes"), F.encode(F.lit(own), "UTF-8"), F.encode(F.lit(mark), "UTF-8"))
    cut = F.replace(F.replace(F.make_valid_utf8(held.cast("string")), F.lit(own), F.lit("")), F.lit(mark), F.lit(own))
    changed = remove_repeated_passages(rows, ROW).where("n_removed > 0").select(ROW, cut.alias("__text"))
    text = F.coalesce("__text", "text")
    return (rows.join(changed, ROW, "left").withColumns({"text": text, "n_chars": F.length(text).cast("long")})
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs, last = read_landing(spark, sf_dir, "documents"), ""
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, sf_dir), f"stage-{number}")
        scratch.drop(last)
        last = f"stage-{number}"
    return docs
