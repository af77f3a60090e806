"""Ready-to-run queries over a folder of corpus tables; each takes a session and that folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.byte_bpe import decode_ids, encode_texts
from marketlake.llm.exact_dedup import exact_duplicates
from marketlake.llm.lexical_search import rank_documents
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.packing import pack, token_pieces, tokenizer_file
from marketlake.llm.passage_dedup import repeated_paragraphs
from marketlake.llm.quality import judge_quality
from marketlake.llm.scratch import Scratch
from marketlake.llm.sharding import assign_shards
from marketlake.llm.suffix_dedup import remove_repeated_passages
from marketlake.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, score_toxicity
from marketlake.llm.url_filter import judge_urls
from marketlake.llm.vector_dedup import near_duplicate_vectors
from marketlake.sources.landing import read_landing

SHARDS = [f"shard-{n:03d}" for n in range(64)]
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document, as tokens, in training sequences of 2,048."""
    return pack_documents(read_landing(spark, source_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    table = Scratch(docs.sparkSession, "packing").save(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(table)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the one of its equal texts that stays."""
    return exact_duplicates(read_landing(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document its cluster of texts that share 85 % of their five-word shingles."""
    return near_duplicates(read_landing(spark, source_dir, "documents"))


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The classifier fitted on four fifths of the labelled documents."""
    sample = labelled_sample(docs, labels.where(~_held_out()))
    return fit_toxicity(Scratch(docs.sparkSession, "toxicity").save(sample, "sample"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, marking those kept out of the fit."""
    docs = read_landing(spark, source_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, read_landing(spark, source_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    left = remove_repeated_passages(read_landing(spark, source_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_landing(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every embedding its links to near copies of the same label, and its cluster."""
    return near_duplicate_vectors(read_landing(spark, source_dir, "embeddings"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the shard, of 64, that holds it."""
    return assign_shards(read_landing(spark, source_dir, "documents"), SHARDS, ["doc_id"])


def repeated_document_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paragraphs that several documents share, exactly or nearly."""
    return repeated_paragraphs(read_landing(spark, source_dir, "documents"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the URL models."""
    return judge_urls(read_landing(spark, source_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts of every document, and whether the rules and the isolation forest keep it."""
    judged = judge_quality(read_landing(spark, source_dir, "documents"), read_landing(spark, source_dir, "labels"))
    return judged.drop("path_length")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_landing(spark, source_dir, "documents"), read_landing(spark, source_dir, "benchmark"))
