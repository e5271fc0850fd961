"""The corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.archives import read_archives, write_archives
from eventide.llm.clusters import cluster_vectors
from eventide.llm.languages import fit_languages, predict_languages
from eventide.llm.mixing import mix_sources, word_count
from eventide.llm.near_copies import near_copies
from eventide.llm.near_vectors import near_vectors
from eventide.llm.packing import pack_documents
from eventide.llm.quality import SubwordModel, fit_quality, score_quality
from eventide.llm.repeated_spans import remove_repeated_spans
from eventide.llm.sharding import shard_rows
from eventide.llm.storage import stored
from eventide.llm.text_rules import judge_texts
from eventide.llm.token_counts import count_tokens
from eventide.session import new_run_dir

SHARDS = 8
GOOD_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, with the one to keep."""
    return near_copies(table(spark, data_dir, "documents"), shingle=4, percent=80)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of the corpus lies in sequences of 2048, with a checksum of each piece."""
    pieces = pack_documents(table(spark, data_dir, "documents"), vocabulary(), size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle with even row counts."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (shard_rows(docs, SHARDS, ["doc_id", "text_crc32", "size"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document and how many go because an earlier document has the same passage."""
    return remove_repeated_spans(table(spark, data_dir, "documents"), window=50).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> SubwordModel:
    labels = table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(docs, labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from its text, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return (score_quality(docs, quality_model(spark, docs, data_dir))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read the files back and report each record."""
    path = new_run_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).where("gap_bytes is null").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and compression verdict of every document."""
    return judge_texts(table(spark, data_dir, "documents"))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    return count_tokens(table(spark, data_dir, "documents"), vocabulary(), limit=2048)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    docs = stored(table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size")))
    return mix_sources(docs, "size", shards=SHARDS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more: links and group of each vector."""
    return near_vectors(table(spark, data_dir, "embeddings"), threshold=0.95)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding after five rounds over 40 centroids, with squared distances."""
    return cluster_vectors(table(spark, data_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, scale=256)


def language_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, whose language no model sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document from its bytes, learned from documents with a known one."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    net = fit_languages(docs.where(~language_held_out()))
    return predict_languages(docs.select("doc_id", "text"), net).select(
        "doc_id", language_held_out().alias("held_out"), "lang_pred", "score")
