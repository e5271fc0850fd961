"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet
and read again as the next stage's documents, so a run can be inspected or resumed between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import queries
from eventide.llm.mixing import mix_sources, mixed_rows, word_count
from eventide.llm.near_copies import near_copies
from eventide.llm.packing import pack_documents
from eventide.llm.quality import score_quality
from eventide.llm.repeated_spans import remove_repeated_spans
from eventide.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(spark, docs, data_dir)
    return score_quality(docs, model).where(F.col("score") >= queries.GOOD_SCORE).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, 80 %)."""
    kept = near_copies(docs, shingle=5, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has; no document is dropped."""
    cut = remove_repeated_spans(docs, window=50)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    mixed = mix_sources(docs.withColumn("mix_size", word_count()), "mix_size", shards=queries.SHARDS)
    return mixed_rows(mixed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, neighbours in content together."""
    return pack_documents(docs, queries.vocabulary(), size=2048, end_id=1)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-span removal", cut_repeated_spans),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = queries.table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
