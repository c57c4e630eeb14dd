"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

`STAGES` are applied in order; each takes (spark, docs, data_dir) and works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import without_leaks
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.quality_rules import quality_verdicts
from tillwise.llm.repeated_passages import without_repeats
from tillwise.llm.sentence_pieces import sentence_piece_ids, with_decoded_size
from tillwise.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are fitted on the labelled documents."""
    table = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_verdicts(docs, table, spark.read.parquet(f"{data_dir}/labels.parquet")).where("kept").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; different texts under one id are documents of their own."""
    key = ["doc_id", "text_hash"]
    named = docs.where("doc_id is not null").withColumn("text_hash", F.xxhash64("text"))
    # Numbers in order of the ids, so that the smallest id of a group is kept.
    numbers = stored(named.select(*key).distinct().orderBy(*key).withColumn("number", F.monotonically_increasing_id()))
    groups = near_duplicates(named.join(numbers, key).select(F.col("number").alias("doc_id"), "text"))
    kept = numbers.join(groups.where("kept").select(F.col("doc_id").alias("number")), "number", "left_semi").select(*key)
    return named.dropDuplicates(key).join(kept, key, "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages out of every document but the first that has them, and count the characters that are left."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text, and the length and checksum of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_decoded_size(sentence_piece_ids(docs, model), model)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", unrepeated_passages),
    ("benchmark decontamination", uncontaminated_documents),
    ("piece ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
