"""One function per corpus report: each takes (spark, data_dir) and applies an operator to a whole table there."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.centroid_clusters import centroid_clusters
from tillwise.llm.decontamination import benchmark_leaks
from tillwise.llm.language_model import language_model_scores
from tillwise.llm.main_text import page_texts
from tillwise.llm.near_duplicates import near_duplicates
from tillwise.llm.packed_sequences import packed_pieces, with_checksums
from tillwise.llm.quality_classifier import quality_scores
from tillwise.llm.quality_rules import quality_verdicts
from tillwise.llm.ranked_search import ranked_documents
from tillwise.llm.repeated_passages import repeated_passages
from tillwise.llm.sentence_pieces import sentence_piece_ids, with_decoded_size
from tillwise.llm.storage import shared_folder
from tillwise.llm.token_files import token_file_index, write_token_files
from tillwise.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-duplicate group by word pairs, and whether it is the one to keep."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def _fold(folds: int) -> Column:
    """Whether a document's id falls into the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a bigram model of nine tenths of the documents."""
    return language_model_scores(_table(spark, data_dir, "documents"), _fold(10))


def quality_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by rules over its statistics, learnt from four fifths of the labelled documents."""
    return quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold(5))


def quality_verdict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's repetition counts and whether it is good enough to keep."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~F.coalesce(_fold(5), F.lit(False)))
    return quality_verdicts(docs, docs, labels).drop("text")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by models learnt from four fifths of the labelled documents."""
    return toxicity_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _fold(5))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token ids as ORC files to the shared folder and read back where each document lies."""
    path = shared_folder(spark)
    write_token_files(_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    return token_file_index(spark, path)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that documents share."""
    return repeated_passages(_table(spark, data_dir, "documents")).drop("row")


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def sentence_piece_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the length and checksum of the text that they decode to."""
    docs, model = _table(spark, data_dir, "documents").select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_decoded_size(sentence_piece_ids(docs, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids"), model)


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's main text."""
    return page_texts(_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def packed_sequence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return with_checksums(packed_pieces(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1))


def centroid_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, with its distance, the summed distances and a checksum of the centroid."""
    vectors, centroids = centroid_clusters(_table(spark, data_dir, "embeddings"))
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    checksums = spark.createDataFrame(list(enumerate(sums)), "cluster int, centroid_sha256 string")
    inertia = vectors.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).join(F.broadcast(checksums), "cluster")
    total = vectors.agg(F.try_sum("distance").alias("inertia"))
    # One row per cluster.
    return vectors.join(F.broadcast(inertia.crossJoin(total)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def ranked_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), 20)
