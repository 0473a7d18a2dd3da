"""Corpus jobs over the tables of a data folder; each takes the session and the folder."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

import brickyard
from brickyard.llm import byte_bpe, centroid_clusters, chat_format, credentials, merkle_manifest, near_duplicates, one_bit_search, packing
from brickyard.llm import quality_rules, repeated_passages, suffix_tree_lm, top_k_search, url_filter
from brickyard.session import read_table

_shipped: set[str] = set()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for clusters where it is not installed."""
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        folder = os.path.dirname(os.path.abspath(brickyard.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="brickyard-code-"), "brickyard.zip")
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(Path(folder).rglob("*.py")):
                out.write(source, os.path.join("brickyard", source.relative_to(folder)))
        spark.sparkContext.addPyFile(archive)
        _shipped.add(app)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    return byte_bpe.byte_bpe_round_trip(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with linked weak parts."""
    return credentials.credential_spans(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_verdicts(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    ship_package(spark)
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, with a word model's beside them."""
    ship_package(spark)
    return suffix_tree_lm.score_texts(read_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every logged conversation that no longer one contains."""
    return chat_format.format_chats(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    ship_package(spark)
    return near_duplicates.group_near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    ship_package(spark)
    return top_k_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte passages that occur elsewhere too."""
    ship_package(spark)
    return repeated_passages.repeated_passages(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings found for every twentieth one."""
    ship_package(spark)
    return one_bit_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    ship_package(spark)
    return centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle hashes and proofs of all documents, checked against a copy in which every third text lost its capitals."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return merkle_manifest.manifest(read_table(spark, data_dir, "documents"), third)
