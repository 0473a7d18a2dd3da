"""Prepare a corpus for training: filter, deduplicate, redact and pack the documents of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm import credentials, near_duplicates, packing, quality_rules, repeated_passages
from brickyard.llm.jobs import ship_package, tokenizer_file
from brickyard.session import read_table, scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule; those without words, NULL texts included, are among them."""
    return quality_rules.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles; rows that repeat stay once."""
    ship_package(spark)
    return near_duplicates.without_near_duplicates(docs, width=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 200 bytes and more that occur elsewhere too out of the texts; every row stays."""
    ship_package(spark)
    return with_lengths(repeated_passages.without_repeated_passages(docs))


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts; every row stays, and NULL texts stay NULL."""
    return with_lengths(credentials.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences; a NULL or empty text is its end token alone."""
    ship_package(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """Documents whose n_chars agrees with their text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("credentials", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table; each is stored before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
