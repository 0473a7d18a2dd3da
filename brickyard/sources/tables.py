"""Readers for the raw input tables, one Parquet file each, with only the columns each job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.session import read_table


def lock_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lock_files")


def dir_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dir_manifests")


def store_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")


def brick_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "brick_registry")


def graph_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_builds")


def rdf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rdf_lines")


def repo_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_commits")


def repo_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_refs")


def snapshot_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_entries")


def object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_changes")


def load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_jobs")


def loader_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loader_polls")


def sync_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_files")
