"""Readers for the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudlens.session import join_path, local_path
from fraudlens.sources import schemas

INPUT_SCHEMAS = {
    "card_txns": schemas.CARD_TXNS,
    "model_scores": schemas.MODEL_SCORES,
    "merchant_pool": schemas.MERCHANT_POOL,
    "city_pool": schemas.CITY_POOL,
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def stream_source(data_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and reader options to stream ``<name>.parquet``.

    A table stored as a folder is streamed as that folder; a single file is
    streamed from its parent folder with a file-name filter (stream sources
    read folders).
    """
    path = table_path(data_dir, name)
    local = local_path(path)
    if local is not None and os.path.isfile(local):
        return data_dir, {"pathGlobFilter": f"{name}.parquet"}
    return path, {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def merchant_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "merchant_pool")


def city_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_pool")
