"""Readers for the feed's Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewire.session import ensure_utc


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
