"""Reading the input tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
