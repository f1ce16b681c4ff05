"""Access to the landed tables by name inside a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The landing tables holding one row per line of a landed text file.
LINE_TABLES = (
    "log_lines",
    "price_lines",
    "dividend_lines",
    "county_lines",
    "population_lines",
    "tag_lines",
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
