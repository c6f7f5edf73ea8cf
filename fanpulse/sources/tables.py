"""Stored Parquet tables, one folder or file per table, read with their declared schema.

Giving the schema up front skips footer-based inference across files and lets Spark prune every
column, and nested field, that a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanpulse.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
