"""File sinks.

- ``write_partitioned_csv``: headered CSV partitioned by folder columns; a rerun replaces only
  the partitions present in the data it writes (dynamic partition overwrite).
- ``write_report_csv``: one sorted, headered CSV file; refuses to replace an existing report.
- ``export_json_lines``: JSON lines with explicit null fields.
- ``write_table``: Parquet table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fanpulse.operators.ranking import chronological


def write_partitioned_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Headered CSV files partitioned by ``partition_by``; only the written partitions are replaced.

    Rows are first brought together by partition, so that a partition gets few files. Adaptive execution
    splits a partition that holds a large share of the rows over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(*partition_by)
        .csv(path)
    )


def write_report_csv(df: DataFrame, path: str, order: Sequence[str | Column]) -> None:
    """A small report as a single headered CSV file sorted by ``order``; fails if ``path`` exists.

    Meant for aggregated reports only: the final sort runs in one task.
    """
    (
        chronological(df.repartition(1), *order)
        .write.mode("errorifexists")
        .option("header", True)
        .csv(path)
    )


def export_json_lines(df: DataFrame, path: str, max_records_per_file: int | None = None) -> None:
    """JSON lines, one object per row, with null fields written as ``null`` rather than omitted."""
    w = df.write.mode("errorifexists").option("ignoreNullFields", False)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """A Parquet table."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
