"""Streaming readers: pick up new files in a landing folder, with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fanpulse import schemas


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed capture files (JSON lines) as a stream; files are taken oldest first."""
    r = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.json(path)


def status_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The status feed's landed files as a stream."""
    r = spark.readStream.schema(schemas.STATUSES).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)
