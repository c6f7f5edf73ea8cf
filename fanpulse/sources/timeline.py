"""Timeline pages: a JSON array of posts per file, times in epoch milliseconds, nulls explicit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import schemas
from fanpulse.sources.paths import source_path


def read_timeline_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per array element, plus ``source_file``. A top-level array in a multi-line file is
    read element by element when the schema given is the element's."""
    df = spark.read.schema(schemas.TIMELINE_POST).option("multiLine", True).json(paths)
    return df.select(source_path().alias("source_file"), *schemas.TIMELINE_POST.fieldNames())
