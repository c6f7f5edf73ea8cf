"""Streaming sinks with exactly-once results across restarts.

- complete snapshots: each trigger writes the whole result table to ``epoch=<batch id>``; a
  re-run of a batch after a failure rewrites the same folder, and readers take the latest one.
- ranked windows: closed windows arrive whole in one append-mode batch, are ranked there and
  written to ``batch=<id>`` (again idempotent per batch id).
- bounded landing files: each batch's rows written to ``batch=<id>`` as files of at most N rows,
  idempotent per batch id, with no empty file.
- table appends: each batch's rows written to a partition of their own in a table that others write to as well.
- file sinks: Spark's file sink, whose commit log ensures each batch's files appear once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanpulse.storage import delete, matching


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_complete_snapshots(df: DataFrame, out_dir: str, checkpoint: str, name: str | None = None,
                             available_now: bool = True, processing_time: str | None = None,
                             keep: int = 2) -> StreamingQuery:
    """Emit the complete result on every trigger as a Parquet snapshot per batch.

    Of the snapshots this query writes while it runs, only the newest ``keep`` are kept, so a
    query triggered every second does not pile up folders; snapshots of earlier runs are left.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{out_dir}/epoch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(target)
        if target not in written:
            written.append(target)
        while len(written) > keep:
            delete(batch.sparkSession, written.pop(0))

    w = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, processing_time).start()


def read_latest_snapshot(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The most recent finished snapshot written by ``start_complete_snapshots``; no rows if there is none."""
    finished = [path.removesuffix("/_SUCCESS") for path in matching(spark, f"{out_dir}/epoch=*/_SUCCESS")]
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(max(finished))


def start_ranked_windows(counts: DataFrame, out_dir: str, checkpoint: str, window_key: Sequence[str],
                         order: Sequence, k: int, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Append-mode windowed counts, ranked per window inside each batch, top ``k`` kept."""

    def write(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy(*window_key).orderBy(*order)
        ranked = batch.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        ranked.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    w = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, processing_time).start()


def start_files(df: DataFrame, out_dir: str, checkpoint: str, fmt: str = "parquet",
                options: dict[str, object] | None = None, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Append the stream's rows to a file sink (Parquet or JSON lines) with a checkpoint."""
    w = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return _trigger(w, available_now, processing_time).start(out_dir)


def remove_empty_files(spark: SparkSession, folder: str) -> None:
    """Delete the zero-byte data file that a write leaves in ``folder`` when its first task has no rows; the
    other tasks open no file without one. Only used on folders that a batch has just written."""
    for path, size in matching(spark, f"{folder}/part-00000-*").items():
        if size == 0:
            delete(spark, path)


def start_bounded_files(df: DataFrame, out_dir: str, checkpoint: str, max_records: int,
                        transform: Callable[[DataFrame], DataFrame] | None = None, fmt: str = "json",
                        options: dict[str, object] | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Land each micro-batch as files of at most ``max_records`` rows under ``batch=<id>``.

    A re-run of a batch after a failure rewrites the same folder, so every row lands once; empty
    files are removed, so every landed file holds at least one row.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        target = f"{out_dir}/batch={batch_id:012d}"
        w = rows.write.mode("overwrite").option("maxRecordsPerFile", max_records).format(fmt)
        # Each task moves its own files into place, rather than the driver those of all tasks one after the other.
        w = w.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save(target)
        remove_empty_files(batch.sparkSession, target)

    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, processing_time).start()


def start_table_appends(df: DataFrame, partition_dir: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None,
                        transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Append each micro-batch, or what ``transform`` makes of it, to a Parquet table as ``<partition_dir>/batch=live-<stream>-<id>``.

    A re-run of a batch after a failure replaces its own partition only. Spark's file sink would leave a log
    that hides from readers whatever else the table holds. ``<stream>`` stands for the checkpoint folder,
    so that streams with checkpoints of their own can add to one table.
    """
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{partition_dir}/batch=live-{stream}-{batch_id:012d}")

    w = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, processing_time).start()


def run(start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> StreamingQuery:
    """Start a query that ends by itself (``availableNow``) and wait for it, for as long as it takes unless
    ``timeout_s`` is given; raise on failure."""
    q = start()
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q
