"""Round trips through real files: reruns of partitioned extracts, refusal to overwrite reports,
explicit nulls in exports, and bounded landing files."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.errors import AnalysisException
from fanpulse.sinks import export_json_lines, write_report_csv

TYPES = {"retweet_count": "bigint", "favorite_count": "bigint", "reply_count": "bigint"}
DDL = "account string, period string, retweet_count long, favorite_count long, reply_count long"


def test_report_is_one_sorted_file_and_never_overwritten(spark, scratch):
    df = spark.createDataFrame([("b", "2020-01"), ("a", "2020-02"), ("a", "2020-01")], "account string, date string")
    path = os.path.join(scratch, "report")
    write_report_csv(df.repartition(3), path, ["account", "date"])
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    assert open(files[0]).read().split() == ["account,date", "a,2020-01", "a,2020-02", "b,2020-01"]
    with pytest.raises(AnalysisException):
        write_report_csv(df, path, ["account", "date"])


def test_export_writes_explicit_nulls_and_exact_ids(spark, scratch):
    df = spark.createDataFrame([(9007199254740993, None, "a\tb\nc é")], "id long, created_ms long, text string").coalesce(1)
    path = os.path.join(scratch, "export")
    export_json_lines(df, path)
    line = open(glob.glob(os.path.join(path, "*.json"))[0]).readline()
    assert '"created_ms":null' in line
    assert json.loads(line)["text"] == "a\tb\nc é"
    back = spark.read.schema("id long, created_ms long, text string").json(path).first()
    assert back["id"] == 9007199254740993


def test_export_files_are_bounded(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(7)], "id long").coalesce(1)
    path = os.path.join(scratch, "bounded")
    export_json_lines(df, path, max_records_per_file=3)
    sizes = sorted(len(open(f).read().splitlines()) for f in glob.glob(os.path.join(path, "*.json")))
    assert sizes == [1, 3, 3]


def test_empty_part_files_are_removed_but_markers_stay(spark, scratch):
    from fanpulse.streaming.sinks import remove_empty_files

    folder = os.path.join(scratch, "batch")
    os.makedirs(folder)
    for name, text in (("part-00000-a.json", ""), ("part-00001-a.json", '{"a":1}\n'), ("_SUCCESS", ""), (".hidden", "")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    remove_empty_files(spark, folder)
    assert sorted(os.listdir(folder)) == [".hidden", "_SUCCESS", "part-00001-a.json"]


def test_latest_snapshot_is_the_highest_epoch(spark, scratch):
    from fanpulse.streaming.sinks import read_latest_snapshot

    for epoch, n in ((2, 20), (10, 100), (9, 90)):
        spark.createDataFrame([("t", n)], "tag string, count long").write.parquet(
            os.path.join(scratch, f"epoch={epoch:012d}"))
    assert [tuple(r) for r in read_latest_snapshot(spark, scratch, "tag string, count bigint").collect()] == [("t", 100)]
