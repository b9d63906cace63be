"""Capture files, target files and stored datasets: round trips, later files and failures."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from flowcast.operators import series
from flowcast.plans import forecasting
from flowcast.schemas import CAPTURE_COLUMNS, PACKET_LOG
from flowcast.sources.targets_json import read_targets

# Made-up stack names with all that CSV has trouble with.
ODD_TEXTS = ['say "hi"', "a,b", "", " outer ", "two\nlines", "carriage\rreturn", "back\\slash\\", '\\"', "ünï", None, "#x", "'", '"']


def packet(run, time, length=10, protocols="eth:ip"):
    return (run, time, 1 / 3, None, protocols, "10.0.0.1", None, 1, 2, length)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def as_text(df):
    return df.select("run_id", *[F.col(c).cast("string").alias(c) for c in CAPTURE_COLUMNS])


def write_csv(path, columns, times):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(",".join(columns) + "\n")
        for time in times:
            out.write(",".join({"virtual_timestamp": str(time), "length": "7"}.get(c, "N/A") for c in columns) + "\n")


def test_dataset_counts_new_capture_files(spark, scratch):
    write_csv(f"{scratch}/a.csv", CAPTURE_COLUMNS, range(1, 100))
    first = forecasting.dataset_from_captures(spark, scratch, window_size=3)
    assert {r.run_id for r in first.collect()} == {"a"}
    write_csv(f"{scratch}/b.csv", CAPTURE_COLUMNS, range(1, 100))
    assert {r.run_id for r in forecasting.dataset_from_captures(spark, scratch, window_size=3).collect()} == {"a", "b"}


def test_stored_dataset_is_reused_until_its_files_change(spark, scratch):
    def add(run):
        log = spark.createDataFrame([packet(run, str(t)) for t in range(1, 100)], PACKET_LOG)
        log.write.mode("append").parquet(f"{scratch}/packet_log.parquet")

    def build():
        return forecasting.build_dataset(spark, scratch, window_size=3, store_folder=f"{scratch}/store")

    add("a")
    first = build()
    assert build() == first
    add("b")
    assert build() != first


def test_target_documents(spark, scratch):
    def write(name, document):
        os.makedirs(f"{scratch}/catalog_id=7", exist_ok=True)
        with open(f"{scratch}/catalog_id=7/{name}.json", "w") as out:
            out.write(document)

    write("sites", json.dumps({"http_sites": ["a.example", None, 'q"/ü']}, indent=2))
    with pytest.raises(ValueError, match="missing"):
        read_targets(spark, scratch)
    write("files", json.dumps({"ftp_files": [{"base_url": "f.example", "file_path": "/x", "format": None}]}, indent=2))
    found = {r.catalog_id: r.http_sites for r in read_targets(spark, scratch).where("http_sites is not null").collect()}
    assert found == {"7": ["a.example", None, 'q"/ü']}
    write("files", '{"ftp_files": [')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ|Malformed"):
        read_targets(spark, scratch).collect()


def test_capture_files_are_parsed_once_for_a_dataset(spark, scratch, monkeypatch):
    write_csv(f"{scratch}/a.csv", CAPTURE_COLUMNS, range(1, 200, 2))
    binned, prepare = [], series.prepare_dataset
    monkeypatch.setattr(series, "prepare_dataset", lambda rows, *given: binned.extend(rows.inputFiles()) or prepare(rows, *given))
    assert forecasting.dataset_from_captures(spark, scratch, window_size=3).count() > 0
    assert binned and not [file for file in binned if file.endswith(".csv")]
