"""Tables that gain files within one session, and inputs that used to fail or lose rows."""

from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import flowcast
from flowcast.operators import cleaning, packets, profiles, series, workload
from flowcast.sources.tables import read_table


def packet_rows(spark, run):
    times = [(run, "1.0", 10), (run, "7.0", 20), (run, "12.0", 30), (run, "12.0", 40)]
    return spark.createDataFrame(times, "run_id string, virtual_timestamp string, length long")


def timed(spark, path):
    return spark.read.parquet(path).withColumn("t", F.col("virtual_timestamp").cast("double"))


def test_new_files_show_in_the_next_call(spark, scratch):
    path = f"{scratch}/packets"
    packet_rows(spark, "a").write.parquet(path)

    def results():
        rows = timed(spark, path)
        report = cleaning.capture_validation_report(spark.read.parquet(path))
        return [
            {r[0] for r in series.dense_bins(rows, trim_last=True).select("run_id").collect()},
            {r[0] for r in cleaning.trim_last_timestamp(rows).select("run_id").collect()},
            {(r.run_id, r.last_time_rows) for r in report.collect()},
        ]

    assert results() == [{"a"}, {"a"}, {("a", 2)}]
    packet_rows(spark, "b").write.mode("append").parquet(path)
    assert results() == [{"a", "b"}, {"a", "b"}, {("a", 2), ("b", 2)}]


def test_new_runs_are_stamped(spark, scratch):
    frames, runs = f"{scratch}/frames", f"{scratch}/runs"

    def add(run):
        spark.sql(f"select '{run}' run_id, cast(5 as decimal(19,9)) sniff_timestamp").write.mode("append").parquet(frames)
        clock = "cast(2 as decimal(19,9)) started_at, 10d duration, 60d start_time_of_day"
        spark.sql(f"select '{run}' run_id, {clock}").write.mode("append").parquet(runs)
        return {r[0] for r in packets.stamp_run_time(spark.read.parquet(frames), spark.read.parquet(runs)).collect()}

    assert add("a") == {"a"}
    assert add("b") == {"a", "b"}


def test_counts_follow_new_scenarios(spark, scratch):
    path = f"{scratch}/scenarios"

    def add(name):
        spark.sql(f"select '{name}' scenario_id, 7L total_requests, 2d duration").write.mode("append").parquet(path)
        weights = spark.sql("select * from values ('x', 0L, 0.5d), ('x', 1L, 0.5d), ('y', 0L, 1d) t(scenario_id, step, weight)")
        counts = workload.apportion(weights, spark.read.parquet(path))
        return {r[0]: r[1] for r in counts.groupBy("scenario_id").agg(F.sum("count")).collect()}

    assert add("x") == {"x": 7}
    assert add("y") == {"x": 7, "y": 7}


def test_zero_time_step_gives_no_steps(spark):
    columns = "scenario_id string, profile_id string, start_time_of_day double, duration double, time_step double, total_requests long, topology_id string"
    scenarios = spark.createDataFrame([("zero", "p", 0.0, 5.0, 0.0, 3, "t"), ("one", "p", 0.0, 2.0, 1.0, 3, "t")], columns)
    assert {(r.scenario_id, r.step) for r in workload.scenario_steps(scenarios).collect()} == {("one", 0), ("one", 1)}
    profile = spark.sql("select 'p' profile_id, 10d t")
    assert [(r.scenario_id, r.reason) for r in workload.rejected_scenarios(scenarios, profile).collect()] == [("zero", "no steps")]


def test_table_without_files_fails(spark, scratch):
    import os

    os.makedirs(f"{scratch}/packet_log.parquet")
    with pytest.raises(Exception):
        read_table(spark, scratch, "packet_log")


def test_grid_reaches_its_end(spark):
    knots = spark.createDataFrame([("p", k, 0.2 * k, float(k)) for k in range(4)], "profile_id string, knot_index int, x double, y double")
    grid = profiles.resample_spline(knots, 0.1)
    assert grid.count() == 7 and abs(grid.agg(F.max("t")).first()[0] - 0.6) < 1e-9


def _curves(spark):
    """Made-up curves: one with uneven knots, one that turns back, one with a single knot."""
    rows = [("p", k, x, y) for k, (x, y) in enumerate([(0.5, 1.0), (2.0, 3.0), (2.0, 5.0), (6.4, 2.0)])]
    rows += [("back", 0, 0.0, 1.0), ("back", 1, 3.0, 2.0), ("back", 2, 2.0, 4.0), ("one", 0, 9.0, 7.0)]
    return spark.createDataFrame(rows, "profile_id string, knot_index int, x double, y double")


def test_sampled_curves_are_not_joined(spark, capsys):
    sampled = profiles.resample_spline(_curves(spark), 1.0)
    sampled.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted((r.profile_id, r.t) for r in sampled.collect()) == [*(("back", t) for t in range(3)), ("one", 0), *(("p", t) for t in range(7))]


def test_shares_of_curves_need_no_join(spark, capsys):
    shares = profiles.normalize_profile(profiles.resample_spline(_curves(spark), 1.0))
    shares.explain()
    assert "Join" not in capsys.readouterr().out
    totals = {r[0]: r[1] for r in shares.groupBy("profile_id").agg(F.sum("weight")).collect()}
    assert totals == {"p": pytest.approx(1), "back": pytest.approx(1), "one": 0}


def test_each_module_imports_alone():
    names = [m.name for m in pkgutil.walk_packages(flowcast.__path__, "flowcast.") if not m.name.startswith("flowcast.llm")]
    importlib.import_module(names[0])
    code = "import importlib, sys\nfor n in sys.argv[1:]:\n [sys.modules.pop(m) for m in list(sys.modules) if m.startswith('flowcast')]\n importlib.import_module(n)"
    subprocess.run([sys.executable, "-c", code, *names], check=True)
