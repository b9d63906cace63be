"""Request tables and logs, profile files, server paths and forecasts ahead."""

from __future__ import annotations

import glob

import numpy as np
from conftest import data_dir
from pyspark.sql import functions as F
from flowcast.operators import topology
from flowcast.plans import network, workload
from flowcast.schemas import TABLES
from flowcast.sources.tables import read_table


def test_generated_requests(spark, scratch):
    root = data_dir("sf0.001")
    table = workload.request_generation(spark, root, f"{scratch}/a").cache()
    rejected = {r.scenario_id for r in spark.read.parquet(f"{scratch}/a/rejected").collect()}
    wanted = {r.scenario_id: r.total_requests for r in read_table(spark, root, "scenarios").collect() if r.scenario_id not in rejected}
    counts = {r.scenario_id: r["count"] for r in table.groupBy("scenario_id").count().collect()}
    assert counts == {k: n for k, n in wanted.items() if n > 0}

    total = table.count()
    shares = {r.kind: r["count"] / total for r in table.groupBy("kind").count().collect()}
    for kind, share in {"local_http": 0.35, "local_ftp": 0.35, "remote_http": 0.24, "remote_ftp": 0.06}.items():
        assert abs(shares[kind] - share) < 5 * (share / total) ** 0.5

    scenarios = read_table(spark, root, "scenarios").select("scenario_id", "topology_id")
    hosts = network.topology_hosts(spark, root).select("topology_id", F.col("node").alias("host"))
    assert table.join(scenarios, "scenario_id").join(hosts, ["topology_id", "host"], "left_anti").isEmpty()

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = workload.request_generation(spark, root, f"{scratch}/b")
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert again.exceptAll(table).isEmpty() and again.count() == total

    for file in glob.glob(f"{scratch}/a/log/scenario_id=*/*.csv"):
        with open(file) as lines:
            assert next(lines) == "start_time,time_of_day,name\n"
            starts = [float(line.split(",")[0]) for line in lines]
        assert starts == sorted(starts)


def test_profile_files_return_whole_seconds(spark):
    root = data_dir("sf0.001")
    given = read_table(spark, root, "load_profiles").select("profile_id", F.col("t").cast("long").cast("double"), "weight")
    assert workload.profile_csv_roundtrip(spark, root).exceptAll(given).isEmpty()


def test_server_paths(spark):
    hosts = spark.createDataFrame(
        [("t", "h1", False), ("t", "h2", True), ("t", "h3", True), ("t", "h4", False), ("u", "h1", True)],
        "topology_id string, node string, is_server boolean",
    )
    # h1 reaches h2 fastest over three switches; h3 hangs on h2, which doesn't forward; h4 has no link.
    ends = [("h1", "s1", 0.1), ("s1", "h2", 9.0), ("s1", "s2", 0.2), ("s3", "s2", None), ("h2", "s3", 0.3), ("h2", "h3", -1.0), ("s1", "s1", 1.0)]
    links = spark.createDataFrame([("t", *e) for e in ends], "topology_id string, u string, v string, latency_ms double")
    found = {(r.host, r.server): (r.latency_ms, r.hops) for r in topology.server_paths(hosts, links).collect()}
    assert found == {
        ("h1", "h2"): (0.6, 2), ("h3", "h2"): (0.0, 1), ("h4", "h2"): (None, None),
        ("h1", "h3"): (None, None), ("h2", "h3"): (0.0, 1), ("h4", "h3"): (None, None),
    }


def test_expected_link_load_of_scenarios(spark, scratch):
    """Two switches side by side share what goes between a host and the only server; a rejected scenario has no rows."""
    ends = [("h1", "s1"), ("h1", "s2"), ("s2", "h2"), ("h2", "s1"), ("s1", "s2")]
    rows = {
        "topo_nodes": [("t", "h1", {}), ("t", "h2", {"type": "server"}), ("t", "s1", {}), ("t", "s2", {})],
        "topo_links": [("t", u, v, {}) for u, v in ends],
        "load_profiles": [("p", 0.0, 1.0), ("p", 60.0, 1.0)],
        "scenarios": [(name, "p", "t", 60.0, total, 0.0, 1.0) for name, total in [("one", 100), ("two", 200), ("none", 0)]],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    found = {tuple(r)[:3]: round(r.requests, 9) for r in workload.scenario_link_load(spark, scratch).collect()}
    # Half of the local requests come from the server itself and cross no link.
    loads = {("h1", "s1"): 17.5, ("h1", "s2"): 17.5, ("h2", "s2"): 17.5, ("h2", "s1"): 17.5, ("s1", "s2"): 0.0}
    assert found == {(name, *link): k * load for name, k in [("one", 1), ("two", 2)] for link, load in loads.items()}
