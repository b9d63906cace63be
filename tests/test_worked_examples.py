"""Small hand-built inputs with results worked out by hand."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowcast.model import lstm
from flowcast.operators import cleaning, packets, profiles, series, switches, topology, workload

PACKET_ROWS = "run_id string, virtual_timestamp string, length long"


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols).collect()]


@pytest.fixture
def capture_rows(spark):
    # A made-up capture: one unreadable time, a zero time and a pile-up at the last time.
    data = [("r", "0", 60), ("r", "bad", 70), ("r", "1", 100), ("r", "2.5", 200), ("r", "6", 300),
            ("r", "17", 400), ("r", "20", 500), ("r", "20", 600)]
    return spark.createDataFrame(data, PACKET_ROWS)


def test_dense_bins_from_first_packet(capture_rows):
    cleaned = cleaning.clean_timestamps(capture_rows)
    bins = series.dense_bins(cleaned, 5.0, trim_last=True)
    assert _rows(bins, "bin_start", "bytes") == [(1.0, 300), (6.0, 300), (11.0, 0), (16.0, 400)]


def test_traffic_over_time_keeps_zero_and_drops_last_bin(capture_rows):
    rows = cleaning.clean_timestamps(capture_rows, positive_only=False)
    out = series.traffic_over_time(rows, 1.0)
    assert _rows(out, "bin_start", "bytes") == [(0.0, 60), (1.0, 100), (2.0, 200), (6.0, 300), (17.0, 400)]


def test_rows_on_the_last_edge_are_lost(spark):
    df = spark.createDataFrame([("r", "1", 10), ("r", "6", 20), ("r", "11", 30), ("r", "12", 40)], PACKET_ROWS)
    bins = series.dense_bins(cleaning.clean_timestamps(df), 5.0, trim_last=True)
    assert _rows(bins, "bin_start", "bytes") == [(1.0, 10), (6.0, 20)]


def test_run_with_one_time_gives_no_bins(spark):
    df = spark.createDataFrame([("r", "3", 10)], PACKET_ROWS)
    assert series.dense_bins(cleaning.clean_timestamps(df), 5.0, trim_last=True).count() == 0


def test_split_scale_and_windows(spark):
    bins = spark.createDataFrame([("r", i, 10 * (i + 1)) for i in range(15)], "run_id string, bin_index long, bytes long")
    segments = series.drop_short_segments(series.split_chronological(bins, 0.8), 2)
    scaler = series.fit_scaler(segments)
    assert tuple(scaler.first()) == (10.0, 120.0)
    scaled = series.minmax_scale(segments, scaler, "bytes", "scaled")
    windows = series.sliding_windows(scaled, 2)
    train = windows.filter("split = 'train'").orderBy("bin_index").collect()
    test = windows.filter("split = 'test'").collect()
    assert len(train) == 10 and len(test) == 1
    assert train[0]["x"] == pytest.approx([0.0, 1 / 11]) and train[0]["y"] == pytest.approx(2 / 11)
    assert test[0]["x"] == pytest.approx([12 / 11, 13 / 11]) and test[0]["y"] == pytest.approx(14 / 11)


def test_windows_cut_into_blocks_equal_one_block(spark):
    values = [("r", i, float((i * 37) % 11)) for i in range(200)]
    scaled = spark.createDataFrame(values, "run_id string, bin_index long, scaled double").withColumn("split", F.lit("train"))
    whole = _rows(series.sliding_windows(scaled, 7, block_bins=10_000), "bin_index", "x", "y")
    blocked = _rows(series.sliding_windows(scaled, 7, block_bins=16), "bin_index", "x", "y")
    assert whole == blocked and len(whole) == 193


def test_one_unit_lstm():
    p = lstm.Params({n: np.zeros(s) for n, s in lstm.shapes(1).items()}, 1)
    p.tensors["lstm.weight_ih_l0"][2, 0] = 1.0
    p.tensors["fc.weight"][0, 0] = 1.0
    assert lstm.predict(p, np.array([[1.0]]))[0] == pytest.approx(0.181700, abs=1e-6)
    assert lstm.predict(p, np.array([[1.0, 1.0]]))[0] == pytest.approx(0.258118, abs=1e-6)


def test_spline_and_normalize(spark):
    knots = spark.createDataFrame([("p", 0, 0.0, 0.0), ("p", 1, 2.0, 90.0), ("p", 2, 4.0, 0.0)], "profile_id string, knot_index int, x double, y double")
    sampled = profiles.resample_spline(knots, 1.0)
    assert [v for _, v in _rows(sampled, "t", "value")] == pytest.approx([0, 50.625, 90, 50.625, 0])
    weights = profiles.normalize_profile(sampled)
    assert [w for _, w in _rows(weights, "t", "weight")] == pytest.approx([0, 9 / 34, 16 / 34, 9 / 34, 0])


def test_random_walk_is_bounded_with_equal_ends(spark):
    specs = spark.createDataFrame(
        [("a", 30.0, "m", 0.0, 100.0, 1.0, "s", 61), ("b", 10.0, "h", 5.0, 6.0, 1.0, "s", 1)],
        "profile_id string, duration double, unit string, y_min double, y_max double, sample_interval double, interval_unit string, points int",
    )
    knots = profiles.random_walk_knots(specs, seed=3)
    a = _rows(knots.filter("profile_id = 'a'"), "knot_index", "x", "y")
    assert len(a) == 61 and a[0][2] == a[-1][2] == pytest.approx(30.0) and a[-1][1] == pytest.approx(1800.0)
    assert all(0 <= y <= 100 for _, _, y in a)
    assert all(abs(a[i + 1][2] - a[i][2]) <= 10.0 + 1e-9 for i in range(59))
    b = _rows(knots.filter("profile_id = 'b'"), "knot_index", "x", "y")
    assert b == [(0, 0.0, pytest.approx(5.3)), (1, 10.0, pytest.approx(5.3))]
    assert _rows(knots, "profile_id", "knot_index", "y") == _rows(profiles.random_walk_knots(specs.repartition(3), seed=3), "profile_id", "knot_index", "y")


def test_periodic_resample_weights_and_apportion(spark):
    prof = spark.createDataFrame([("p", 0.0, 1.0), ("p", 10.0, 3.0), ("p", 20.0, 1.0)], "profile_id string, t double, weight double")
    scen = spark.createDataFrame([("s", "p", "t", 20.0, 10, 15.0, 5.0)],
                                 "scenario_id string, profile_id string, topology_id string, duration double, total_requests long, start_time_of_day double, time_step double")
    resampled = workload.resample_periodic(prof, scen)
    assert _rows(resampled, "step", "phase", "value") == [(0, 15.0, 2.0), (1, 0.0, 1.0), (2, 5.0, 2.0), (3, 10.0, 3.0)]
    weights = workload.to_weights(resampled)
    assert [w for _, w in _rows(weights, "step", "weight")] == pytest.approx([0.25, 0, 0.25, 0.5])
    counts = workload.apportion(weights, scen)
    assert [c for _, c in _rows(counts, "step", "count")] == [2, 0, 2, 6]
    six = workload.apportion(weights, scen.withColumn("total_requests", F.lit(6).cast("long")))
    assert [c for _, c in _rows(six, "step", "count")] == [2, 0, 2, 2]


def test_subnet_filter(spark):
    schema = "run_id string, sniff_timestamp decimal(19,9), protocols string, length long, ip struct<src:string,dst:string,proto:int>, tcp struct<srcport:int,dstport:int>, udp struct<srcport:int,dstport:int>"
    frames = spark.createDataFrame(
        [
            ("r", Decimal(1), "tcp", 60, ("10.0.0.1", "192.0.2.1", 6), (1, 2), None),
            ("r", Decimal(2), "udp", 60, ("192.0.2.1", "10.0.0.9", 17), None, (3, 4)),
            ("r", Decimal(3), "icmp", 60, ("10.0.0.1", "10.0.0.2", 1), None, None),
            ("r", Decimal(4), "tcp", 60, ("10.0.1.1", "192.0.2.1", 6), (5, 6), None),
            ("r", Decimal(5), "arp", 60, None, None, None),
        ],
        schema,
    )
    kept = packets.filter_frames(frames)
    assert [int(r["sniff_timestamp"]) for r in kept.orderBy("sniff_timestamp").collect()] == [1, 2]


def test_learning_switch(spark):
    events = spark.createDataFrame(
        [(1, 1, "A", "B", 1), (2, 1, "B", "A", 2), (3, 1, "A", "B", 3), (4, 1, "B", "A", 2), (5, 1, "C", "C", 4)],
        "seq long, dpid long, src string, dst string, in_port long",
    )
    resolved = switches.resolve_ports(events)
    assert _rows(resolved, "seq", "out_port") == [(1, None), (2, 1), (3, 2), (4, 3), (5, 4)]
    assert _rows(switches.address_table(events), "mac", "port") == [("A", 3), ("B", 2), ("C", 4)]
    assert _rows(switches.flow_rules(resolved), "in_port", "dst", "out_port") == [(2, "A", 3), (3, "B", 2), (4, "C", 4)]


def test_clock_label(spark):
    from flowcast.functions import clock_label

    df = spark.createDataFrame([(65.5,), (3725.25,), (0.0,)], "t double")
    assert [r[0] for r in df.select(clock_label("t")).collect()] == ["01:05.50", "62:05.25", "00:00.00"]


def test_unreadable_times(spark):
    from flowcast.functions import parse_decimal

    texts = ["1.5", " 2 ", "-0.5000", "N/A", "", "nan", "inf", "-inf", "bad", "1.0000.0", None, "1e3", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    expected = [1.5, 2.0, -0.5, None, None, None, None, None, None, None, None, None, 0.5]
    assert got == expected and not any(isinstance(v, float) and math.isnan(v) for v in got)


def test_decimal_text_matches_a_brute_force_reader(spark):
    import re

    from flowcast.functions import parse_decimal

    texts = [
        "1", " 2.5 ", "+.5", "-3.", ".", "", "  ", "NaN", "Infinity", "1E5", "1.2.3", "--1", "+-1", "1-2", "1+",
        "0x10", "1d", "1f", "007", "-0", "1\t", "\t1", "1 2", "9" * 400, "1" + "0" * 308, "0." + "9" * 400,
        None, "12abc", "+", "-", "-.", ".5.", "5..",
    ]
    plain = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

    def brute(text):
        if text is None:
            return None
        t = text.strip(" ")
        if not plain.fullmatch(t):
            return None
        v = float(t)
        return v if math.isfinite(v) else None

    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [brute(t) for t in texts]


def test_slot_expansion_in_chunks_matches_counting(spark):
    from flowcast.operators.workload import expand_counts

    counts = spark.createDataFrame(
        [("a", 0, 10, 0.0), ("a", 1, 1, 0.5), ("a", 2, 0, 1.0), ("b", 0, 7, 0.25), ("b", 3, 3, 0.75)],
        "scenario_id string, step long, count long, phase double",
    )
    scenarios = spark.createDataFrame([("a", 2.0), ("b", 0.5)], "scenario_id string, time_step double")
    expected = sorted(
        (sid, step, slot, step * ts, phase)
        for sid, step, n, phase in counts.collect()
        for ts in [dict(scenarios.collect())[sid]]
        for slot in range(1, n + 1)
    )
    for chunk in (1, 3, 4, 100):
        got = sorted(tuple(r) for r in expand_counts(counts, scenarios, chunk=chunk).collect())
        assert got == expected


def test_port_resolution_in_small_blocks_matches_a_replayed_switch(spark):
    import random

    rng = random.Random(7)
    macs = ["A", "A", "A", "A", "B", "C", "D"]  # "A" is a hot address
    rows, seq = [], 0
    for _ in range(120):
        seq += rng.choice([1, 1, 2, 5])  # gaps in the sequence
        rows.append((seq, rng.choice([1, 2]), rng.choice(macs), rng.choice(macs), rng.randint(1, 4)))
    rows.append((seq + 1, 1, "E", "E", 9))  # learns and resolves itself in one message
    events = spark.createDataFrame(rows, "seq long, dpid long, src string, dst string, in_port long")

    table, expected = {}, []
    for s, dpid, src, dst, port in rows:
        table[(dpid, src)] = port
        expected.append((s, table.get((dpid, dst))))
    for block in (1, 2, 3, 16, 1 << 20):
        got = _rows(switches.resolve_ports(events, block_seq=block), "seq", "out_port")
        assert got == sorted(expected), block


def test_dense_bins_with_long_silences_match_a_brute_force_count(spark):
    import random

    rng = random.Random(11)
    data = []
    for run, n in (("hot", 300), ("quiet", 12), ("single", 1)):
        t = 0.0
        for _ in range(n):
            t += rng.choice([0.0, 0.25, 1.0, 4.0, 23.0, 61.0])  # repeats, short gaps and long silences
            data.append((run, f"{t + 1.0:.4f}", rng.choice([None, 40, 1500])))
    df = spark.createDataFrame(data, PACKET_ROWS)
    got = _rows(series.dense_bins(cleaning.clean_timestamps(df), 5.0), "run_id", "bin_index", "bytes")

    expected = []
    for run in ("hot", "quiet", "single"):
        rows = [(float(t), n) for r, t, n in data if r == run]
        first, last = min(t for t, _ in rows), max(t for t, _ in rows)
        count = math.ceil(round((last - first) * 1e6) / 5e6)
        sums = [0] * count
        for t, n in rows:
            i = math.floor(round((t - first) * 1e6) / 5e6)
            if i < count:
                sums[i] += n or 0
        expected += [(run, i, v) for i, v in enumerate(sums)]
    assert got == sorted(expected)


def test_paths_with_a_latency_too_long_to_read(spark):
    hosts = spark.createDataFrame([("t", "h1", False), ("t", "h2", True)], "topology_id string, node string, is_server boolean")
    links = spark.createDataFrame([("t", "h1", "s1", {"latency": "9" * 400}), ("t", "s1", "h2", {})], "topology_id string, u string, v string, attrs map<string,string>")
    assert tuple(topology.server_paths(hosts, topology.classify_links(links)).first()) == ("t", "h1", "h2", math.inf, 2)
