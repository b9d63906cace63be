"""Traffic analysis against brute-force versions and stated error bounds."""

from __future__ import annotations

import os
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from conftest import data_dir
from oracle import compare, duckdb_rows

from flowcast.operators.link_load import link_shares
from flowcast.operators.load_shape import level_starts, load_levels, load_periods
from flowcast.operators.sessions import conversation_sessions, peak_conversations
from flowcast.operators.traffic import heaviest_talkers, packet_quantiles, peer_summaries, peers_in_periods, traffic_report
from flowcast.operators.weak_links import weak_links
from flowcast.plans import traffic
from flowcast.plans.traffic import TIMED_SQL
from flowcast.schemas import PACKET_LOG

TIMED = "run_id string, src_ip string, dst_ip string, t double, length long"


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["conversation_sessions", "peak_conversations", "traffic_report", "heaviest_talkers"])
def test_job_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    assert compare(getattr(traffic, name)(spark, root), root, getattr(traffic, f"{name.upper()}_SQL")) is None


def test_sessions_split_at_a_pause_of_exactly_the_gap(spark):
    rows = [("r", "b", "a", 0.5, 1), ("r", "a", "b", 30.4999, 2), ("r", "a", "b", 60.4999, 4), ("r", "a", "b", 60.4999, None)]
    rows += [("r", "a", "a", 1.0, 3), ("r", None, "a", 1.0, 9), ("r", "a", None, 1.0, 9), ("q", "a", "b", 31.0, 5)]
    found = sorted(map(tuple, conversation_sessions(spark.createDataFrame(rows, TIMED)).collect()))
    assert found == [
        ("q", "a", "b", 1, 31.0, 31.0, 1, 5),
        ("r", "a", "a", 1, 1.0, 1.0, 1, 3),
        ("r", "a", "b", 1, 0.5, 30.4999, 2, 3),
        ("r", "a", "b", 2, 60.4999, 60.4999, 2, 4),
    ]


def test_peak_counts_sessions_that_touch(spark):
    draw = random.Random(4)
    spans = [(a, a + draw.choice([0, 1, 7, 25])) for a in (draw.randint(0, 90) for _ in range(60))]
    rows = [("r", float(a), float(b)) for a, b in spans] + [("alone", 5.0, 5.0)]
    found = {r.run_id: tuple(r)[1:] for r in peak_conversations(spark.createDataFrame(rows, "run_id string, start_time double, end_time double")).collect()}
    open_at = {t: sum(a <= t <= b for a, b in spans) for t, _ in spans}
    peak = max(open_at.values())
    assert found == {"alone": (1, 1, 5.0), "r": (60, peak, float(min(t for t, n in open_at.items() if n == peak)))}


def test_report_of_no_packets(spark):
    assert traffic_report(spark.createDataFrame([], PACKET_LOG)).collect() == []


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_peers_stay_within_their_error(spark, dataset):
    root = data_dir(dataset)
    _, rows = duckdb_rows(
        root,
        f"""SELECT run_id, ip, floor(t / 600) * 600, count(DISTINCT peer) FROM (
              SELECT run_id, src_ip AS ip, dst_ip AS peer, t FROM ({TIMED_SQL}) UNION ALL SELECT run_id, dst_ip, src_ip, t FROM ({TIMED_SQL})
            ) WHERE ip <> peer GROUP BY ALL""",
    )
    exact = {r[:3]: r[3] for r in rows}
    found = {tuple(r)[:3]: r.peers for r in traffic.host_peers_over_time(spark, root).collect()}
    assert found.keys() == exact.keys()
    off = [abs(found[k] - n) for k, n in exact.items()]
    assert all(d <= max(2, 0.15 * n) for d, n in zip(off, exact.values()))
    assert sum(d <= max(1, 0.05 * n) for d, n in zip(off, exact.values())) >= 0.95 * len(off)


def test_peers_of_many_addresses_and_longer_periods(spark):
    rows = [("r", "hub", f"10.1.{k // 250}.{k % 250}", 60.0 * (k % 30), 1) for k in range(20_000)] + [("r", "hub", "hub", 1.0, 1)]
    summaries = peer_summaries(spark.createDataFrame(rows, TIMED))
    found = {(r.ip, r.period_start): r.peers for r in peers_in_periods(summaries, 30).where("ip = 'hub'").collect()}
    assert found.keys() == {("hub", 0.0)} and abs(found["hub", 0.0] - 20_000) <= 1000


def test_heavy_senders_among_very_many(spark):
    packet = lambda run, ip, length: (run, None, 0.0, None, "ip", ip, None, None, None, length)
    rows = [packet("r", f"10.2.{k // 250}.{k % 250}", 99) for k in range(9000)] + [packet("r", "big", 10_000), packet("r", "near", 8_000)]
    rows += [packet("r", None, 10**9), packet("zero", "a", None), packet("zero", "a", 0)]
    total = 9000 * 99 + 18_000
    found = heaviest_talkers(spark.createDataFrame(rows, PACKET_LOG))
    assert [tuple(r) for r in found.collect()] == [("r", "big", 10_000, total)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_quantiles_stay_within_their_rank_error(spark, dataset):
    root = data_dir(dataset)
    values = {}
    for run, length in duckdb_rows(root, "SELECT run_id, length FROM packet_log WHERE length IS NOT NULL")[1]:
        values.setdefault((run, "length"), []).append(length)
    gaps = f"SELECT run_id, us - lag(us) OVER (PARTITION BY run_id ORDER BY us) AS gap FROM ({TIMED_SQL})"
    for run, gap in duckdb_rows(root, f"SELECT * FROM ({gaps}) WHERE gap IS NOT NULL")[1]:
        values.setdefault((run, "gap"), []).append(gap)
    found = traffic.packet_quantiles(spark, root).collect()
    assert len(found) == 3 * len(values)
    for row in found:
        own = sorted(values[row.run_id, row.measure])
        value = round(row.value * (1e6 if row.measure == "gap" else 1))
        assert row.n == len(own) and own[bisect_left(own, value)] == value
        assert bisect_right(own, value) / len(own) >= row.q - 0.01 and bisect_left(own, value) / len(own) <= row.q + 0.01


def test_quantiles_of_runs_without_values(spark):
    packets = spark.createDataFrame([("r", 5), ("s", None)], "run_id string, length long")
    timed = spark.createDataFrame([("r", 1.0)], "run_id string, t double")
    assert {tuple(r) for r in packet_quantiles(packets, timed).collect()} == {("r", "length", q, 1, 5.0) for q in (0.5, 0.9, 0.99)}


def _cost(values, starts):
    ends = [*starts[1:], len(values)]
    spread = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(starts, ends))
    return spread + 2 * values.var() * np.log(len(values)) * (len(starts) - 1)


def test_levels_cost_the_least(spark):
    draw = np.random.default_rng(6)
    for case in range(12):
        values = np.round(draw.normal(50, 5, 15) + np.repeat(draw.integers(0, 3, 5) * 20, 3))
        options = [[0, *cuts] for n in range(5) for cuts in combinations(range(3, 13), n) if all(b - a >= 3 for a, b in zip((0, *cuts), (*cuts, 15)))]
        assert _cost(values, level_starts(values, 3)) == pytest.approx(min(_cost(values, o) for o in options))


def test_planted_levels_and_periods(spark):
    steady = [100] * 30 + [900] * 13 + [90] * 40
    wave = [round(1000 + 500 * np.cos(2 * np.pi * k / 12)) for k in range(120)]
    runs = {"steps": steady, "wave": wave, "flat": [7] * 50, "one": [3], "short": [0] * 12 + [9] * 11}
    bins = spark.createDataFrame([(run, k, v) for run, values in runs.items() for k, v in enumerate(values)], "run_id string, bin_index long, bytes long")
    levels = sorted(map(tuple, load_levels(bins.repartition(7)).collect()))
    assert [r for r in levels if r[0] == "steps"] == [("steps", 1, 0, 29, 100.0), ("steps", 2, 30, 42, 900.0), ("steps", 3, 43, 82, 90.0)]
    assert [r[:4] for r in levels if r[0] in ("flat", "one", "short")] == [("flat", 1, 0, 49), ("one", 1, 0, 0), ("short", 1, 0, 22)]
    periods = {r.run_id: tuple(r)[1:] for r in load_periods(bins.repartition(7)).collect()}
    assert periods["wave"][:3] == (120, 10, 60.0) and periods["wave"][3] > 0.99
    assert periods["flat"] == (50, None, None, None) and periods["one"] == (1, None, None, None)


def _cut_off(hosts, links):
    """Hosts that lose all servers with each link, by taking every link out in turn."""

    def served(without):
        pairs = [(u, v) for k, (u, v) in enumerate(links) if k != without]
        near, queue = set(), [h for h, serves in hosts.items() if serves]
        while queue:
            node = queue.pop()
            for u, v in [*pairs, *((v, u) for u, v in pairs)]:
                if u == node and v not in near:
                    near.add(v)
                    queue += [v] if v.startswith("s") else []
        return {h for h, serves in hosts.items() if not serves and h in near}

    found = Counter()
    for k, (u, v) in enumerate(links):
        found[min(u, v), max(u, v)] += len(served(None) - served(k))
    return {link: n for link, n in found.items() if n}


def test_weak_links_of_random_topologies(spark):
    draw, hosts, links, expected = random.Random(9), [], [], {}
    for k in range(40):
        own = {f"h{i}": draw.random() < 0.3 for i in range(draw.randint(1, 6))}
        nodes = [*own, *(f"s{i}" for i in range(draw.randint(1, 6))), "nat0"]
        ends = [(draw.choice(nodes), draw.choice(nodes)) for _ in range(draw.randint(0, 14))]
        hosts += [(f"t{k}", h, serves) for h, serves in own.items()]
        links += [(f"t{k}", u, v) for u, v in ends]
        expected |= {(f"t{k}", *link): n for link, n in _cut_off(own, ends).items()}
    found = weak_links(
        spark.createDataFrame(hosts, "topology_id string, node string, is_server boolean"), spark.createDataFrame(links, "topology_id string, u string, v string")
    )
    assert {tuple(r)[:3]: r.hosts_cut for r in found.collect()} == expected


def _walks(ends, start, goal):
    """Every path of fewest links from ``start`` to ``goal``, as lists of link numbers."""
    paths = [(start, [])]
    while paths:
        done = [links for node, links in paths if node == goal]
        if done or len(paths[0][1]) > len(ends):
            return done
        on = [(node, links) for node, links in paths if node == start or node.startswith("s")]
        paths = [(b, [*links, k]) for node, links in on for k, (u, v) in enumerate(ends) if u != v for a, b in ((u, v), (v, u)) if a == node and k not in links]
    return []


def test_link_shares_of_random_topologies(spark):
    draw, hosts, links, expected = random.Random(4), [], [], {}
    for k in range(30):
        own = {f"h{i}": draw.random() < 0.4 for i in range(draw.randint(1, 5))}
        nodes = [*own, *(f"s{i}" for i in range(draw.randint(1, 4))), "nat0"]
        ends = [(draw.choice(nodes), draw.choice(nodes)) for _ in range(draw.randint(0, 9))]
        hosts += [(f"t{k}", h, serves) for h, serves in own.items()]
        links += [(f"t{k}", u, v) for u, v in ends]
        expected |= {(f"t{k}", *sorted(link)): 0.0 for link in ends if link[0] != link[1]}
        asked = [(host, server) for host in own for server, serves in own.items() if serves]
        for host, server in asked:
            paths = _walks(ends, host, server) if host != server else []
            for path in paths:
                for link in path:
                    expected[(f"t{k}", *sorted(ends[link]))] += 1 / len(paths) / len(asked)
    found = link_shares(
        spark.createDataFrame(hosts, "topology_id string, node string, is_server boolean"), spark.createDataFrame(links, "topology_id string, u string, v string")
    )
    assert {tuple(r)[:3]: r.share for r in found.collect()} == pytest.approx(expected)
    assert sum(expected.values()) > 1
