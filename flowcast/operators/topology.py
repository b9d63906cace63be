"""Network topology tables: node roles, servers, link latencies and per-topology counts."""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVER = "server"


def merge_declarations(nodes: DataFrame, order_col: str | None = None) -> DataFrame:
    """One row per ``(topology_id, node)``; attributes of later declarations override key by key.

    ``order_col`` gives the declaration order; without it repeated declarations
    must agree.
    """
    order = F.col(order_col) if order_col else F.lit(0)
    entries = nodes.select("topology_id", "node", order.alias("_o"), F.explode_outer("attrs").alias("k", "v"))
    merged = entries.groupBy("topology_id", "node", "k").agg(F.max_by("v", "_o").alias("v"))
    return merged.groupBy("topology_id", "node").agg(
        F.map_from_entries(
            F.filter(F.collect_list(F.struct("k", "v")), lambda e: e["k"].isNotNull())
        ).alias("attrs")
    )


def classify_topology(nodes: DataFrame, order_col: str | None = None) -> DataFrame:
    """Switches (names starting ``s``) and hosts (``h``); a host with ``type`` exactly ``server`` serves."""
    merged = merge_declarations(nodes, order_col)
    role = F.when(F.col("node").startswith("s"), F.lit("switch")).when(F.col("node").startswith("h"), F.lit("host"))
    typed = F.try_element_at(F.col("attrs"), F.lit("type"))
    return merged.select(
        "topology_id",
        "node",
        role.alias("role"),
        F.try_element_at(F.col("attrs"), F.lit("ip")).alias("ip"),
        ((role == "host") & F.coalesce(typed == SERVER, F.lit(False))).alias("is_server"),
    ).filter(F.col("role").isNotNull())


def topology_hosts(nodes: DataFrame, order_col: str | None = None) -> DataFrame:
    """Hosts of each topology with their address and whether they serve requests."""
    return classify_topology(nodes, order_col).filter(F.col("role") == "host").select(
        "topology_id", "node", "ip", "is_server"
    )


LATENCY_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def classify_links(links: DataFrame) -> DataFrame:
    """Every link with ``latency_ms`` when its text is a plain number and whether any text was given."""
    text = F.try_element_at(F.col("attrs"), F.lit("latency"))
    trimmed = F.trim(text)
    latency = F.when(trimmed.rlike(LATENCY_NUMBER), trimmed.try_cast("double"))
    return links.select(
        "topology_id",
        "u",
        "v",
        latency.alias("latency_ms"),
        F.coalesce(text.isNotNull() & (text != ""), F.lit(False)).alias("has_latency"),
    )


def topology_summary(nodes: DataFrame, links: DataFrame, order_col: str | None = None) -> DataFrame:
    """Per topology: hosts (servers included), servers, links, switches and links with latency."""
    roles = classify_topology(nodes, order_col).groupBy("topology_id").agg(
        F.count_if(F.col("role") == "host").alias("hosts"),
        F.count_if(F.col("is_server")).alias("servers"),
        F.count_if(F.col("role") == "switch").alias("switches"),
    )
    link_counts = classify_links(links).groupBy("topology_id").agg(
        F.count("*").alias("links"), F.count_if("has_latency").alias("latency_links")
    )
    ids = nodes.select("topology_id").unionByName(links.select("topology_id")).distinct()
    out = ids.join(roles, "topology_id", "left").join(link_counts, "topology_id", "left")
    return out.select(
        "topology_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("hosts", "servers", "links", "switches", "latency_links")],
    )


PATHS_SCHEMA = "topology_id string, host string, server string, latency_ms double, hops int"


def _least_costs(start: str, links: dict) -> dict:
    """The least cost from ``start`` to each node that it reaches; only switches pass traffic on."""
    done, queue = {}, [(0, start)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node in done:
            continue
        done[node] = cost
        if node == start or node.startswith("s"):
            for other, step in links[node].items():
                if other not in done:
                    heapq.heappush(queue, (cost + step, other))
    return done


def _paths(key: tuple, hosts: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    latency, hop = defaultdict(dict), defaultdict(dict)
    for u, v, ms in zip(links["u"], links["v"], links["latency_ms"], strict=True):
        # Exact sums, so that a path costs the same in both directions.
        # A number too long for a double reads as infinite.
        cost = math.inf if ms == math.inf else Fraction(ms) if ms > 0 else Fraction(0)
        for a, b in ((u, v), (v, u)):
            latency[a][b] = min(cost, latency[a].get(b, cost))
            hop[a][b] = 1
    rows = []
    for server in hosts.loc[hosts["is_server"], "node"]:
        ms, hops = _least_costs(server, latency), _least_costs(server, hop)
        for host in hosts["node"]:
            if host != server:
                cost = float(ms[host]) if host in ms else None
                rows.append((key[0], host, server, cost, hops.get(host)))
    out = pd.DataFrame(rows, columns=["topology_id", "host", "server", "latency_ms", "hops"])
    return out.astype({"latency_ms": "float64", "hops": "Int32"})


def server_paths(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """For each host and each other server of its topology, the least latency and the fewest links.

    Links work both ways; those without a readable latency, or with a negative one, add nothing.
    Both measures are null where no path exists. One task handles one topology, which is as large
    as a single emulated network.
    """
    ends = links.where("u is not null and v is not null").select("topology_id", "u", "v", "latency_ms")
    nodes = hosts.select("topology_id", "node", "is_server").groupBy("topology_id")
    return nodes.cogroup(ends.groupBy("topology_id")).applyInPandas(_paths, PATHS_SCHEMA)
