"""How local requests spread over the links of a topology, found for all topologies at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.operators.joins import stored_side

_PAIR = ["topology_id", "server"]


def _levels(steps: DataFrame, servers: DataFrame) -> list[DataFrame]:
    """For each distance from a server, the nodes there and the number of shortest ways to them."""
    start = servers.select("topology_id", F.col("node").alias("server"), "node", F.lit(1.0).alias("ways"))
    levels = [stored_side(start)]
    seen = levels[0].select(*_PAIR, "node")
    while True:
        # Nodes that don't pass traffic on are never a source, unless the server itself is one.
        last = levels[-1].where(F.col("node").startswith("s") | (F.col("node") == F.col("server")))
        following = last.withColumnRenamed("node", "source").join(steps, ["topology_id", "source"])
        following = following.groupBy(*_PAIR, F.col("target").alias("node")).agg(F.sum(F.col("ways") * F.col("n")).alias("ways"))
        following = stored_side(following.join(seen, [*_PAIR, "node"], "left_anti"))
        if following.isEmpty():
            return levels
        levels.append(following)
        seen = seen.unionByName(following.select(*_PAIR, "node"))


def link_shares(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``(topology_id, node_a, node_b, share)``: how often one local request is expected to cross between two linked nodes.

    ``hosts`` has ``topology_id, node, is_server``, ``links`` has ``topology_id, u, v``. A request goes
    from any host, servers included, to any server, and takes each path of fewest links alike. Links work
    both ways, parallel ones are paths of their own, and only switches (names that start with ``s``) pass
    traffic on. Hosts without a path, or that ask themselves, load nothing; links that no request takes
    have a share of 0.

    From each server outwards, a round of joins counts the shortest ways to the nodes one link further
    away. Back from the farthest nodes, each passes what it and those behind it ask for on to the nodes
    before it, in proportion to their ways. So no path is ever listed, and there are about twice as
    many rounds as the longest of the shortest paths has links.
    """
    hosts = stored_side(hosts.where("node is not null").groupBy("topology_id", "node").agg(F.max("is_server").alias("is_server")))
    pairs = links.where("u <> v").groupBy("topology_id", F.least("u", "v").alias("node_a"), F.greatest("u", "v").alias("node_b"))
    pairs = stored_side(pairs.agg(F.count("*").alias("n")))
    steps = pairs.select("topology_id", F.col("node_a").alias("source"), F.col("node_b").alias("target"), "n")
    steps = steps.unionByName(pairs.select("topology_id", F.col("node_b").alias("source"), F.col("node_a").alias("target"), "n"))
    levels = _levels(steps, hosts.where("is_server"))

    asks = hosts.select("topology_id", "node", F.lit(1.0).alias("own"))
    crossed = behind = None
    for before, level in zip(levels[-2::-1], levels[:0:-1]):
        level = level.join(asks, ["topology_id", "node"], "left")
        if behind is not None:
            level = level.join(behind, [*_PAIR, "node"], "left")
        passed = F.coalesce("own", F.lit(0.0)) + (F.coalesce("passed", F.lit(0.0)) if behind is not None else 0.0)
        level = level.select(*_PAIR, F.col("node").alias("target"), (passed / F.col("ways")).alias("per_way")).where("per_way > 0")
        sources = before.where(F.col("node").startswith("s") | (F.col("node") == F.col("server"))).withColumnRenamed("node", "source")
        found = level.join(steps, ["topology_id", "target"]).join(sources, [*_PAIR, "source"])
        found = stored_side(found.select(*_PAIR, "source", "target", (F.col("per_way") * F.col("n") * F.col("ways")).alias("passed")))
        behind = found.groupBy(*_PAIR, F.col("source").alias("node")).agg(F.sum("passed").alias("passed"))
        crossed = found if crossed is None else crossed.unionByName(found)

    asked = hosts.groupBy("topology_id").agg((F.count("*") * F.count_if("is_server")).alias("requests"))
    if crossed is None:
        return pairs.select("topology_id", "node_a", "node_b", F.lit(0.0).alias("share"))
    loads = crossed.groupBy("topology_id", F.least("source", "target").alias("node_a"), F.greatest("source", "target").alias("node_b"))
    loads = loads.agg(F.sum("passed").alias("passed")).join(asked, "topology_id")
    loads = loads.select("topology_id", "node_a", "node_b", (F.col("passed") / F.col("requests")).alias("share"))
    shares = pairs.drop("n").join(loads, ["topology_id", "node_a", "node_b"], "left")
    return shares.select("topology_id", "node_a", "node_b", F.coalesce("share", F.lit(0.0)).alias("share"))
