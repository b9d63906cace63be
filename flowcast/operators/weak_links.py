"""Links whose loss cuts hosts off from all servers, found for all topologies at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.operators.joins import stored_side


def _steps(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``(topology_id, source, target, link)``: the ways from a server or switch to a switch or to a host that serves nobody.

    ``link`` is null for parallel links, since the loss of one of them cuts nobody off.
    """
    pairs = links.where("u <> v").groupBy("topology_id", F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).agg(F.count("*").alias("n"))
    link = F.when(F.col("n") == 1, F.struct("a", "b")).alias("link")
    ways = pairs.select("topology_id", F.col("a").alias("source"), F.col("b").alias("target"), link)
    ways = ways.unionByName(pairs.select("topology_id", F.col("b").alias("source"), F.col("a").alias("target"), link))
    role = lambda end: hosts.select("topology_id", F.col("node").alias(end), F.col("is_server").alias(f"{end}_serves"))
    ways = ways.join(role("source"), ["topology_id", "source"], "left").join(role("target"), ["topology_id", "target"], "left")
    passes = lambda end: F.col(end).startswith("s")
    return ways.where((F.col("source_serves") | passes("source")) & (~F.col("target_serves") | passes("target"))).select(
        "topology_id", "source", "target", "link"
    )


def _next_cuts(steps: DataFrame, reached: DataFrame, cuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes reached so far, and the links that all ways to each of them have in common."""
    open_steps = steps.join(reached.withColumnRenamed("node", "source"), ["topology_id", "source"])
    ways = open_steps.groupBy("topology_id", F.col("target").alias("node")).agg(F.count("*").alias("ways"))
    before = cuts.select("topology_id", F.col("node").alias("source"), F.col("link").alias("cut"))
    earlier = open_steps.join(before, ["topology_id", "source"]).where("link is null or cut <> link")
    needed = earlier.select("topology_id", F.col("target").alias("node"), F.col("cut").alias("link")).unionByName(
        open_steps.where("link is not null").select("topology_id", F.col("target").alias("node"), "link")
    )
    counts = needed.groupBy("topology_id", "node", "link").agg(F.count("*").alias("n"))
    common = counts.join(ways, ["topology_id", "node"]).where("n = ways").select("topology_id", "node", "link")
    return ways.select("topology_id", "node"), common


def weak_links(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``(topology_id, node_a, node_b, hosts_cut)``: each link whose loss leaves some hosts without any server.

    ``hosts`` has ``topology_id, node, is_server``, ``links`` has ``topology_id, u, v``. Links work both ways, and
    only switches (names that start with ``s``) pass traffic on. Servers, and hosts that reach none anyway, don't count.

    Starting at the servers, every node learns from its neighbours which links all ways to it
    share: those that all neighbours agree on, plus the last link itself where there is just one
    way in. Every round is a few joins over all topologies. It ends when no set shrinks any more, after
    about as many rounds as the longest path has links.
    """
    steps = stored_side(_steps(hosts, links))
    servers = stored_side(hosts.where("is_server").select("topology_id", "node").distinct())
    reached, cuts, size = servers, steps.select("topology_id", F.col("source").alias("node"), "link").where("false"), None
    while True:
        found, cuts = _next_cuts(steps, reached, cuts)
        found, cuts = stored_side(found), stored_side(cuts)
        now = (found.count(), cuts.count())
        if now == size:
            break
        reached, size = servers.unionByName(found), now
    lost = cuts.join(hosts.where("not is_server").select("topology_id", "node").distinct(), ["topology_id", "node"], "left_semi")
    return lost.groupBy("topology_id", F.col("link.a").alias("node_a"), F.col("link.b").alias("node_b")).agg(F.count("*").alias("hosts_cut"))
