"""Network-table jobs: topology roles and counts, switch logs to address tables and flow rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.operators import switches, topology
from flowcast.operators.weak_links import weak_links
from flowcast.sources.tables import read_table


def declared_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Node declarations with their order in the stored table (file, then row position)."""
    nodes = read_table(spark, root, "topo_nodes")
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return nodes.select("topology_id", "node", "attrs", order.alias("decl_order"))


def topology_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts per topology with address and server flag."""
    return topology.topology_hosts(declared_nodes(spark, root), "decl_order")


def topology_nodes_classified(spark: SparkSession, root: str) -> DataFrame:
    """Switches and hosts per topology, servers marked."""
    return topology.classify_topology(declared_nodes(spark, root), "decl_order")


def topology_links_classified(spark: SparkSession, root: str) -> DataFrame:
    """Every link with its readable latency in milliseconds."""
    return topology.classify_links(read_table(spark, root, "topo_links"))


def topology_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of hosts, servers, links, switches and links with latency per topology."""
    return topology.topology_summary(declared_nodes(spark, root), read_table(spark, root, "topo_links"), "decl_order")


def switch_port_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each packet-in message with its resolved output port or flood."""
    return switches.resolve_ports(read_table(spark, root, "switch_events"))


def switch_address_table(spark: SparkSession, root: str) -> DataFrame:
    """The learned MAC table of every switch at the end of the log."""
    return switches.address_table(read_table(spark, root, "switch_events"))


def switch_flow_rules(spark: SparkSession, root: str) -> DataFrame:
    """The installed forwarding rules of every switch at the end of the log."""
    events = read_table(spark, root, "switch_events")
    learned = events.select("dpid", F.col("src").alias("mac"), "seq", F.col("in_port").alias("port"))
    return switches.installed_rules(learned, switches.last_messages(events))


def stale_flow_rules(spark: SparkSession, root: str) -> DataFrame:
    """Installed rules that still send traffic to a port its destination has left."""
    return switches.stale_rules(switch_flow_rules(spark, root), switch_address_table(spark, root))


def topology_server_paths(spark: SparkSession, root: str) -> DataFrame:
    """Least latency and fewest links from every host to every server of its topology."""
    return topology.server_paths(topology_hosts(spark, root), topology_links_classified(spark, root))


def topology_weak_links(spark: SparkSession, root: str) -> DataFrame:
    """The links of each topology whose loss cuts a host off from all servers."""
    return weak_links(topology_hosts(spark, root), read_table(spark, root, "topo_links"))


# Reference SQL (DuckDB, over the input tables as views) for the queries above.
TOPOLOGY_NODES_CLASSIFIED_SQL = """
WITH n AS (
  SELECT topology_id, node, any_value(attrs['ip']) AS ip, bool_or(coalesce(attrs['type'] = 'server', false)) AS typed_server
  FROM topo_nodes GROUP BY topology_id, node
)
SELECT topology_id, node, CASE WHEN node LIKE 's%' THEN 'switch' ELSE 'host' END AS role, ip,
       node LIKE 'h%' AND typed_server AS is_server
FROM n WHERE node LIKE 's%' OR node LIKE 'h%'
"""

TOPOLOGY_HOSTS_SQL = f"""
SELECT topology_id, node, ip, is_server FROM ({TOPOLOGY_NODES_CLASSIFIED_SQL}) WHERE role = 'host'
"""

TOPOLOGY_LINKS_CLASSIFIED_SQL = r"""
SELECT topology_id, u, v,
       CASE WHEN regexp_full_match(trim(attrs['latency']), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(trim(attrs['latency']) AS DOUBLE) END AS latency_ms,
       coalesce(attrs['latency'] IS NOT NULL AND attrs['latency'] <> '', false) AS has_latency
FROM topo_links
"""

TOPOLOGY_SUMMARY_SQL = f"""
WITH ids AS (SELECT topology_id FROM topo_nodes UNION SELECT topology_id FROM topo_links),
roles AS (
  SELECT topology_id, count(*) FILTER (WHERE role = 'host') AS hosts, count(*) FILTER (WHERE is_server) AS servers,
         count(*) FILTER (WHERE role = 'switch') AS switches
  FROM ({TOPOLOGY_NODES_CLASSIFIED_SQL}) GROUP BY topology_id
),
l AS (
  SELECT topology_id, count(*) AS links, count(*) FILTER (WHERE has_latency) AS latency_links
  FROM ({TOPOLOGY_LINKS_CLASSIFIED_SQL}) GROUP BY topology_id
)
SELECT ids.topology_id, CAST(coalesce(hosts, 0) AS BIGINT) AS hosts, CAST(coalesce(servers, 0) AS BIGINT) AS servers,
       CAST(coalesce(links, 0) AS BIGINT) AS links, CAST(coalesce(switches, 0) AS BIGINT) AS switches,
       CAST(coalesce(latency_links, 0) AS BIGINT) AS latency_links
FROM ids LEFT JOIN roles USING (topology_id) LEFT JOIN l USING (topology_id)
"""

# Resolution as a backward as-of join: the latest message on the same switch, at or
# before this one, whose source is this message's destination.
SWITCH_PORT_RESOLUTION_SQL = """
SELECT e.seq, e.dpid, e.src, e.dst, e.in_port, l.in_port AS out_port, l.in_port IS NULL AS flooded
FROM switch_events e
ASOF LEFT JOIN switch_events l ON e.dpid = l.dpid AND e.dst = l.src AND e.seq >= l.seq
"""

SWITCH_ADDRESS_TABLE_SQL = """
SELECT dpid, src AS mac, arg_max(in_port, seq) AS port FROM switch_events GROUP BY dpid, src
"""

SWITCH_FLOW_RULES_SQL = f"""
SELECT dpid, in_port, dst, arg_max(out_port, seq) AS out_port
FROM ({SWITCH_PORT_RESOLUTION_SQL}) WHERE NOT flooded GROUP BY dpid, in_port, dst
"""

STALE_FLOW_RULES_SQL = f"""
SELECT r.dpid, r.in_port, r.dst, r.out_port, a.port AS current_port
FROM ({SWITCH_FLOW_RULES_SQL}) r JOIN ({SWITCH_ADDRESS_TABLE_SQL}) a ON r.dpid = a.dpid AND r.dst = a.mac
WHERE r.out_port <> a.port
"""
