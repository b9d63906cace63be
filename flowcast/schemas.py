"""Declared schemas of every table the library reads or writes. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

S, D, I, L, B = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()
STAMP = DecimalType(19, 9)


def struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RUNS = struct(("run_id", S), ("started_at", STAMP), ("duration", D), ("start_time_of_day", D))

# The capture logger's table: the time column is text, exactly as captured.
PACKET_LOG = struct(
    ("run_id", S),
    ("virtual_timestamp", S),
    ("time_of_day", D),
    ("real_timestamp", STAMP),
    ("protocols", S),
    ("src_ip", S),
    ("dst_ip", S),
    ("src_port", I),
    ("dst_port", I),
    ("length", L),
)

# The typed packet table.
PACKETS = struct(
    ("run_id", S),
    ("virtual_timestamp", D),
    ("time_of_day", D),
    ("real_timestamp", STAMP),
    ("protocols", S),
    ("src_ip", S),
    ("dst_ip", S),
    ("src_port", I),
    ("dst_port", I),
    ("length", L),
)

# Column order of a capture CSV file (the run comes from its folder).
CAPTURE_COLUMNS = [
    "virtual_timestamp",
    "time_of_day",
    "real_timestamp",
    "protocols",
    "src_ip",
    "dst_ip",
    "src_port",
    "dst_port",
    "length",
]

FRAMES = struct(
    ("run_id", S),
    ("sniff_timestamp", STAMP),
    ("protocols", S),
    ("length", L),
    ("ip", struct(("src", S), ("dst", S), ("proto", I))),
    ("tcp", struct(("srcport", I), ("dstport", I))),
    ("udp", struct(("srcport", I), ("dstport", I))),
)

SWITCH_EVENTS = struct(("seq", L), ("dpid", L), ("src", S), ("dst", S), ("in_port", L))

ATTRS = MapType(S, S, True)
TOPO_NODES = struct(("topology_id", S), ("node", S), ("attrs", ATTRS))
TOPO_LINKS = struct(("topology_id", S), ("u", S), ("v", S), ("attrs", ATTRS))

PROFILE_SPECS = struct(
    ("profile_id", S),
    ("duration", D),
    ("unit", S),
    ("y_min", D),
    ("y_max", D),
    ("sample_interval", D),
    ("interval_unit", S),
    ("points", I),
)
PROFILE_KNOTS = struct(("profile_id", S), ("knot_index", I), ("x", D), ("y", D))
LOAD_PROFILES = struct(("profile_id", S), ("t", D), ("weight", D))
SCENARIOS = struct(
    ("scenario_id", S),
    ("profile_id", S),
    ("topology_id", S),
    ("duration", D),
    ("total_requests", L),
    ("start_time_of_day", D),
    ("time_step", D),
)
TARGET_LISTS = struct(
    ("catalog_id", S),
    ("http_sites", ArrayType(S, True)),
    ("ftp_files", ArrayType(struct(("base_url", S), ("file_path", S), ("format", S)), True)),
)
FORECASTER_WEIGHTS = struct(("name", S), ("shape", ArrayType(I, True)), ("values", ArrayType(D, True)))

TABLES: dict[str, StructType] = {
    "runs": RUNS,
    "packet_log": PACKET_LOG,
    "frames": FRAMES,
    "switch_events": SWITCH_EVENTS,
    "topo_nodes": TOPO_NODES,
    "topo_links": TOPO_LINKS,
    "profile_specs": PROFILE_SPECS,
    "profile_knots": PROFILE_KNOTS,
    "load_profiles": LOAD_PROFILES,
    "scenarios": SCENARIOS,
    "target_lists": TARGET_LISTS,
    "forecaster_weights": FORECASTER_WEIGHTS,
}
