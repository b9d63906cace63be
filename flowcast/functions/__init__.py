"""Column expressions shared by the operators. All run inside the JVM."""

from flowcast.functions.ipv4 import in_subnet, ipv4_to_long, parse_cidr
from flowcast.functions.random import hashed_uniform
from flowcast.functions.text import clock_label, fixed_decimals, parse_decimal, with_scheme

__all__ = [
    "clock_label",
    "fixed_decimals",
    "hashed_uniform",
    "in_subnet",
    "ipv4_to_long",
    "parse_cidr",
    "parse_decimal",
    "with_scheme",
]
