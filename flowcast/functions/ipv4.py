"""Dotted IPv4 addresses as numbers, and subnet membership."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def parse_cidr(cidr: str) -> tuple[int, int]:
    """``"10.0.0.0/24"`` to ``(network as int, prefix length)``; the host bits are cleared."""
    address, _, prefix = cidr.partition("/")
    bits = int(prefix) if prefix else 32
    octets = [int(o) for o in address.split(".")]
    if len(octets) != 4 or not all(0 <= o <= 255 for o in octets) or not 0 <= bits <= 32:
        raise ValueError(f"not an IPv4 CIDR block: {cidr!r}")
    value = (octets[0] << 24) | (octets[1] << 16) | (octets[2] << 8) | octets[3]
    mask = ((1 << bits) - 1) << (32 - bits)
    return value & mask, bits


def ipv4_to_long(col: Column | str) -> Column:
    """A dotted address as a 32-bit number in a long; null when malformed or out of range."""
    text = F.col(col) if isinstance(col, str) else col
    parts = F.split(text, r"\.")
    octets = [F.try_element_at(parts, F.lit(i)).try_cast("long") for i in range(1, 5)]
    valid = text.rlike(DOTTED_QUAD)
    for o in octets:
        valid = valid & (o <= 255)
    number = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(valid, number)


def in_subnet(col: Column | str, cidr: str) -> Column:
    """True when the address lies in the CIDR block; false for null or malformed addresses."""
    network, bits = parse_cidr(cidr)
    number = ipv4_to_long(col)
    shift = 32 - bits
    inside = F.shiftright(number, shift) == F.lit(network >> shift)
    return F.coalesce(inside, F.lit(False))
