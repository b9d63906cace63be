"""Repeatable uniform draws that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so every random operator
draws from a hash instead: the MD5 of the seed, a purpose tag and the row's
key, with its first 32 bits read as a fraction of 2**32. The same draw can be
computed by any SQL engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashed_uniform(seed: int, tag: str, *parts: Column | str) -> Column:
    """U[0, 1) from ``md5("seed|tag|part1|part2...")``; parts should be integers or strings."""
    cols = [F.lit(str(int(seed))), F.lit(tag)]
    cols += [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    digest = F.md5(F.concat_ws("|", *cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
