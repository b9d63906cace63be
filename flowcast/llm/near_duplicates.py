"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm links, stars join them up.

1. Every text becomes a set of hashed word shingles and a signature of universal hash minima.
   Documents with equal sets are one class from here on, so copies cost nothing further.
2. Classes that agree on all rows of some band fall into one candidate cluster.
3. A cluster is dealt into blocks of bounded size. Within a block, signatures rule out
   hopeless pairs and full sets confirm the rest. Pairs that are already connected are
   skipped, so a block returns at most one link per document, however many pairs are alike.
4. Alternating large-star and small-star steps turn links into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowcast.llm.components import connected_components
from flowcast.llm.hashing import mix, shingle_sets
from flowcast.llm.workspace import Workspace
from flowcast.sources.tables import read_table

#: 25 bands of 5 minima: a pair at similarity 0.8 shares no band with a chance of 5 in 100,000.
BANDS, ROWS = 25, 5

#: Shingles that one block of a cluster holds, about 8 MB of hashes.
BLOCK_SHINGLES = 1 << 20

_SKETCH = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, signature binary"
_random = np.random.default_rng(1_618)
_FACTORS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_FOLD = _random.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """A row of hash minima per set; all sets must have members."""
    members = np.concatenate(sets)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((len(sets), BANDS * ROWS), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        hashed = ((members * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32)).astype(np.uint32)
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(1), width):
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                bands = np.zeros((len(sets), BANDS), dtype=np.uint64)
                signature = np.zeros((len(sets), BANDS * ROWS), dtype=np.uint8)
                equal = np.zeros((2, len(sets)), dtype=np.uint64)
                if len(full):
                    least = minima([sets[i] for i in full])
                    signature[full] = least.astype(np.uint8)
                    for band in range(BANDS):
                        rows = least[:, band * ROWS : (band + 1) * ROWS].astype(np.uint64)
                        bands[full, band] = mix((rows * _FOLD).sum(1, dtype=np.uint64) + np.uint64(band))
                    members = np.concatenate([sets[i] for i in full])
                    starts = np.cumsum([0, *sizes[full][:-1]])
                    for k in (0, 1):
                        equal[k, full] = np.add.reduceat(mix(members ^ _SHIFTS[k]), starts)
                offsets = pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sets)),
                        pa.array(sizes),
                        *(pa.array(equal[k].view(np.int64)) for k in (0, 1)),
                        pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                        pa.array([row.tobytes() for row in signature], pa.binary()),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "signature"],
                )

    return run


def confirmed_links(
    ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, side: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs with ``threshold`` or more of shared shingles connect.

    Where ``side`` has two values, only pairs between them are compared.
    """
    ratio = round(threshold * 1_000_000)
    order = np.argsort([-len(s) for s in sets], kind="stable")
    sets, ids, signatures, side = [sets[i] for i in order], ids[order], signatures[order], side[order]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    members, local = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(local, np.cumsum(sizes)[:-1])
    floor = threshold - 6 * math.sqrt(threshold * (1 - threshold) / signatures.shape[1])
    marked, group, two, links = np.zeros(len(members), dtype=bool), np.arange(len(sets)), side.min() != side.max(), []
    for u in range(len(sets) - 1):
        end = np.searchsorted(-sizes, -(sizes[u] * ratio // 1_000_000), side="right")
        others = np.arange(u + 1, end)
        others = others[(group[others] != group[u]) & ((side[others] != side[u]) if two else True)]
        if len(others):
            others = others[(signatures[others] == signatures[u]).mean(1) >= floor]
        if not len(others):
            continue
        marked[parts[u]] = True
        starts = np.cumsum([0, *sizes[others][:-1]])
        shared = np.add.reduceat(marked[np.concatenate([parts[v] for v in others])], starts, dtype=np.int64)
        marked[parts[u]] = False
        for v in others[1_000_000 * shared >= ratio * (sizes[u] + sizes[others] - shared)]:
            if group[v] != group[u]:
                group[group == group[v]] = group[u]
                links.append((int(ids[u]), int(ids[v])))
    return links


def _compare(width: int, threshold: float):
    def run(table: pa.Table) -> pa.Table:
        sets = [s for _, part in shingle_sets(table.column("text"), width) for s in part]
        ids, block = table.column("id").to_numpy(), table.column("block").to_numpy()
        side = table.column("side").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(ids), -1)
        order = np.argsort(block, kind="stable")
        links = []
        for own in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            links += confirmed_links(ids[own], [sets[i] for i in own], signatures[own], side[own], threshold)
        u, v = zip(*links) if links else ((), ())
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _dealt(members: DataFrame, threshold: float) -> DataFrame:
    """Each cluster member once for every block it belongs to, as ``(id, signature, block, side, n_shingles)``.

    Sets that differ in size by more than the threshold allows can't be linked. A cluster
    too large for one block is therefore cut by size level, where links join a level to
    itself or the next one, and each level into parts; every two parts that may hold a
    link meet in one block.
    """
    load = members.groupBy("cluster").agg(F.sum("n_shingles").alias("load"))
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / F.lit(-math.log(threshold - 1e-9)))
    members = members.join(load, "cluster").withColumn(
        "level", F.when(F.col("load") > BLOCK_SHINGLES, level).otherwise(F.lit(0)).cast("int")
    )
    cells = members.groupBy("cluster", "level").agg(
        F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"), F.max("load").alias("load")
    )
    cells = cells.select("cluster", "level", F.when(F.col("load") > BLOCK_SHINGLES, F.col("parts")).otherwise(1).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    members = members.join(cells, ["cluster", "level"]).withColumn("part", part)
    near = cells.select("cluster", F.explode(F.array(*(F.struct((F.col("level") + k).alias("level"), F.lit(-k).alias("step"), F.col("parts").alias("meets")) for k in (-1, 0, 1)))).alias("x")).select("cluster", "x.*")
    met = members.join(near, ["cluster", "level"]).select(
        "id", "signature", "n_shingles", "cluster", "level", "part", "step", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)).alias("other")
    )
    low = F.when(F.col("step") < 0, F.col("other")).when(F.col("step") > 0, F.col("part")).otherwise(F.least("part", "other"))
    high = F.when(F.col("step") < 0, F.col("part")).when(F.col("step") > 0, F.col("other")).otherwise(F.greatest("part", "other"))
    lower_level = F.when(F.col("step") < 0, F.col("level") - 1).otherwise(F.col("level"))
    side = F.when(F.col("step") != 0, (F.col("step") < 0)).otherwise(F.col("part") > F.col("other"))
    same = (F.col("step") == 0) & (F.col("part") == F.col("other"))
    return met.select(
        "id",
        "signature",
        "n_shingles",
        F.xxhash64("cluster", lower_level, F.abs("step"), low, high).alias("block"),
        F.when(same, F.lit(0)).otherwise(side.cast("int")).alias("side"),
    )


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of ``threshold`` or more. ``component_id`` is the least id that links
    reach from the document, its own included, and ``kept`` marks that document.

    Words are runs of non-white-space bytes with A-Z in lower case. A text of fewer words has
    its whole word sequence as its one shingle. A null, empty or blank text has no shingles
    and no links. Repeated rows each get a row. A row with a null id takes the component of
    equal texts, or null if there are none, and is never the one kept. Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = space.keep(texts.mapInArrow(_sketch(width), _SKETCH), "sketches")

    sets = ["set_a", "set_b", "n_shingles"]
    classes = sketches.where("n_shingles > 0").groupBy(*sets).agg(F.min("id").alias("first"))
    classes = space.keep(classes, "classes")
    firsts = sketches.join(classes.select(*sets, F.col("first").alias("id")), [*sets, "id"], "left_semi")
    banded = firsts.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    stars = banded.join(hubs.select("band", "hub"), "band").select(F.col("id").alias("u"), F.col("hub").alias("v"))
    clusters = connected_components(stars, space, "clusters").withColumnsRenamed({"node": "id", "component": "cluster"})

    members = firsts.select("id", "n_shingles", "signature").dropDuplicates(["id"]).join(clusters, "id")
    blocks = space.keep(_dealt(members, threshold), "blocks")
    total = blocks.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, math.ceil(total / BLOCK_SHINGLES), min(64, total // 20_000))
    dealt = texts.join(blocks.drop("n_shingles"), "id").withColumn("task", F.pmod("block", F.lit(tasks)))
    links = dealt.groupBy("task").applyInArrow(_compare(width, threshold), "u bigint, v bigint")
    linked = connected_components(links, space, "links")

    component = classes.join(linked.withColumnRenamed("node", "first"), "first", "left")
    component = component.select(*sets, F.coalesce("component", "first").alias("component"))
    found = sketches.select("id", *sets).join(component, sets, "left")
    component_id = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicates among all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), width=4)
