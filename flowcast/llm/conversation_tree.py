"""The tree of all conversation beginnings, with totals for every subtree found by tree contraction.

Conversations that start with the same turns share the nodes of these turns. A node's totals need
those of its whole subtree, however deep it is. Instead of going up level by level, the tree is
contracted: one step takes off all leaves and adds their totals to their parents (rake), the next
one takes about half of the nodes out of every chain of only children (compress). A chain of n
nodes is gone after about log2(n) rounds. Nodes taken out of chains get their totals afterwards,
in reverse order, from the node that followed them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowcast.llm.ordering import joined_digests, numbered
from flowcast.llm.workspace import Workspace

#: Turns of one conversation whose prefixes are worked out in one piece.
PIECE = 4096


class ConversationTree(NamedTuple):
    """``nodes`` has a row for each node, ``ends`` the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def _prefixes(turns: DataFrame, space: Workspace) -> DataFrame:
    """``(conv, depth, a, b, own_a, own_b, bytes)``: a 128-bit name of each conversation's first ``depth`` turns.

    The name is the exclusive or of hashes that include the depth, so that parts of a long
    conversation can be combined in any grouping, and a parent's name follows from its child's.
    """
    turns = numbered(turns, "conv", ["turn", "role", "head", "digest"], space, "turns")
    depth = (F.col("place") + 1).alias("depth")
    turns = turns.select("conv", depth, "bytes", "role", "digest").select(
        "conv",
        "depth",
        "bytes",
        F.floor((F.col("depth") - 1) / PIECE).alias("piece"),
        F.xxhash64("depth", "role", "digest").alias("own_a"),
        F.xxhash64("digest", "depth", "role").alias("own_b"),
    )
    pieces = turns.groupBy("conv", "piece").agg(F.bit_xor("own_a").alias("all_a"), F.bit_xor("own_b").alias("all_b"))
    earlier = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c[-1]}")
    pieces = pieces.select("conv", "piece", before("all_a"), before("all_b"))
    upto = Window.partitionBy("conv", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    name = lambda k: F.col(f"before_{k}").bitwiseXOR(F.bit_xor(f"own_{k}").over(upto)).alias(k)
    return turns.join(pieces, ["conv", "piece"]).select("conv", "depth", name("a"), name("b"), "own_a", "own_b", "bytes")


def _nodes(prefixes: DataFrame, ids: DataFrame, space: Workspace) -> DataFrame:
    """One row for each different beginning, numbered, with the number of its parent."""
    up = lambda k: F.min(F.col(k).bitwiseXOR(F.col(f"own_{k}"))).alias(f"up_{k}")
    nodes = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"), up("a"), up("b")
    )
    root = ids.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = lambda c: F.lit(0).cast("bigint").alias(c)
    root = root.select(zero("depth"), zero("a"), zero("b"), "conv_id", "n_convs", zero("bytes"), zero("up_a"), zero("up_b"))
    nodes = space.keep(root.unionByName(nodes).withColumn("node", F.monotonically_increasing_id()), "named")
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id")
    )
    nodes = nodes.join(parents, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b")
    children = nodes.where("up is not null").groupBy("up").agg(F.count("*").alias("n_children")).withColumnRenamed("up", "node")
    return space.keep(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")


def _rake(alive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves, whose totals are final, and the nodes that are left, with these totals added."""
    parents = alive.where("up is not null").select(F.col("up").alias("node")).distinct()
    leaves = alive.join(parents, "node", "left_anti")
    gains = leaves.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    gain = lambda c: (F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c)
    rest = alive.join(parents, "node").join(gains, "node", "left").select("node", "depth", "up", "up_depth", gain("leaves"), gain("saved"))
    return leaves.select("node", "leaves", "saved"), rest


def _sooner(depth: Column, other: Column) -> Column:
    """Whether a chain's node at ``depth`` is taken out before its neighbour: odd depths first, then odd multiples of two, and so on."""
    low = lambda d: d.bitwiseAND(-d)
    return (low(depth) < low(other)) | ((low(depth) == low(other)) & (depth > other))


def _compressible(alive: DataFrame) -> DataFrame:
    """``(node, above, below, leaves, saved)``: only children with an only child that leave their chain now."""
    only = alive.where("up is not null").groupBy("up").agg(F.count("*").alias("n"), F.min("node").alias("child"), F.min("depth").alias("child_depth")).where("n = 1")
    below = only.select(F.col("up").alias("node"), F.col("child").alias("below"), F.col("child_depth").alias("below_depth"))
    above = only.select(F.col("child").alias("node"), F.col("up").alias("above"))
    found = alive.join(below, "node").join(above, "node")
    return found.where(_sooner(F.col("depth"), F.col("up_depth")) & _sooner(F.col("depth"), F.col("below_depth"))).select(
        "node", "above", "below", "up_depth", "leaves", "saved"
    )


def _compress(alive: DataFrame, taken: DataFrame) -> DataFrame:
    """The nodes that are left when ``taken`` are out: each one's total goes up, and its child too."""
    above = taken.select(F.col("above").alias("node"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    below = taken.select(F.col("below").alias("node"), F.col("above").alias("new_up"), F.col("up_depth").alias("new_depth"))
    rest = alive.join(taken.select("node"), "node", "left_anti").join(above, "node", "left").join(below, "node", "left")
    gain = lambda c: (F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c)
    return rest.select("node", "depth", F.coalesce("new_up", "up").alias("up"), F.coalesce("new_depth", "up_depth").alias("up_depth"), gain("leaves"), gain("saved"))


def subtree_totals(nodes: DataFrame, space: Workspace) -> DataFrame:
    """``(node, leaves, saved)``: both columns of ``nodes`` added up over each node's subtree.

    ``nodes`` has ``node``, its ``depth``, the parent ``up`` (null at a root), ``leaves`` and ``saved``.
    """
    start = nodes.select("node", "depth", "up", (F.col("depth") - 1).alias("up_depth"), "leaves", "saved")
    alive, totals, chains, step = space.keep(start, "alive-0"), [], [], 0
    while not alive.isEmpty():
        leaves, rest = _rake(alive)
        totals.append(space.keep(leaves, f"leaves-{step}"))
        rest = space.keep(rest, f"raked-{step}")
        chains.append(space.keep(_compressible(rest), f"chains-{step}"))
        space.drop(f"alive-{step}")
        step += 1
        alive = space.keep(_compress(rest, chains[-1]), f"alive-{step}")
        space.drop(f"raked-{step - 1}")
    found = None
    for k in reversed(range(step)):
        if found is not None:
            below = found.select(F.col("node").alias("below"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
            chain = chains[k].join(below, "below").select(
                "node", (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved")
            )
            found = found.unionByName(space.keep(chain, f"expanded-{k}"))
        found = totals[k] if found is None else found.unionByName(totals[k])
    return found if found is not None else start.select("node", "leaves", "saved")


def conversation_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> ConversationTree:
    """Every different beginning of the conversations in ``turns``, from the empty one at depth 0.

    A node has ``conv_id`` (the least id of its members, the conversations that begin with it), ``depth``,
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, and for its subtree, itself included,
    ``n_leaves`` (nodes without children) and ``saved_bytes`` (text bytes of turns that other members
    repeat: what storing or computing each node once would save).

    Turns are taken by number, null first; those with one number by role and text. A null role or
    text counts as empty. Repeated rows are turns of their own. Rows with a null id are left
    out. ``conversations`` may name ids without turns, which are members of the root only. No
    conversations give no nodes. Other columns are not read.
    """
    space = Workspace(turns.sparkSession, "conversation-tree")
    turns = turns.where(F.col(id_col).isNotNull())
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.substring(text, 1, 64).alias("head"),
        F.md5(text).alias("digest"),
        F.octet_length(text).cast("bigint").alias("bytes"),
    )
    ids = turns.select(F.col(id_col).alias("conv"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv")))
    ids, prefixes = ids.distinct(), space.keep(_prefixes(rows, space), "prefixes")
    space.drop("turns")
    nodes = _nodes(prefixes, ids, space)

    leaf = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("leaves")
    totals = subtree_totals(nodes.select("node", "depth", "up", leaf, ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), space)
    found = nodes.join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), "a", "b"
    )
    last = prefixes.groupBy("conv").agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("last"))
    nothing = F.struct(*(F.lit(0).cast("bigint").alias(c) for c in ("depth", "a", "b")))
    last = ids.join(last, "conv", "left").select("conv", F.coalesce("last", nothing).alias("last")).select("conv", "last.*")
    ends = last.join(nodes.select("node", "depth", "a", "b"), ["depth", "a", "b"]).select(F.col("conv").alias("conv_id"), "node")
    return ConversationTree(found.drop("a", "b"), ends)


def conversation_tree_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the tree, with a digest of the ids of all conversations that end at each."""
    nodes, ends = conversation_tree(turns, conversations)
    ended = joined_digests(ends.select("node", "conv_id", F.col("conv_id").cast("string").alias("text")), "node", "conv_id", ",")
    return nodes.join(ended, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
