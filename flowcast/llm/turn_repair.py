"""The cheapest edits that give conversations a valid order of speakers, by a grammar shared among all of them.

Each turn becomes one letter for its role and its fault, each conversation a short string.
Many strings are equal, and most are made of the same parts, so the different strings are compressed by
Re-Pair: pairs of neighbouring symbols that are frequent get a symbol and a rule of their own.

A valid order of roles is one that a four-state automaton accepts. A rule's transfer matrix
holds, for every two states, the least cost of editing the rule's turns so that they lead from
one to the other, and a rope of the edits. It is the min-plus product of the matrices of the
rule's two symbols, worked out once, and every conversation that contains the rule uses it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowcast.llm.ordering import joined_digests, numbered
from flowcast.llm.workspace import Workspace

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: A turn's letter is A plus 4 times its role's place in this string plus its fault's place in the list below.
ROLES = "sua "
FAULTS = ["", "blank", "duplicate", "truncated"]

#: Rounds of Re-Pair and rules made in each. They bound the grammar's size, not its effect:
#: what stays uncompressed is evaluated symbol by symbol.
ROUNDS, RULES_A_ROUND = 8, 48
FIRST_RULE = 0xE000

#: States: nothing said yet, after a system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_AFTER_USER, _AFTER_ASSISTANT = 2, 3
_VALID_ENDS = (0, _AFTER_ASSISTANT)

# Edits are written with letters that name the role too: k keep, d delete, u and a a new role, U and A an inserted turn.
_AUDIT = ("kduaUA", "KDRRII")


class Transfer(NamedTuple):
    """``cost[i][j]`` leads from state i to j by the edits ``rope[i][j]``; ``rank[i]`` orders the ropes of a row.

    A rope is a string or a pair of ropes. Edits that lead from one state to different ones
    always differ before either ends, so ranks decide ties without reading any rope.
    """

    cost: list
    rank: list
    rope: list


def _next(state: int, role: str) -> int | None:
    """The state after a turn of ``role``, or None where that role can't follow."""
    return {"s": 1 if state == 0 else None, "u": 2 if state != 2 else None, "a": 3 if state == 2 else None}.get(role)


def _inserted(state: int) -> list[tuple[str, int]]:
    """Inserted turns that may come next, and the state after them; more than two never help."""
    first = "A" if state == _AFTER_USER else "U"
    second = "U" if first == "A" else "A"
    after = {"A": _AFTER_ASSISTANT, "U": _AFTER_USER}
    return [("", state), (first, after[first]), (first + second, after[second])]


def audit(edits: str) -> str:
    """The edits as initials: Keep, Delete, Rerole, Insert."""
    return edits.translate(str.maketrans(*_AUDIT))


def _matrix(found: dict) -> Transfer:
    """A matrix from ``{(i, j): (cost, order within row i, rope)}``."""
    cost, rank, rope = ([[None] * 4 for _ in _STATES] for _ in range(3))
    for i in _STATES:
        row = sorted((order, j) for (a, j), (_, order, _) in found.items() if a == i)
        for place, (_, j) in enumerate(row):
            cost[i][j], rank[i][j], rope[i][j] = found[i, j][0], place, found[i, j][2]
    return Transfer(cost, rank, rope)


def turn_matrix(letter: str) -> Transfer:
    """The transfer matrix of a single turn: any inserted turns before it, then what happens to it."""
    role, fault = divmod(ord(letter) - ord("A"), 4)
    found = {}
    for i in _STATES:
        for extra, state in _inserted(i):
            ways = [("d", DELETE, state)]
            if FAULTS[fault] not in ("blank", "duplicate"):
                late = TRUNCATED if FAULTS[fault] == "truncated" else 0
                ways += [(way, cost + late, _next(state, to)) for way, cost, to in (("k", KEEP, ROLES[role]), ("u", REROLE, "u"), ("a", REROLE, "a"))]
            for way, cost, j in ways:
                if j is not None:
                    new = (cost + INSERT * len(extra), audit(extra + way), extra + way)
                    found[i, j] = min(found.get((i, j), new), new)
    return _matrix(found)


def product(left: Transfer, right: Transfer) -> Transfer:
    """The min-plus product: the turns of ``left`` followed by those of ``right``."""
    found = {}
    for i in _STATES:
        for k in _STATES:
            for j in _STATES:
                if left.cost[i][k] is not None and right.cost[k][j] is not None:
                    new = (left.cost[i][k] + right.cost[k][j], (left.rank[i][k], right.rank[k][j]), (left.rope[i][k], right.rope[k][j]))
                    if (i, j) not in found or new[:2] < found[i, j][:2]:
                        found[i, j] = new
    return _matrix(found)


def _text(rope) -> str:
    parts, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(parts)


def cheapest(symbols: str, matrices: dict[str, Transfer]) -> tuple[int, str]:
    """The least cost and its edits for one conversation, from the matrices of its symbols."""
    reached = {0: (0, 0, "")}
    for symbol in symbols:
        step, best = matrices[symbol], {}
        for i, (cost, rank, rope) in reached.items():
            for j in _STATES:
                if step.cost[i][j] is not None:
                    new = (cost + step.cost[i][j], (rank, step.rank[i][j]), (rope, step.rope[i][j]))
                    if j not in best or new[:2] < best[j][:2]:
                        best[j] = new
        places = {order: place for place, order in enumerate(sorted(order for _, order, _ in best.values()))}
        reached = {j: (cost, places[order], rope) for j, (cost, order, rope) in best.items()}
    ends = [
        (cost + INSERT * len(extra), rank, audit(extra), (rope, extra))
        for i, (cost, rank, rope) in reached.items()
        for extra, state in _inserted(i)
        if state in _VALID_ENDS
    ]
    cost, _, _, rope = min(ends, key=lambda end: end[:3])
    return cost, _text(rope)


def _chosen(pairs: list[str]) -> list[str]:
    """The most frequent pairs of which no two can overlap: a symbol is either first or second in all of them."""
    first, second, chosen = set(), set(), []
    for pair in pairs:
        a, b = pair
        if a not in second and b not in first and (a != b or a not in first):
            first.add(a)
            second.add(b)
            chosen.append(pair)
    return chosen[:RULES_A_ROUND]


def compressed(strings: DataFrame, space: Workspace) -> tuple[DataFrame, dict[str, Transfer]]:
    """``strings`` with ``symbols``, what is left of ``letters`` under the grammar, and the matrices of all symbols.

    ``n`` says how many conversations have the string. Counting is left to Spark; only the most
    frequent pairs of a round, a fixed number, reach the driver.
    """
    matrices = {chr(ord("A") + k): turn_matrix(chr(ord("A") + k)) for k in range(len(ROLES) * len(FAULTS))}
    strings = space.keep(strings.withColumn("symbols", F.col("letters")), "symbols-0")
    for step in range(1, ROUNDS + 1):
        symbols = F.split("symbols", "")
        pairs = F.zip_with(symbols, F.slice(symbols, 2, F.greatest(F.length("symbols"), F.lit(1))), lambda a, b: F.concat(a, b))
        counts = strings.select("n", F.explode(pairs).alias("pair")).where("length(pair) = 2").groupBy("pair").agg(F.sum("n").alias("n"))
        top = counts.where("n > 1").orderBy(F.desc("n"), "pair").limit(4 * RULES_A_ROUND).collect()
        chosen = _chosen([row.pair for row in top])
        if not chosen:
            break
        replaced = F.col("symbols")
        for pair in chosen:
            symbol = chr(FIRST_RULE + len(matrices))
            matrices[symbol] = product(matrices[pair[0]], matrices[pair[1]])
            replaced = F.replace(replaced, F.lit(pair), F.lit(symbol))
        strings = space.keep(strings.withColumn("symbols", replaced), f"symbols-{step}")
        space.drop(f"symbols-{step - 1}")
    return strings, matrices


def _repairs(strings: DataFrame, matrices: dict[str, Transfer]) -> DataFrame:
    """``(letters, cost, edits)`` for each different string."""
    shared = strings.sparkSession.sparkContext.broadcast(matrices)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [cheapest(symbols, shared.value) for symbols in batch["symbols"]]
            yield pd.DataFrame({"letters": batch["letters"], "cost": [c for c, _ in found], "edits": [e for _, e in found]})

    return strings.select("letters", "symbols").mapInPandas(solve, "letters string, cost long, edits string")


class Repair(NamedTuple):
    """``conversations`` has faults, cost and audit of each one, ``turns`` the repaired turns in order of ``place``."""

    conversations: DataFrame
    turns: DataFrame


def _letters(turns: DataFrame, space: Workspace) -> DataFrame:
    """Each turn's place in its conversation and its letter."""
    turns = space.keep(numbered(turns, "conv", ["turn", "role", "head", "digest"], space, "dealt"), "placed")
    seen = turns.groupBy("conv", "role", "digest").agg(F.min("place").alias("first"))
    turns = turns.join(seen, ["conv", "role", "digest"])
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault = F.when(F.col("last") == "", 1).when(F.col("place") > F.col("first"), 2).when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0)
    return turns.withColumn("letter", F.char(F.lit(ord("A")) + 4 * role + fault))


def _strings(turns: DataFrame) -> DataFrame:
    """``(conv, letters)``: put together from pieces of bounded length, so that no task gathers the rows of a long conversation."""
    piece = F.floor(F.col("place") / 4096).alias("piece")
    join = lambda rows, order: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, rows))), lambda x: x[rows]), "")
    pieces = turns.groupBy("conv", piece).agg(join("letter", "place").alias("letters"))
    return pieces.groupBy("conv").agg(join("letters", "piece").alias("letters"))


def _count(fault: str) -> Column:
    letters = "".join(chr(ord("A") + 4 * k + FAULTS.index(fault)) for k in range(len(ROLES)))
    return (F.length("letters") - F.length(F.translate("letters", letters, ""))).cast("bigint").alias(fault)


def _illegal() -> Column:
    """Neighbouring turns other than system and user, user and assistant, or assistant and user."""
    roles = F.split(F.translate("letters", "ABCDEFGHIJKLMNOP", "ssssuuuuaaaaoooo"), "")
    pairs = F.zip_with(roles, F.slice(roles, 2, F.greatest(F.length("letters"), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au") & (F.length(p) == 2))).cast("bigint").alias("illegal")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """The cheapest repair of each conversation, so that its roles read ``(s?(ua)+)?`` by their initials.

    Keeping a turn costs 0, giving it the role user or assistant 1, deleting it 2, and inserting an
    empty user or assistant turn 5. Blank turns, and those whose role and text stand earlier in the
    conversation, must be deleted. A turn that doesn't end in ``.``, ``!`` or ``?`` is truncated, and
    costs 5 more unless it is deleted. Of equally cheap repairs, the one whose ``audit`` comes first is taken.

    ``conversations`` has ``gaps`` (missing turn numbers), the counts ``blank``, ``duplicate``, ``truncated`` and
    ``illegal`` (neighbouring roles that can't follow each other), ``cost`` and ``audit``. ``turns``
    has ``place``, ``edit``, ``role`` and ``text`` of what is left.

    Turns are taken by number, null first; those with one number by role and text. A null role or
    text counts as one space. Rows with a null id are left out. Conversations without rows give
    none. Other columns are not read.
    """
    space = Workspace(turns.sparkSession, "turn-repair")
    given = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text_col), F.lit(" ")).alias("text"),
    )
    given = given.withColumn("digest", F.md5("text"))
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1)).alias("last")
    placed = _letters(given.select("conv", "turn", "role", F.substring("text", 1, 64).alias("head"), "digest", last), space)
    placed = space.keep(placed.select("conv", "place", "turn", "role", "digest", "letter"), "letters")
    space.drop("dealt")
    space.drop("placed")
    strings = space.keep(_strings(placed), "strings")

    different, matrices = compressed(strings.groupBy("letters").agg(F.count("*").alias("n")), space)
    faults = different.select("letters", *map(_count, FAULTS[1:]), _illegal())
    repairs = space.keep(_repairs(different, matrices).join(faults, "letters"), "repairs")
    solved = space.keep(strings.join(repairs, "letters").drop("letters"), "solved")

    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps")
    found = placed.groupBy("conv").agg(gaps).join(solved, "conv")
    conversations = found.select(F.col("conv").alias("conv_id"), "gaps", *FAULTS[1:], "illegal", "cost", F.translate("edits", *_AUDIT).alias("audit"))

    # One row of edits for each turn, and one for turns inserted at the end.
    steps = solved.select("conv", F.posexplode(F.regexp_extract_all("edits", F.lit("[UA]*[kdua]|[UA]+$"), F.lit(0))).alias("place", "step"))
    steps = steps.where("step <> 'd'").join(placed.select("conv", "place", "turn", "role", "digest"), ["conv", "place"], "left")
    texts = given.groupBy("conv", "role", "digest").agg(F.first("text").alias("text"))
    return Repair(conversations, _repaired(steps, texts))


def _repaired(steps: DataFrame, texts: DataFrame) -> DataFrame:
    """The turns that ``steps`` leave or insert, each with its text."""
    full = {"u": "user", "a": "assistant"}
    name = lambda c: F.when(F.lower(c) == "u", full["u"]).otherwise(full["a"])
    way = F.right("step", F.lit(1))
    own = F.when(way == "k", F.col("role")).otherwise(name(way))
    parts = F.filter(F.split("step", ""), lambda c: (c != "") & (c != "d"))
    steps = steps.join(texts, ["conv", "role", "digest"], "left").select("conv", "place", "text", own.alias("own"), F.posexplode(parts).alias("part", "way"))
    added = F.col("way").isin("U", "A")
    return steps.select(
        F.col("conv").alias("conv_id"),
        F.struct("place", "part").alias("place"),
        F.translate("way", *_AUDIT).alias("edit"),
        F.when(added, name(F.col("way"))).otherwise(F.col("own")).alias("role"),
        F.when(added, "").otherwise(F.col("text")).alias("text"),
    )


def repaired_conversation_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each of ``conversations``, those without turns included, and a digest of its repaired turns."""
    found, repaired = repair_conversations(turns)
    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("text"))
    found = conversations.select("conv_id").distinct().join(found, "conv_id", "left").join(joined_digests(lines, "conv_id", "place", "\n"), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.fillna(0, counts).fillna("", ["audit"]).select(
        "conv_id", *counts, "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
