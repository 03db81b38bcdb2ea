"""Shared beginnings of conversations as a prefix trie, summed up by an Euler tour.

Every distinct beginning is a node.  The tour enters a node, walks its children's subtrees and leaves it
again, so a node's subtree is the stretch of the tour between its two arcs.  The tour starts as a linked
list; list ranking gives each arc its position, and prefix sums over the positions give subtree totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exchflow.llm.digests import digest_in_order
from exchflow.session import stage

BLOCK_ARCS = 20_000  # arcs of the tour that one task walks together
ENDS_TOGETHER = 4096
NO_MEMBERS = hashlib.sha256().hexdigest()
ADD, XOR = (F.sum, lambda a, b: a + b), (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running(rows: DataFrame, keys: list[str], order: str, totals: dict[str, str], how: tuple[Callable, Callable] = ADD) -> DataFrame:
    """Add ``totals[column]``: ``column`` summed up to each row, per ``keys`` in the order of ``part`` and ``order``.

    ``part`` splits the rows of a key into stretches of bounded size, which are summed apart.  ``rows``
    is read twice, so pass a stored table.
    """
    total, join = how
    inside = Window.partitionBy(*keys, "part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, "part").agg(*(total(c).alias(f"_{c}") for c in totals))
    parts = parts.select(*keys, "part", *(F.coalesce(total(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in totals))
    return (
        rows.withColumns({name: total(c).over(inside) for c, name in totals.items()}).join(parts, [*keys, "part"])
        .withColumns({name: join(F.col(name), F.col(f"_{c}")) for c, name in totals.items()}).drop(*(f"_{c}" for c in totals))
    )


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn as the end of a beginning: ``conv_id, depth, node_a, node_b, parent_a, parent_b, words``.

    A beginning is named by 128 bits: the hashes of its turns, each with its place, under exclusive or.
    """
    text = F.coalesce("text", F.lit(""))
    content = [F.coalesce("role", F.lit("")), text]
    ranged = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"),
            F.xxhash64(*content).alias("a"), F.xxhash64(F.lit("b"), *reversed(content)).alias("b"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), *(c.alias(n) for c, n in zip(content, ("role", "text"), strict=True)),
        )
        .where("conv_id is not null").repartitionByRange("conv_id", "turn").withColumn("part", F.spark_partition_id())
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text"))
    rows = stage(ranged.withColumn("place", place).withColumn("one", F.lit(1)).drop("role", "text", "turn"), "turns")
    rows = running(rows, ["conv_id"], "place", {"one": "depth"}).select(
        "conv_id", "part", "depth", "words", F.xxhash64("depth", "a", "b").alias("a"), F.xxhash64("b", "depth", "a").alias("b")
    )
    rows = running(stage(rows, "turn_places"), ["conv_id"], "depth", {"a": "node_a", "b": "node_b"}, XOR)
    return rows.select(
        "conv_id", "depth", "node_a", "node_b", F.col("node_a").bitwiseXOR(F.col("a")).alias("parent_a"), F.col("node_b").bitwiseXOR(F.col("b")).alias("parent_b"), "words"
    )


def walk(table: pa.Table) -> pa.Table:
    """Join the arcs of a list that follow each other in ``table`` (arc, next, steps).

    Every arc is returned with the ``head`` of its run and its ``place`` from there; the head also has the
    ``next`` arc after the run and the ``steps`` up to it.
    """
    arcs = dict(zip(table["arc"].to_pylist(), zip(table["next"].to_pylist(), table["steps"].to_pylist(), strict=True), strict=True))
    inner = {following for following, _ in arcs.values()}
    rows = []
    for head in arcs.keys() - inner:
        at, place, first = head, 0, len(rows)
        while at in arcs:
            rows.append((at, head, place, None, None))
            at, steps = arcs[at]
            place += steps
        rows[first] = (head, head, 0, at, place)
    columns = zip(*rows, strict=True)
    return pa.table([pa.array(column, pa.int64()) for column in columns], ["arc", "head", "place", "next", "steps"])


def rank_list(arcs: DataFrame, block: Column) -> DataFrame:
    """Position from 0 of every arc in a linked list (arc, next): ``arc, position``.

    Runs of arcs inside a ``block`` are joined first; what is left is a shorter list.  While that is too
    long for one task, arcs are dealt so that about a quarter or more meet their successor: those whose
    coin shows heads move to the successor if its coin shows tails.
    """
    left, levels = arcs.select("arc", "next", F.lit(1).alias("steps")), []
    while True:
        joined = left.groupBy(block.alias("block")).applyInArrow(
            lambda table: walk(table), "arc long, head long, place long, next long, steps long"
        )
        levels.append(stage(joined, "tour"))
        left = levels[-1].where("arc = head").select("arc", "next", "steps")
        size = left.count()
        if size <= 1:
            break
        if size <= BLOCK_ARCS:
            block = F.lit(0)
            continue
        coin, other = (F.xxhash64(F.lit(len(levels)), c) % 2 != 0 for c in ("arc", "next"))
        block = F.pmod(F.xxhash64(F.when(coin & ~other, F.col("next")).otherwise(F.col("arc"))), F.lit(size // BLOCK_ARCS + 1))
    found = levels.pop().select("arc", F.col("place").alias("position"))
    for level in reversed(levels):
        heads = found.select(F.col("arc").alias("head"), "position")
        found = level.join(heads, "head").select("arc", (F.col("position") + F.col("place")).alias("position"))
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are read by number, those without one first; turns of one number by role and text.  The root is
    the empty beginning, shared by all.  Returns ``conv_id`` (smallest conversation with that beginning),
    ``depth`` in turns, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (subtree nodes without
    children), ``saved_tokens`` (words of the last turn that need not be stored again for the other
    conversations, summed over the subtree) and ``ends_sha256`` (of the ids of conversations that end there,
    ascending and comma-joined).

    A null role or text counts as empty.  Rows without ``conv_id`` are left out.  ``conversations``
    (conv_id) adds some that have no turns.  Without any conversation there is no root.
    """
    members = stage(prefixes(turns), "prefixes")
    known = members.select("conv_id").distinct()
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")).distinct()
    zero = F.lit(0).cast("long")
    roots = known.select("conv_id", *(zero.alias(c) for c in members.columns[1:]))
    members = members.unionByName(roots)

    nodes = stage(
        members.groupBy("depth", "node_a", "node_b").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
            F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
        )
        .repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
        .withColumn("id", F.monotonically_increasing_id()), "trie_nodes",
    )
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"),
        F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    # Ids follow conv_id, and their upper bits are the part of the sorted table that a node lies in.
    family = stage(
        nodes.join(above, ["depth", "parent_a", "parent_b"]).select("id", "parent", "parent_conv_id", F.shiftright("id", 33).alias("part")), "trie_links"
    )
    parts = family.groupBy("parent", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    later = parts.select("parent", "part", F.lead("first").over(Window.partitionBy("parent").orderBy("part")).alias("later"))
    siblings = (
        family.withColumn("next", F.lead("id").over(Window.partitionBy("parent", "part").orderBy("id"))).join(later, ["parent", "part"])
        .select("id", "parent", "parent_conv_id", F.coalesce("next", "later").alias("sibling"))
    )
    children = parts.groupBy(F.col("parent").alias("id")).agg(F.min("first").alias("child"), F.sum("n").alias("n_children"))
    linked = stage(
        nodes.select("id", "conv_id", "depth", "node_a", "node_b", "n_convs", "words").join(siblings, "id", "left").join(children, "id", "left")
        .withColumn("n_children", F.coalesce("n_children", zero)), "trie",
    )

    arcs = linked.select(F.explode(F.array(
        F.struct(F.expr("id * 2").alias("arc"), F.expr("coalesce(child * 2, id * 2 + 1)").alias("next")),
        F.struct(F.expr("id * 2 + 1").alias("arc"), F.expr("coalesce(sibling * 2, parent * 2 + 1)").alias("next")),
    )).alias("arc")).select("arc.*")
    # Neighbours in the sorted table mostly follow each other in the tour as well.
    tour = rank_list(arcs, F.expr(f"arc div {BLOCK_ARCS}"))

    weights = linked.select("id", F.expr("if(n_children = 0, 1, 0)").alias("leaf"), F.expr("(n_convs - 1) * words").alias("saving"))
    entering = F.col("arc") % 2 == 0
    visits = stage(
        tour.withColumn("id", F.expr("arc div 2")).join(weights, "id")
        .select("id", "position", entering.alias("entering"), F.expr(f"position div {BLOCK_ARCS}").alias("part"),
                *(F.when(entering, F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saving"))), "visits",
    )
    sums = running(visits, [], "position", {"leaf": "leaves", "saving": "savings"})
    subtrees = sums.groupBy("id").agg(
        F.sum(F.expr("if(entering, leaf - leaves, leaves)")).alias("n_leaves"), F.sum(F.expr("if(entering, saving - savings, savings)")).alias("saved_tokens")
    )

    name = F.concat_ws(" ", "depth", "node_a", "node_b").alias("node")
    last = members.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = (
        members.join(last, ["conv_id", "depth"]).groupBy(name, F.expr(f"conv_id div {ENDS_TOGETHER}").alias("stretch"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    ends = digest_in_order(ends, "node", "stretch", "ids")
    return (
        linked.join(subtrees, "id").withColumn("node", name).join(ends, "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
    )
