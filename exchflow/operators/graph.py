"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exchflow.session import stage


def connected_components(edges: DataFrame, nodes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``scope`` columns plus ``node``; ``edges`` has ``scope``
    plus ``src`` and ``dst``.  Links never cross scopes.  Each round hangs
    every node's larger neighbours, then its smaller ones, on the smallest
    node it sees, so distances shrink by a constant factor and a chain of n
    nodes takes about log(n) rounds.  The rounds end when the edges no longer
    change: each component is then a star around its smallest node.  Every
    round's edges are written to the shared checkpoint folder.
    """
    keys = list(scope)
    links = stage(
        edges.where(F.col("src") != F.col("dst"))
        .select(*keys, F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "components",
    )
    seen = _fingerprint(links)
    while seen[0]:
        links = stage(_hang_smaller(_hang_larger(links, keys), keys), "components")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(*keys, F.col("src").alias("node"), F.col("dst").alias("label"))
    return (
        nodes.select(*keys, "node").distinct().join(roots, [*keys, "node"], "left")
        .select(*keys, "node", F.coalesce("label", "node").alias("label"))
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Count and order-free hash of the edges."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64(*links.columns).cast("decimal(38,0)"))).first())


def _hang_larger(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy(*keys, "src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    return (
        both.where(F.col("dst") > F.col("src")).join(least, [*keys, "src"])
        .select(*keys, F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
    )


def _hang_smaller(links: DataFrame, keys: list[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(*keys, "src").agg(F.min("dst").alias("least"))
    others = (
        links.join(least, [*keys, "src"]).where(F.col("dst") != F.col("least"))
        .select(*keys, F.col("dst").alias("src"), F.col("least").alias("dst"))
    )
    return others.unionByName(least.select(*keys, "src", F.col("least").alias("dst"))).distinct()


def strong_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Groups of nodes that reach each other along the directed ``edges``: ``scope``, ``node`` and ``label``.

    ``edges`` has ``scope`` plus ``src`` and ``dst``; ``label`` is the smallest node of the group, and
    nodes that no way leads back to are left out.  Every node learns the smallest node that reaches it and
    the smallest that it reaches.  Where both are the same, that node names the group; the others go on
    among those that learnt the same pair, since a group never spans two pairs.  Labels are merged with the
    links on the executors: broadcasting them would send them through the driver in every round.
    """
    keys = list(scope)
    links = stage(edges.select(*keys, "src", "dst").where("src != dst").distinct(), "directed")
    found = links.select(*keys, F.col("src").alias("node"), F.col("src").alias("label")).limit(0)
    while not links.isEmpty():
        labels = _reach(links, keys)
        grouped = labels.where("before = after").select(*keys, "node", F.col("before").alias("label"))
        found = found.unionByName(grouped)
        left = labels.where("before != after")
        ends = [left.select(*keys, F.col("node").alias(end), F.struct("before", "after").alias(f"{end}_pair")) for end in ("src", "dst")]
        links = stage(
            links.join(ends[0].hint("merge"), [*keys, "src"]).join(ends[1].hint("merge"), [*keys, "dst"]).where("src_pair = dst_pair").select(*keys, "src", "dst"), "directed"
        )
    sizes = found.groupBy(*keys, "label").agg(F.count("*").alias("_size")).where("_size > 1").drop("_size")
    return found.join(sizes.hint("merge"), [*keys, "label"]).select(*keys, "node", "label")


def _reach(links: DataFrame, keys: list[str]) -> DataFrame:
    """Per node, the smallest node that leads to it (``before``) and that it leads to (``after``), itself included."""
    nodes = links.select(*keys, F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = stage(nodes.withColumns({"before": F.col("node"), "after": F.col("node")}), "reach")
    while True:
        from_src = links.join(labels.withColumnRenamed("node", "src").hint("merge"), [*keys, "src"])
        from_dst = links.join(labels.withColumnRenamed("node", "dst").hint("merge"), [*keys, "dst"])
        news = (
            labels.unionByName(from_src.select(*keys, F.col("dst").alias("node"), "before", F.col("dst").alias("after")))
            .unionByName(from_dst.select(*keys, F.col("src").alias("node"), F.col("src").alias("before"), "after"))
        )
        grown = stage(news.groupBy(*keys, "node").agg(F.min("before").alias("before"), F.min("after").alias("after")), "reach")
        if grown.join(labels.hint("merge"), [*keys, "node", "before", "after"], "left_anti").isEmpty():
            return grown
        labels = grown
