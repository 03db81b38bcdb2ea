"""Near-copies among embeddings: learned binary codes find candidates, the original vectors decide.

Iterative quantisation learns rotations after which the signs of the coordinates make balanced codes
that lose little.  Codes are cut into substrings, one hash table each; vectors that share a substring
are compared exactly.  Several rotations give enough tables that pairs above the limit share one; how
many that takes depends on how closely the vectors gather around their mean, and is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm.vectors import matrix, usable
from exchflow.operators.graph import connected_components
from exchflow.session import read_table, stage

MIN_COSINE = 0.98
MISSED = 3e-5  # share of the pairs at the limit that may have no table in common
MOST_BITS = 24
NEAREST_MEAN = 0.01  # share of vectors that may lie closer to the mean than the tables are made for
ENTRY_PAIRS = 512  # an entry in a table costs about as much as comparing so many pairs
ROUNDS = 20
SAMPLE_ROWS = 20_000  # vectors that the rotations are learned from, about
CELL_ROWS = 512  # larger buckets are compared part by part
TASK_ROWS = 20_000


def learn_rotation(centred: np.ndarray, rng: np.random.Generator, rounds: int = ROUNDS) -> np.ndarray:
    """An orthogonal matrix that brings the rows of ``centred`` close to the corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    return rotation


def choose_tables(length: float, vectors: int, least: float) -> tuple[int, int]:
    """The cheapest number of tables and bits that misses ``MISSED`` of the pairs at cosine ``least``.

    ``length`` is that of the centred unit vectors: the shorter, the wider the angle between two near
    copies as seen from the mean.  No bits at all means that all pairs are compared.
    """
    angle = np.arccos(np.clip(1 - (1 - least) / max(length, 1e-9) ** 2, -1, 1))
    choices = [(vectors + ENTRY_PAIRS, 1, 0)]
    for bits in range(1, MOST_BITS + 1):
        shared = (1 - angle / np.pi) ** bits
        if shared > 1e-6:
            tables = int(np.ceil(np.log(MISSED) / np.log1p(-min(shared, 1 - 1e-9))))
            choices.append((tables * (vectors / 2**bits + ENTRY_PAIRS), tables, bits))
    return min(choices)[1:]


def table_keys(unit: np.ndarray, mean: np.ndarray, axes: np.ndarray, tables: int) -> np.ndarray:
    """For each unit vector, its substring of bits in every table."""
    bits = ((unit - mean) @ axes > 0).reshape(len(unit), tables, axes.shape[1] // tables)
    return bits @ (1 << np.arange(bits.shape[2]))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_codes(classes: DataFrame, width: int, least: float, seed: int = 11) -> tuple[np.ndarray, np.ndarray, int]:
    """Mean, sign axes of all tables and the number of tables, learned from a sample taken by hash."""
    total = classes.count()
    picked = classes.where(F.pmod(F.xxhash64(F.lit("sample"), "class"), F.lit(1_000_000)) * total < 1_000_000 * SAMPLE_ROWS)
    rows = [r.vector for r in picked.select("vector").collect()]
    sample = unit_rows(np.array(rows, dtype=np.float64).reshape(-1, width)) if rows else np.eye(width)
    return learn_codes(sample, total, least, seed)


def learn_codes(sample: np.ndarray, vectors: int, least: float, seed: int = 11) -> tuple[np.ndarray, np.ndarray, int]:
    """What :func:`fit_codes` returns, for ``vectors`` vectors like the unit vectors ``sample``."""
    rng, mean = np.random.default_rng(seed), sample.mean(axis=0)
    tables, bits = choose_tables(float(np.quantile(np.linalg.norm(sample - mean, axis=1), NEAREST_MEAN)), vectors, least)
    axes = [np.zeros((sample.shape[1], 0))]
    while sum(a.shape[1] for a in axes) < tables * bits:
        axes.append(learn_rotation(sample - mean, rng))
    return mean, np.concatenate(axes, axis=1)[:, : tables * bits], tables


def compare_cell(ids: np.ndarray, unit: np.ndarray, keys: np.ndarray, copies: np.ndarray, parts: np.ndarray, table: int, least: float):
    """Links among the vectors of a cell that no earlier table has: per vector its links and a linked root.

    ``parts`` holds each vector's part of a large bucket; a cell of two parts leaves out the pairs
    inside a part, which have a cell of their own.
    """
    a, b = np.nonzero(np.triu(unit @ unit.T >= least, 1))
    keep = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    if parts.min() != parts.max():
        keep &= parts[a] != parts[b]
    a, b = a[keep], b[keep]
    links = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
    roots, before = np.arange(len(ids)), None
    while before is None or (roots != before).any():
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
    seen = links > 0
    return ids[seen], ids[roots[seen]], links[seen].astype(np.int64)


def link_copies(vectors: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Links and groups of near-copies with equal labels: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Two vectors are linked if their cosine in
    double precision is ``least`` or more; ``n_links`` counts a vector's direct links, ``component_id``
    is the smallest vec_id that links reach, and ``kept`` marks it.  Equal vectors are compared once.
    Vectors that are null, zero or not finite, that have no label or id, or another length than most,
    link with nothing.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"), "label")
    fit = usable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    widths = rows.where(fit).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = widths.n if widths else 1
    fit = F.coalesce(fit & (F.size("vector") == width), F.lit(False))
    classes = stage(
        rows.where(fit).groupBy("label", "vector").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies")), "vector_classes"
    )
    shared = vectors.sparkSession.sparkContext.broadcast(fit_codes(classes, width, least))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = table_keys(unit_rows(matrix(batch.column(1), width)), *shared.value).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["class", "keys"])

    keyed = classes.select("class", "vector").mapInArrow(look_up, "class long, keys array<int>").join(classes.select("class", "label"), "class")
    entries = stage(keyed.select("class", "label", F.posexplode("keys").alias("table", "key")), "vector_tables")
    buckets = entries.groupBy("label", "table", "key").agg(F.count("*").alias("n")).where("n > 1")
    cells = (
        entries.join(buckets, ["label", "table", "key"])
        .withColumn("parts", F.ceil(F.col("n") / CELL_ROWS))
        .withColumn("part", F.pmod(F.xxhash64("class"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("class", "table", "part", F.xxhash64("label", "table", "key", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    )
    tasks = max(1, entries.count() // TASK_ROWS)

    def compare(table: pa.Table) -> pa.Table:
        ids, copies, parts = (table[c].to_numpy() for c in ("class", "copies", "part"))
        unit = unit_rows(matrix(table["vector"], width))
        keys, number, cell = table_keys(unit, *shared.value), table["table"].to_numpy(), table["cell"].to_numpy()
        order = np.argsort(cell, kind="stable")
        found = [
            compare_cell(ids[rows], unit[rows], keys[rows], copies[rows], parts[rows], number[rows[0]], least)
            for rows in np.split(order, np.flatnonzero(np.diff(cell[order])) + 1) if len(rows) > 1
        ]
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("class", "root", "links"), columns, strict=True)))

    links = stage(
        cells.join(classes.select("class", "vector", "copies"), "class").withColumn("task", F.pmod("cell", F.lit(tasks)))
        .groupBy("task").applyInArrow(compare, "class long, root long, links long")
        .groupBy("class", "root").agg(F.sum("links").alias("links")), "vector_links",
    )
    groups = connected_components(links.select(F.col("class").alias("src"), F.col("root").alias("dst")), links.select(F.col("class").alias("node")))
    named = (
        classes.join(links.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
        .join(groups.select(F.col("node").alias("class"), F.col("label").alias("group")), "class", "left")
        .select("label", "vector", F.coalesce("group", "class").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = rows.where(fit).join(named, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~fit).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies among all rows of ``embeddings`` with equal labels."""
    return link_copies(read_table(spark, root, "embeddings"))
