"""Approximate nearest neighbours by inner product along several Hilbert curves.

Vectors are rotated at random, and every few coordinates of the rotated space get a Hilbert curve of
their own, each starting from another shift.  Vectors close together in space tend to lie close
together on some of the curves.  Each curve is cut into ranges of equally many vectors; a query is
compared with the ranges around its own key on every curve, and the best of all finds are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.llm.vectors import matrix, usable
from exchflow.session import read_table, stage

NEIGHBOURS = 20
CURVES, CURVE_DIMS, CURVE_BITS = 16, 4, 8
REACH = 0.05  # a third of the share of all vectors that a query looks at on each curve
RANGE_ROWS = 20_000  # vectors in a range, at most about
SAMPLE_ROWS = 20_000  # vectors that cell and range borders are fitted on, about
SPREAD_BITS = 20  # tell vectors with equal keys apart, so copies spread over ranges
QUERIES_AT_ONCE = 512


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (rows) with coordinates below 2**``bits``."""
    x = cells.astype(np.int64).copy()
    dims = x.shape[1]
    for bit in range(bits - 1, 0, -1):  # undo the turns and mirrorings of ever smaller cubes
        side, below = 1 << bit, (1 << bit) - 1
        for i in range(dims):
            mirrored = (x[:, i] & side) != 0
            swap = np.where(mirrored, 0, (x[:, 0] ^ x[:, i]) & below)
            x[:, 0] ^= np.where(mirrored, below, swap)
            x[:, i] ^= swap
    for i in range(1, dims):  # Gray code
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[:, -1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= turn[:, None]
    keys = np.zeros(len(x), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = (keys << 1) | ((x[:, i] >> bit) & 1)
    return keys


@dataclass
class CurveIndex:
    """Rotation, cell borders and range borders of all curves."""

    longest: float
    rotation: np.ndarray
    cells: np.ndarray
    shifts: np.ndarray
    borders: np.ndarray | None = None

    def keys(self, vectors: np.ndarray, ids: np.ndarray, query: bool) -> np.ndarray:
        """A key per vector and curve.

        One more coordinate lifts all stored vectors to the same length, which turns the largest inner
        product into the smallest distance; queries only point in a direction.
        """
        lengths = np.linalg.norm(vectors, axis=1)
        if query:
            lifted = np.column_stack([vectors / lengths[:, None], np.zeros(len(vectors))])
        else:
            lifted = np.column_stack([vectors / self.longest, np.sqrt(np.maximum(0.0, 1 - (lengths / self.longest) ** 2))])
        turned = lifted @ self.rotation
        # Half the grid is left free, so each curve can start from another shift.
        share = np.stack([np.searchsorted(edges, column) for edges, column in zip(self.cells, turned.T, strict=True)], axis=1) / self.cells.shape[1]
        grid = np.minimum(((share + self.shifts) / 2 * (1 << CURVE_BITS)).astype(np.int64), (1 << CURVE_BITS) - 1)
        spread = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SPREAD_BITS)).astype(np.int64)
        curves = [hilbert_keys(grid[:, at : at + CURVE_DIMS], CURVE_BITS) for at in range(0, grid.shape[1], CURVE_DIMS)]
        return (np.stack(curves, axis=1) << SPREAD_BITS) | spread[:, None]

    def ranges(self, vectors: np.ndarray, ids: np.ndarray, query: bool = False) -> np.ndarray:
        """The range that each vector falls into on each curve."""
        return np.stack([np.searchsorted(b, k, side="right") for b, k in zip(self.borders, self.keys(vectors, ids, query).T, strict=True)], axis=1)


def fit_curves(vectors: DataFrame, width: int, ranges: int, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> CurveIndex:
    """Fit cell and range borders on a sample, taken by hash; the largest length is that of all rows."""
    total, longest = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    picked = vectors.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) * total < 1_000_000 * sample_rows)
    rows = picked.select("id", "vector").toPandas()
    if rows.empty:
        rows = vectors.select("id", "vector").limit(sample_rows).toPandas()
    sample, ids = np.array(rows["vector"].tolist(), dtype=np.float64).reshape(-1, width), rows["id"].to_numpy()
    rng = np.random.default_rng(seed)
    dims, axes = CURVES * CURVE_DIMS, []
    while sum(a.shape[1] for a in axes) < dims:  # every direction is used once before any is used again
        axes.append(np.linalg.qr(rng.normal(size=(width + 1, width + 1)))[0])
    rotation = np.concatenate(axes, axis=1)[:, :dims]
    index = CurveIndex(float(longest), rotation, np.zeros((dims, 1)), rng.uniform(0, 1, dims))
    lengths = np.linalg.norm(sample, axis=1) / index.longest
    lifted = np.column_stack([sample / index.longest, np.sqrt(np.maximum(0.0, 1 - lengths**2))]) @ rotation
    index.cells = np.quantile(lifted, np.linspace(0, 1, 1 << CURVE_BITS)[1:-1], axis=0).T
    index.borders = np.quantile(index.keys(sample, ids, False), np.linspace(0, 1, ranges + 1)[1:-1], axis=0).T
    return index


def cut_curves(total: int, reach: float = REACH) -> tuple[int, int]:
    """Ranges that a query looks at on each side of its own, and ranges in all.

    With its own range a query meets three times ``reach`` of all vectors on a curve, at every size.
    """
    side = max(1, math.ceil((3 * reach * total / RANGE_ROWS - 1) / 2))
    return side, max(2 * side + 1, round((2 * side + 1) / (3 * reach)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, reach: float = REACH) -> DataFrame:
    """The ``k`` vectors found nearest to each query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` have ``vec_id`` and ``embedding``; a vector is no neighbour of the
    query with its own id.  ``score`` is the inner product of the original vectors in double
    precision; ties go to the smaller vec_id.  Vectors that are null, zero, not finite or of another
    length than most take no part.  Each query meets about ``3 * reach`` of all vectors per curve.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    widths = vectors.where(usable("embedding")).groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width = widths.n

    def clean(rows: DataFrame) -> DataFrame:
        kept = rows.where(usable("embedding") & (F.size("embedding") == width) & F.col("vec_id").isNotNull())
        return kept.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))

    # A vector's copies beyond the k + 1 smallest ids are never among the k nearest of any query.
    place_of_copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = clean(vectors).distinct().withColumn("copy", place_of_copy).where(F.col("copy") <= k + 1)
    classes = stage(copies.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")).select("id", "vector", "ids"), "distinct_vectors")
    held_once, total = classes.select("id", "vector"), classes.count()
    side, ranges = cut_curves(total, reach)
    shared = spark.sparkContext.broadcast(fit_curves(held_once, width, ranges))

    def place(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    found = shared.value.ranges(matrix(batch.column(1), width), batch.column(0).to_numpy(), query)
                    lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], pa.array(found.ravel().astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "vector", "ranges"])
        return run

    placed = "id long, vector array<double>, ranges array<int>"
    stored = held_once.mapInArrow(place(False), placed).select("id", "vector", F.posexplode("ranges").alias("curve", "range"))
    first = F.greatest(F.lit(0), F.least(F.col("own") - side, F.lit(ranges - 2 * side - 1)))
    asked = (
        clean(queries).mapInArrow(place(True), placed).select("id", "vector", F.posexplode("ranges").alias("curve", "own"))
        .select("id", "vector", "curve", F.explode(F.sequence(first, first + 2 * side)).alias("range"))
    )

    def compare(wanted: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if wanted.num_rows and held.num_rows:
            order = np.argsort(held["id"].to_numpy(), kind="stable")
            ids, all_held = held["id"].to_numpy()[order], matrix(held["vector"], width)[order]
            query_ids, all_wanted = wanted["id"].to_numpy(), matrix(wanted["vector"], width)
            for at in range(0, len(query_ids), QUERIES_AT_ONCE):
                own = query_ids[at : at + QUERIES_AT_ONCE]
                scores = all_wanted[at : at + QUERIES_AT_ONCE] @ all_held.T
                most = min(k + 1, len(ids))  # one more, as the query itself may be among them
                least = np.partition(scores, -most, axis=1)[:, -most]
                for row, query in enumerate(own):
                    # Everything level with the k-th score competes; ids ascend, so a stable sort settles ties.
                    best = np.flatnonzero(scores[row] >= least[row])
                    best = best[np.argsort(-scores[row, best], kind="stable")][:most]
                    exact = (all_held[best] * all_wanted[at + row]).sum(axis=1)
                    out.append((np.full(len(best), query), ids[best], exact))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    found = asked.groupBy("curve", "range").cogroup(stored.groupBy("curve", "range")).applyInArrow(
        compare, "query_id long, vec_id long, score double"
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    members = classes.select(F.col("id").alias("vec_id"), "ids")
    best = (
        found.join(members, "vec_id").select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector among all vectors of ``embeddings``."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
