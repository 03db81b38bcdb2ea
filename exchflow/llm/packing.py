"""Pack tokenised documents into fixed-length sequences with as few sequences as possible.

Long stretches of the corpus are packed one by one, each planned on its histogram of piece lengths.
Patterns of a few lengths that fill a sequence get repeat counts by non-negative least squares
against the histogram; what the rounded counts leave over goes, longest first, into the tightest gap
that holds it.  Pieces of equal length are interchangeable, so they are dealt out in the order in
which the documents are stored, and the sequences are numbered in that order: a mix of sources in
the documents is also one in the sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm.filters import slices
from exchflow.llm.token_store import id_lists
from exchflow.llm.tokens import tokenizer, vocabulary_path
from exchflow.session import read_table, stage

CAPACITY = 4096
END_ID = 1
MEMO_WORDS = 200_000  # remembered by a tokenising worker, which shares its executor with the joins that follow
TEXTS_AT_ONCE = 2_000  # words that they share are looked up once
BINS = 128  # lengths are rounded up to this many steps while patterns are fitted
STRETCH_DOCS = 32_000  # documents that are packed together, about; each stretch may leave a few sequences part empty
ORDER_ROUNDS = 8
PIECES_SCHEMA = "file string, row long, doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"


def with_stored_place(docs: DataFrame) -> DataFrame:
    """``file, row, doc_id, text`` of every document; a table that doesn't come from files is stored first."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select(*place, F.col("doc_id").cast("long").alias("doc_id"), "text")
    except AnalysisException:
        return stage(docs.select("doc_id", "text"), "unpacked").select(*place, F.col("doc_id").cast("long").alias("doc_id"), "text")


def pieces(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """The ids of every whole text of ``docs`` (doc_id, text) plus ``end_id``, cut only where longer than ``capacity``.

    ``piece_id`` tells pieces apart once the result is stored, also those of repeated rows.
    """
    path = vocabulary or vocabulary_path()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS_AT_ONCE):
            rows = []
            places = (column.to_pylist() for column in batch.columns[:3])
            for *doc, ids in zip(*places, tokenizer(path, MEMO_WORDS).encode(batch.column(3)), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((*doc, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
            if rows:
                *columns, parts = zip(*rows, strict=True)
                types = (pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), id_lists(list(parts))],
                    ["file", "row", "doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return with_stored_place(docs).mapInArrow(run, PIECES_SCHEMA).withColumn("piece_id", F.monotonically_increasing_id())


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if best[used].min() > 0:
                break
            falling = used & (best <= 0)
            step = (x[falling] / np.maximum(x[falling] - best[falling], 1e-300)).min()
            x += step * (best - x)
            used &= x > 1e-12
            x[~used] = 0
            if not used.any():
                return x
        x = best
    return x


def fill_patterns(bins: int) -> list[tuple[int, ...]]:
    """Two or three steps, largest first, that together make ``bins``."""
    two = [(i, bins - i) for i in range(bins - 1, 0, -1) if i >= bins - i]
    return two + [(i, j, bins - i - j) for i in range(bins - 2, 0, -1) for j in range(min(i, bins - i - 1), 0, -1) if 0 < bins - i - j <= j]


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, as runs.

    A run (length, first rank, count, first sequence, offset) puts the pieces of that length with
    ranks ``first rank + k`` into the sequences ``first sequence + k``, all at ``offset``.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    total, runs, gaps, sequences = left.copy(), [], [[] for _ in range(capacity + 1)], 0

    def place(length: int, count: int, sequence: int, free: int) -> None:
        runs.append((length, int(total[length] - left[length]), count, sequence, capacity - free))
        left[length] -= count

    steps = min(BINS, capacity)
    step_of = -(-np.arange(capacity + 1) * steps // capacity)
    patterns = fill_patterns(steps)
    if patterns and left[:capacity].any():
        uses = np.zeros((steps, len(patterns)))
        for k, pattern in enumerate(patterns):
            for step in pattern:
                uses[step, k] += 1
        counts = np.bincount(step_of[:capacity], weights=left[:capacity], minlength=steps)[:steps]
        repeats = np.rint(non_negative_least_squares(uses, counts)).astype(np.int64)
        for k in np.flatnonzero(repeats):
            lengths = [np.flatnonzero(step_of == step)[::-1] for step in patterns[k]]
            wanted = int(repeats[k])
            while wanted:
                # The longest pieces left of each step; the run is as long as all of them last.
                chosen = [next((int(n) for n in options if left[n]), 0) for options in lengths]
                count = min(wanted, *(int(left[n]) // chosen.count(n) if n else 0 for n in chosen))
                if not count:
                    break
                free = capacity
                for length in chosen:
                    place(length, count, sequences, free)
                    free -= length
                gaps[free].append((sequences, count))
                sequences, wanted = sequences + count, wanted - count

    for length in range(capacity, 0, -1):
        free = length
        while left[length]:
            while free <= capacity and not gaps[free]:
                free += 1
            if free <= capacity:
                sequence, room = gaps[free].pop()
                count = min(room, int(left[length]))
                if room > count:
                    gaps[free].append((sequence + count, room - count))
                place(length, count, sequence, free)
                gaps[free - length].append((sequence, count))
                free = min(free, max(length, free - length))
                continue
            each = min(capacity // length, int(left[length]))
            count = int(left[length]) // each
            for k in range(each):
                place(length, count, sequences, capacity - k * length)
            gaps[capacity - each * length].append((sequences, count))
            sequences, free = sequences + count, length
    return runs


def arrange(lengths: np.ndarray, places: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, in sequences that follow the order of ``places``.

    A sequence stands at the mean place of its tokens.  That depends on which pieces of a length it
    holds, and they are dealt out in the order of the sequences, so both are settled in turns.
    """
    runs = np.array(plan(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True)), capacity))
    length, _, _, first, offset = (np.repeat(column, runs[:, 2]) for column in runs.T)
    sequence = first + np.arange(len(first)) - np.repeat(np.cumsum(runs[:, 2]) - runs[:, 2], runs[:, 2])
    pieces_in_order, tokens = np.lexsort((places, lengths)), np.bincount(sequence, weights=length)
    stands, held = np.arange(len(tokens)), np.empty(len(lengths), dtype=np.int64)
    for _ in range(ORDER_ROUNDS):
        held[np.lexsort((stands[sequence], length))] = pieces_in_order
        mean = np.bincount(sequence, weights=length * places[held].astype(float)) / tokens
        stands[np.argsort(mean, kind="stable")] = np.arange(len(tokens))
    found = np.empty((2, len(lengths)), dtype=np.int64)
    found[:, held] = stands[sequence], offset
    return found[0], found[1]


def pack(tokenised: DataFrame, capacity: int = CAPACITY, stretch_docs: int = STRETCH_DOCS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`pieces`, which must be stored.

    Sequences are filled without gaps from offset 0.  Repeated rows get places of their own.
    """
    spark = tokenised.sparkSession
    files, docs = [], 0
    for file, rows in sorted(map(tuple, tokenised.groupBy("file").agg(F.max("row") + 1).collect())):
        files.append((file, docs))
        docs += rows
    stretches = max(1, round(docs / stretch_docs))
    # A row per file fits every executor.
    placed = (
        tokenised.join(F.broadcast(spark.createDataFrame(files, "file string, before long")), "file")
        .withColumn("place", F.col("before") + F.col("row")).drop("file", "row", "before")
    )

    def run(table: pa.Table) -> pa.Table:
        sequence, offset = arrange(table["length"].to_numpy(), table["place"].to_numpy(), capacity)
        return table.drop_columns(["place", "length"]).append_column("sequence", pa.array(sequence)).append_column("offset", pa.array(offset))

    arranged = stage(
        placed.select(F.expr(f"place * {stretches} div {max(1, docs)}").alias("stretch"), "place", "piece_id", "length")
        .groupBy("stretch").applyInArrow(run, "stretch long, piece_id long, sequence long, offset long"), "places",
    )
    starts, sequences = [], 0
    for stretch, count in sorted(map(tuple, arranged.groupBy("stretch").agg(F.max("sequence") + 1).collect())):
        starts.append((stretch, sequences))
        sequences += count
    numbered = arranged.join(F.broadcast(spark.createDataFrame(starts, "stretch long, first long")), "stretch")
    return placed.join(numbered, "piece_id").select(
        *(c for c in tokenised.columns if c not in ("file", "row", "piece_id")), (F.col("first") + F.col("sequence")).alias("sequence_id"), "offset"
    )


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` and give each piece, ids included, its place in a sequence.

    Sequences follow the order in which the documents are stored.
    """
    return pack(stage(pieces(docs, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of the ``documents`` table in sequences of at most 4096 tokens."""
    return packed_sequences(read_table(spark, root, "documents")).drop("ids")
