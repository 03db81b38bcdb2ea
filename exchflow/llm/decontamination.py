"""Benchmark passages inside training documents, found by winnowed fingerprints.

Of every stretch of ``length`` words both sides keep the smallest hash of the word groups in it, so a
shared stretch leaves an equal fingerprint in both.  Equal fingerprints are joined, and each hit is
extended word by word to see whether a whole stretch agrees.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.session import read_table, stage

WINDOW_WORDS = 10
WORD, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
STRETCH_BYTES = 1 << 20  # of a long text that are read at once
FILTER_BITS = 25  # a bit per hash range tells which fingerprints the benchmark may hold: 4 MB, whatever its size
BITMAP_BITS = 32_768  # of each row that Spark's bitmap functions return
MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd multiplier that spreads the bits of a hash
WORD_LIST = pa.list_(pa.string())
PLACE = "length: int, fingerprint: long, before: array<string>, after: array<string>"


def word_runs(text: str | None, overlap: int = 2 * WINDOW_WORDS) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text in runs of bounded size: (number of the first one, words).

    Letters A-Z count as lower case.  A run repeats the last ``overlap`` words of the run before.
    """
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    at, first, words = 0, 0, []
    while at < len(data):
        gap = GAP.search(data, at + STRETCH_BYTES)
        end = gap.start() if gap else len(data)
        held = words[-overlap:]
        first += len(words) - len(held)
        words = held + WORD.findall(data, at, end)
        at = end
        yield first, words


def word_hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype="<u8", count=len(words))


def winnow(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and fingerprints of the word groups kept, for stretches of ``length`` words.

    Groups have half a stretch's words, so every stretch holds ``length - group + 1`` whole ones, and
    the first of the smallest is kept.
    """
    if len(hashes) < length:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    group = (length + 1) // 2
    grams = np.full(len(hashes) - group + 1, length, dtype=np.uint64)
    for k in range(group):
        grams = (grams + hashes[k : k + len(grams)]) * MIX
        grams ^= grams >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view(grams, length - group + 1)
    kept = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return kept, grams[kept].view(np.int64)


def context(words: list[bytes], at: int, length: int) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The words that a stretch around the group at ``at`` can reach: those before it, nearest first, and the rest."""
    start = max(0, at - length // 2)
    return (
        tuple(w.decode("utf-8", "replace") for w in reversed(words[start:at])),
        tuple(w.decode("utf-8", "replace") for w in words[at : at + length]),
    )


def benchmark_fingerprints(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The fingerprints of every item (item_id, text) with their context; shorter items are one stretch each."""
    names, types = ["item_id", "length", "fingerprint", "before", "after"], [pa.string(), pa.int32(), pa.int64(), WORD_LIST, WORD_LIST]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                n_words = max((first + len(words) for first, words in word_runs(text.as_py())), default=0)
                length, rows = min(window_words, n_words), []
                for _, words in word_runs(text.as_py() if length else None):
                    kept, marks = winnow(word_hashes(words), length)
                    rows += [
                        (item.as_py(), length, mark, *context(words, at, length))
                        for at, mark in zip(kept.tolist(), marks.tolist(), strict=True)
                    ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return items.select(F.col("item_id").cast("string").alias("item_id"), "text").mapInArrow(run, f"item_id string, {PLACE}").distinct()


def fingerprint_filter(marks: DataFrame) -> np.ndarray:
    """A bit per range of hashes, set where ``marks`` holds a fingerprint; its size doesn't depend on their number."""
    slot = F.shiftrightunsigned("fingerprint", 64 - FILTER_BITS) + 1
    found = marks.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, dtype=np.uint8)
    for row in found.collect():
        at = (row.bucket - 1) * BITMAP_BITS // 8
        bits[at : at + BITMAP_BITS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def document_fingerprints(docs: DataFrame, lengths: list[int], wanted: np.ndarray) -> DataFrame:
    """A row per document: ``row_id, doc_id, n_words`` and the fingerprints ``wanted`` may hold, with their ``places``."""
    place = {"length": pa.int32(), "fingerprint": pa.int64(), "before": WORD_LIST, "after": WORD_LIST, "places": pa.list_(pa.int64())}

    def find(text: str | None) -> tuple[int, list[dict]]:
        total, found = 0, defaultdict(list)
        for first, run in word_runs(text):
            total, hashes = first + len(run), word_hashes(run)
            for length in lengths:
                kept, marks = winnow(hashes, length)
                slots = marks.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(wanted[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
                for at, mark in zip(kept[hit].tolist(), marks[hit].tolist(), strict=True):
                    found[length, mark, *context(run, at, length)].append(first + at)
        return total, [dict(zip(place, (*key, at), strict=True)) for key, at in found.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [find(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], pa.list_(pa.struct(place)))],
                ["doc_id", "n_words", "found"],
            )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, f"doc_id long, n_words long, found array<struct<{PLACE}, places: array<long>>>").withColumn("row_id", F.monotonically_increasing_id())


def agreeing(a: str, b: str):
    """How many words two lists share from their start."""
    same = f"zip_with({a}, {b}, (x, y) -> x <=> y)"
    return F.expr(f"coalesce(nullif(array_position({same}, false), 0) - 1, size({a}))")


def find_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) shares with the benchmark ``items`` (item_id, text).

    Returns ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``: words in all, words inside ten
    consecutive words of an item (or inside a whole shorter item), and the ids of those items, sorted as
    strings.  Null and empty texts have no words and share nothing.  Repeated documents return a row
    each; repeated items count once, and items without an id mark words but are not listed.  Other
    columns are ignored.
    """
    marks = stage(benchmark_fingerprints(items), "benchmark_fingerprints")
    lengths = sorted(r.length for r in marks.select("length").distinct().collect())  # ten at most
    found = stage(document_fingerprints(docs, lengths, fingerprint_filter(marks)), "document_fingerprints")

    theirs = ["length", "fingerprint", "item_before", "item_after"]
    renamed = marks.select("item_id", "length", "fingerprint", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    hits = (
        found.select("row_id", F.explode("found").alias("f")).select("row_id", "f.*")
        .join(renamed.select(*theirs).distinct(), ["length", "fingerprint"])
        .withColumn("back", agreeing("before", "item_before")).withColumn("ahead", agreeing("after", "item_after"))
        .where("back + ahead >= length").select("row_id", "places", "back", "ahead", *theirs)
    )
    hits = stage(hits, "benchmark_hits")

    earlier = Window.partitionBy("row_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.select("row_id", F.explode("places").alias("at"), "back", "ahead")
        .select("row_id", F.expr("at - back").alias("start"), F.expr("at + ahead").alias("end")).distinct()
        .withColumn("seen", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("row_id").agg(F.sum(F.expr("greatest(0, end - greatest(start, seen))")).alias("n_hit"))
    )
    named = (
        hits.select("row_id", *theirs).distinct().join(renamed, theirs)
        .groupBy("row_id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    none = F.array().cast("array<string>")
    return (
        found.drop("found").join(covered, "row_id", "left").join(named, "row_id", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
        .select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids", (F.col("n_hit") > 0).alias("contaminated"))
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Overlap of every document of ``documents`` with the ``benchmark`` table."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256)).drop("item_ids")
