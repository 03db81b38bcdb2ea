"""Near-duplicate documents by SimHash fingerprints, linked through a binary trie joined with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.operators.graph import connected_components
from exchflow.session import read_table, stage

BITS = 64
HASH_SEED = 42
LEVEL_BITS = 11  # a trie node has at most 2**LEVEL_BITS children
HASHES_AT_ONCE = 200_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of a whole text, as a signed 64-bit integer; 0 without words.

    Letters A-Z count as lower case, words end at ASCII white space, and a text of fewer than
    ``shingle_words`` words is one shingle.  A bit is set if over half the shingles' hashes set it.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ones = np.zeros(BITS, dtype=np.int64)
    total = max(1, len(words) - shingle_words + 1)
    for at in range(0, total, HASHES_AT_ONCE):
        part = words[at : at + HASHES_AT_ONCE + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words)), strict=False) if total > 1 else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row (id, fingerprint) per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "id long, fingerprint long")


def hamming_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (a, b) of different ``fingerprint`` values that differ in ``max_bits`` bits or fewer.

    Of ``max_bits + 1`` disjoint bit windows, two such values agree in at least one.  So the values
    are put into one trie per window, with that window's bits first: those must be equal, which keeps
    the top of the trie selective.  Below, pairs of nodes are walked together level by level; a pair
    carries the bits in which it differs so far and is dropped once they exceed ``max_bits``.
    A node has a bounded number of children, so no group of values meets in one row or task.
    """
    window = BITS // (max_bits + 1)
    rotated = " | ".join(["shiftleft(fingerprint, turn)", f"shiftrightunsigned(fingerprint, {BITS} - turn)"])
    leaves = (
        codes.select("fingerprint").distinct()
        .withColumn("turn", F.explode(F.array(*(F.lit(k * window) for k in range(max_bits + 1)))))
        .select("turn", F.expr(f"if(turn = 0, fingerprint, {rotated})").alias("leaf"))
    )
    top = F.shiftrightunsigned("leaf", BITS - window)
    shared = leaves.groupBy("turn", top.alias("node")).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    leaves = stage(leaves.withColumn("node", top).join(shared, ["turn", "node"]).drop("node"), "trie")

    pairs, depth = None, window
    while depth < BITS:
        width = min(LEVEL_BITS, BITS - depth)
        below = F.shiftrightunsigned("leaf", BITS - depth - width)
        nodes = leaves.groupBy("turn", F.shiftrightunsigned("leaf", BITS - depth).alias("node")).agg(
            F.collect_set(below.bitwiseAND(F.lit((1 << width) - 1)).cast("int")).alias("children"),
            F.count("*").alias("leaves"),
        )
        left = nodes.select("turn", F.col("node").alias("a"), F.col("children").alias("below_a"), "leaves")
        right = nodes.select("turn", F.col("node").alias("b"), F.col("children").alias("below_b"))
        if pairs is None:  # the walk starts with every node beside itself
            met = left.withColumns({"b": F.col("a"), "below_b": F.col("below_a"), "bits": F.lit(0)})
        else:
            met = pairs.join(left, ["turn", "a"]).where("a != b or leaves > 1").join(right, ["turn", "b"])
        step = (
            met.withColumn("x", F.explode("below_a"))
            .withColumn("y", F.explode(F.expr(
                f"filter(below_b, y -> bits + bit_count(x ^ y) <= {max_bits} and (a != b or x <= y))"
            )))
        )
        pairs = step.select(
            "turn",
            F.shiftleft("a", width).bitwiseOR(F.col("x")).alias("a"),
            F.shiftleft("b", width).bitwiseOR(F.col("y")).alias("b"),
            F.expr("bits + bit_count(x ^ y)").cast("int").alias("bits"),
        )
        depth += width

    def back(name: str):
        return F.expr(f"if(turn = 0, {name}, shiftrightunsigned({name}, turn) | shiftleft({name}, {BITS} - turn))")

    found = pairs.where("a != b").select(back("a").alias("x"), back("b").alias("y"))
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked; a group is all that links
    reach, named by its smallest id.  Equal fingerprints are joined once, as one class, so large
    groups of copies cost one trie leaf.  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated rows each return a row; an id of null is returned and names no group.
    Other columns of ``docs`` are ignored.
    """
    prints = stage(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint_classes")
    ends = [classes.select(F.col("fingerprint").alias(x), F.col("first").alias(y)) for x, y in (("a", "src"), ("b", "dst"))]
    edges = stage(
        hamming_links(classes.where("first is not null"), max_bits).join(ends[0], "a").join(ends[1], "b").select("src", "dst"), "fingerprint_links"
    )
    members = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(edges, members).withColumnRenamed("node", "first")
    named = classes.join(groups, "first", "left").select("fingerprint", F.coalesce("label", "first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group, with all its columns.

    A repeated id is one document.  Rows without an id can't be told apart from others and stay.
    """
    copies = near_duplicates(docs, shingle_words=shingle_words, max_bits=max_bits).where("doc_id != component_id")
    copy = copies.select(F.col("doc_id").alias("_copy")).distinct()
    named = docs.where("doc_id is not null")
    first = named.join(copy, named["doc_id"] == copy["_copy"], "left_anti").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document of the ``documents`` table: three-word shingles, two differing bits."""
    return near_duplicates(read_table(spark, root, "documents"))
