"""Interleave document sources so that every stretch of the corpus follows target weights.

The documents of a source are dealt into blocks.  A source with weight w may place its k-th block
from slot k / w on and must place it before slot (k + 1) / w; each slot takes the block that is due
first.  At every point a source is then less than one block away from its share.  This order is
settled from the numbers of blocks alone, and blocks grow with the corpus, so that settling it takes the
same time and memory at every size; documents find their place by SQL functions.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm.ranks import rank_within
from exchflow.session import read_table

BLOCKS = 50_000  # that a corpus is dealt into, about, and at least one per source
ROW_BLOCKS = 1000  # blocks whose slots share a row of the plan
NO_SOURCE = ""


def tempered_weights(docs: DataFrame, temperature: float = 2.0) -> DataFrame:
    """A weight per source (source, weight): its number of documents to the power 1 / ``temperature``."""
    source = F.coalesce("source", F.lit(NO_SOURCE)).alias("source")
    return docs.groupBy(source).agg(F.pow(F.count("*"), F.lit(1 / temperature)).alias("weight"))


def block_slots(blocks: list[int], weights: list[float]) -> list[list[int]]:
    """The slots of each source's blocks, for positive ``weights``.

    Time runs so that a source with weight w is due w blocks per unit, and a slot lasts until the
    sources together are due one more block.  It runs faster once a source has run out.
    """
    ends = sorted(((n / w, w) for n, w in zip(blocks, weights, strict=True)), reverse=True)
    rates = list(accumulate(w for _, w in ends))
    slots: list[list[int]] = [[] for _ in blocks]
    waiting, ready, now = [(0.0, i) for i in range(len(blocks))], [], 0.0
    for slot in range(sum(blocks)):
        room = 1.0
        while rates and (ends[len(rates) - 1][0] - now) * rates[-1] <= room:
            end = ends[len(rates) - 1][0]
            room -= (end - now) * rates.pop()
            now = end
        if rates:
            now += room / rates[-1]
        while waiting and (waiting[0][0] < now * (1 - 1e-12) or not ready):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, ((len(slots[i]) + 1) / weights[i], i))
        due, i = heapq.heappop(ready)
        slots[i].append(slot)
        if len(slots[i]) < blocks[i]:
            heapq.heappush(waiting, (due, i))
    return slots


def mix_sources(
    docs: DataFrame, weights: DataFrame, block_docs: int | None = None, row_blocks: int = ROW_BLOCKS
) -> DataFrame:
    """Add ``mix_block`` and ``mix_offset`` to every row of ``docs`` (doc_id, source); sorted by both, the sources are mixed.

    ``weights`` has a row (source, weight) per source.  A block holds ``block_docs`` documents, by default
    a 50,000th of all.  Once a source has run out, the others go on
    in the proportion of their weights; no document is dropped or repeated.  Sources without a
    positive weight come after all others.  Documents without a source are a source of their own;
    repeated rows keep a place each.
    """
    docs = docs.drop("mix_block", "mix_offset")
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("source", F.lit(NO_SOURCE)).alias("source"), "doc_id")
    sources = (
        rows.groupBy("source").agg(F.count("*").alias("docs"))
        .join(weights.groupBy("source").agg(F.max("weight").alias("weight")), "source", "left")
        .select("source", "docs", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
        .orderBy("source")
    )
    found, plan, first = sources.collect(), [], 0
    block_docs = block_docs or max(1, -(-sum(r.docs for r in found) // BLOCKS))
    for part in ([r for r in found if r.weight > 0], [r for r in found if not r.weight > 0]):
        blocks = [-(-r.docs // block_docs) for r in part]
        for row, slots in zip(part, block_slots(blocks, [r.weight or 1.0 for r in part]), strict=True):
            plan += [(row.source, at, [first + slot for slot in slots[at : at + row_blocks]]) for at in range(0, len(slots), row_blocks)]
        first += sum(blocks)
    slots = (
        docs.sparkSession.createDataFrame(plan, "source string, first_block long, slots array<long>")
        .select("source", "first_block", F.posexplode("slots").alias("k", "mix_block"))
        .select("source", (F.col("first_block") + F.col("k")).alias("block"), "mix_block")
    )
    placed = rank_within(rows, "source", ["doc_id"]).withColumn("block", F.expr(f"rank div {block_docs}"))
    return placed.join(slots, ["source", "block"]).select("doc.*", "mix_block", F.expr(f"rank % {block_docs}").alias("mix_offset"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in a mix that tempers the sizes of the sources by a square root."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))
