"""Score documents by cross-entropy difference between a target and a background language model.

Both models are interpolated bigram models over the same vocabulary of token ids.  The target model
counts the documents marked as good, the background model all documents.  A document that the target
model predicts better than the background model, per token, resembles the target.

The corpus is dealt into blocks of documents.  Each block's pairs are looked up in the counts of the
whole corpus by a join, and come back to the block alone, so no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm.token_store import id_lists
from exchflow.llm.tokens import tokenizer, vocabulary_path
from exchflow.session import read_table, stage

BLOCK_BYTES = 8 << 20  # text of one block, about
PAIR_WEIGHT, TOKEN_WEIGHT = 0.7, 0.25  # the rest goes to a uniform choice among the vocabulary
COUNTS_SCHEMA = "block long, pair long, everywhere long, target long"


def token_pairs(ids: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as one integer: (before + 1) * 2**32 + token; 0 stands before the first."""
    if not len(ids):
        return np.zeros(0, np.int64)
    return (np.concatenate([[0], ids[:-1].astype(np.int64) + 1]) << 32) | ids.astype(np.int64)


def _pairs(lists: pa.ChunkedArray) -> list[np.ndarray]:
    """The token pairs of each document of a column of id lists."""
    return [token_pairs(ids.values.to_numpy()) for ids in lists]


def _own(values: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each value, how often it occurs among all ``values`` that occur ``times`` times."""
    _, place = np.unique(values, return_inverse=True)
    return np.bincount(place, weights=times)[place]


def cross_entropy_difference(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, target): ``doc_id, tokens, target_loss, background_loss, score``.

    Losses are natural-log losses per token of the whole text; ``score`` is background minus target
    loss, so higher means closer to the documents whose ``target`` is true.  A document's own counts
    are taken out of the models that score it.  Texts that are null or have no token score 0 with null
    losses.  Repeated rows are scored each; other columns are ignored.
    """
    path = vocabulary or vocabulary_path()
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("target", F.lit(False)).alias("target"))
    size = slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = id_lists(tokenizer(path).encode(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, batch.column(2)], ["doc_id", "ids", "target"])

    encoded = stage(slim.mapInArrow(encode, "doc_id long, ids array<int>, target boolean"), "encoded")
    dealt = encoded.withColumn("block", F.pmod(F.xxhash64("doc_id", F.size("ids")), F.lit(blocks)))

    def count(keys: tuple, table: pa.Table) -> pa.Table:
        pairs = _pairs(table["ids"])
        good = [p for p, target in zip(pairs, table["target"].to_pylist(), strict=True) if target]
        found, counts = np.unique(np.concatenate(pairs), return_counts=True)
        target = np.zeros(len(found), dtype=np.int64)
        if good:
            seen, times = np.unique(np.concatenate(good), return_counts=True)
            target[np.searchsorted(found, seen)] = times
        return pa.table({"block": np.full(len(found), keys[0].as_py()), "pair": found, "everywhere": counts, "target": target})

    counted = stage(dealt.groupBy("block").applyInArrow(count, COUNTS_SCHEMA), "pair_counts")
    sums = [F.sum(c).alias(c) for c in ("everywhere", "target")]
    pairs = counted.groupBy("pair").agg(*sums)
    # A row per vocabulary entry, in three roles: the token itself, the token before, and the total.
    ids = stage(pairs.select(F.explode(F.array(
        F.struct(F.lit("token").alias("role"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("id")),
        F.struct(F.lit("before").alias("role"), F.shiftright("pair", 32).alias("id")),
    )).alias("r"), "everywhere", "target").groupBy("r.role", "r.id").agg(*sums), "token_counts")
    size_of = max(1, ids.where("role = 'token'").count())
    wanted = counted.select("block", "pair").join(pairs, "pair")
    own = {"token": {}, "before": {}}
    for row in ids.toLocalIterator():  # bounded by twice the vocabulary
        own[row.role][row.id] = (row.everywhere, row.target)
    total = np.array([sum(v[k] for v in own["token"].values()) for k in (0, 1)], dtype=float)
    width = 1 + max([0, *own["token"], *own["before"]])
    single, before = (np.zeros((width, 2)) for _ in range(2))
    for table, held in ((single, own["token"]), (before, own["before"])):
        for key, value in held.items():
            table[key] = value
    shared = docs.sparkSession.sparkContext.broadcast((single, before))

    def losses(pairs: np.ndarray, known: np.ndarray, counts: np.ndarray, target: bool) -> tuple[float, float]:
        single, before = shared.value
        unique, times = np.unique(pairs, return_counts=True)
        tokens, last = unique & 0xFFFFFFFF, unique >> 32
        own_first, own_alone, out = _own(last, times), _own(tokens, times), []
        for k in (1, 0):
            counted = int(k == 0 or target)  # whether this model's counts hold the document itself
            joint = counts[np.searchsorted(known, unique), k] - counted * times
            first = before[last, k] - counted * own_first
            alone = single[tokens, k] - counted * own_alone
            rest = total[k] - counted * times.sum()
            chance = PAIR_WEIGHT * joint / np.maximum(first, 1) + TOKEN_WEIGHT * alone / max(rest, 1)
            chance += (1 - PAIR_WEIGHT - TOKEN_WEIGHT) / size_of
            out.append(float(-(times * np.log(chance)).sum() / times.sum()))
        return out[0], out[1]

    def score(keys: tuple, texts: pa.Table, model: pa.Table) -> pa.Table:
        known = model["pair"].to_numpy()
        order = np.argsort(known)
        counts = np.stack([model["everywhere"].to_numpy(), model["target"].to_numpy()], axis=1)[order]
        known, rows = known[order], []
        for pairs, target in zip(_pairs(texts["ids"]), texts["target"].to_pylist(), strict=True):
            good, background = losses(pairs, known, counts, target) if len(pairs) else (None, None)
            rows.append((len(pairs), good, background, background - good if len(pairs) else 0.0))
        tokens, good, background, scores = zip(*rows, strict=True) if rows else ((),) * 4
        return pa.table({
            "doc_id": texts["doc_id"], "tokens": pa.array(tokens, pa.int64()), "target_loss": pa.array(good, pa.float64()),
            "background_loss": pa.array(background, pa.float64()), "score": pa.array(scores, pa.float64()),
        })

    return dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(
        score, "doc_id long, tokens long, target_loss double, background_loss double, score double"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document against those labelled as good."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(True))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return cross_entropy_difference(docs.join(good, "doc_id", "left"))
