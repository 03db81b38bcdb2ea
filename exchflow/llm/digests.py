"""SHA-256 of long lists that are never held whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def digest_in_order(parts: DataFrame, key: str, order: str, part: str) -> DataFrame:
    """``key`` and the ``sha256`` of its ``part`` strings, joined by commas in ``order``.

    ``key`` is a string without nulls.  The parts of a key are read as a stream, one after the other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if name == held:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((held, digest.hexdigest()))
                    held, digest = name, hashlib.sha256()
                digest.update(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.string()) for column in zip(*done, strict=True)], [key, "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([held]), pa.array([digest.hexdigest()])], [key, "sha256"])

    return parts.repartition(key).sortWithinPartitions(key, order).select(key, part).mapInArrow(run, f"{key} string, sha256 string")
