"""Language identification by compression: the language whose sample text helps most wins.

A text is compressed once per language, each time with raw text of that language as the zstandard
dictionary.  Text in a known language repeats what its dictionary holds and comes out smallest there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exchflow.session import read_table

SAMPLE_DOCS = 1_000  # labelled documents per language that the dictionaries are made from, about
DICTIONARY_CHARS = 100_000  # of different sentences of theirs, per language
SENTENCE = r"[^.!?\n]{1,400}"
CHUNK_BYTES = 4096  # texts are compressed in pieces, so the dictionary counts to the end of long ones
LEVEL, MIN_MATCH = 6, 3  # short matches matter: words share endings more than whole phrases
MARGIN = 0.02  # a smaller relative lead over the second language is no decision
UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words of ``text``, without digits and symbols."""
    return NO_LETTERS.sub(" ", text.lower()).strip().encode("utf-8", "surrogatepass")


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language."""

    dictionaries: tuple[tuple[str, bytes], ...]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a whole text and its lead over the second one, from 0 to 1."""
        data = letters(text or "")
        if not self.dictionaries or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        sizes = sorted(
            (sum(len(packer.compress(data[at : at + CHUNK_BYTES])) for at in range(0, len(data), CHUNK_BYTES)), language)
            for language, packer in _compressors(self)
        )
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    def accepts(self, text: str | None, margin: float = MARGIN) -> bool:
        """Whether a whole text is clearly in one language."""
        language, lead = self.predict(text)
        return language != UNKNOWN and lead >= margin


@lru_cache(maxsize=2)
def _compressors(model: LanguageModel) -> list:
    import zstandard

    out = []
    for language, content in model.dictionaries:
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=MIN_MATCH, source_size=CHUNK_BYTES, dict_size=len(content), write_content_size=False
        )
        out.append((language, zstandard.ZstdCompressor(dict_data=held, compression_params=settings)))
    return out


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, dictionary_chars: int = DICTIONARY_CHARS) -> LanguageModel:
    """Dictionaries from the whole texts of about ``sample_docs`` documents per language of ``labelled`` (doc_id, text, lang).

    Documents and then their different sentences are picked by hash, wherever they stand, so a notice
    that many documents share fills no more of a dictionary than any other sentence.  Only the
    dictionaries reach the driver.  Rows without a language or text are not learned from.
    """
    rows = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    counts = rows.groupBy("lang").agg(F.count("*").alias("docs"))
    sentences = (
        rows.join(F.broadcast(counts), "lang")  # a row per language
        .where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) * F.col("docs") < 1_000_000 * sample_docs)
        .select("lang", F.explode(F.regexp_extract_all("text", F.lit(SENTENCE), F.lit(0))).alias("text")).distinct()
    )
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text").rowsBetween(Window.unboundedPreceding, 0)
    picked = sentences.withColumn("chars", F.sum(F.length("text")).over(by_hash)).where(F.col("chars") <= max(400, dictionary_chars))
    samples: dict[str, list[bytes]] = {}
    for row in picked.orderBy("lang", "chars").collect():
        samples.setdefault(row.lang, []).append(letters(row.text))
    return LanguageModel(tuple((language, b" ".join(texts)) for language, texts in samples.items() if any(texts)))


def identify(docs: DataFrame, model: LanguageModel, margin: float = MARGIN) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text): ``doc_id, lang_pred, score, accepted``.

    ``lang_pred`` is ``und`` for a text that is null or has no letter.  Such texts, and those whose
    lead ``score`` is below ``margin``, are not accepted.  Only the text is looked at.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            languages, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            accepted = pa.array([x[0] != UNKNOWN and x[1] >= margin for x in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), languages, scores, accepted], ["doc_id", "lang_pred", "score", "accepted"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(folds: int, fold: int):
    """Whether a document belongs to the held-out ``fold`` of ``folds``, by CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document, learning from two thirds of those that carry one."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return identify(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
