"""Toxicity of texts whose authors disguise words: ``1d10t``, ``i.d.i.o.t`` or ``idiooot``.

A disguised word is seen as a noisy copy of a plain one.  Its characters span a lattice of letters
they may stand for, and the likeliest path under a character model of plain words restores it.  The
restored text is then scored by words and word beginnings that go with the label.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exchflow.llm.language import held_out
from exchflow.session import read_table, stage

#: Letters that a digit or symbol may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
    "*": "aeiou", "#": "aeiou",
}
COUNTED_WORDS = 300_000  # different words that a task counts before it hands the counts on
STEMS = (4, 5, 6)  # lengths of word beginnings that are features beside whole words
MIN_DOCS = 4  # toxic documents that must hold a feature
MIN_EVIDENCE = 25.0  # likelihood ratio statistic from which a feature counts
MIN_RATIO = 16.0  # and how many times more frequent toxic documents must hold it
#: Log probabilities of the channel: a letter replaced, written again, or a character put in.
REPLACED, REPEATED, INSERTED, SEPARATOR = -1.0, -1.0, -7.0, 0.0
KNOWN_WORD = -5.0  # log probability of a word that is a feature, at least
SPELLED_LETTERS = 40  # longest word looked for in a run of single letters, unless a feature is longer
OTHER_LETTER = "\u0100"  # stands for all letters beyond Latin-1 in the character model, which so holds some 200,000 triples at most
BEYOND_LATIN = re.compile("[^\x00-\xff]")
MEMO_WORDS = 300_000
EDGES = ".,;:?%&*#\"'`´()[]{}<>/\\-_=~^"
SPACED = re.compile(r"(?<!\S)(?:[^\W_][\s.*_-]{1,3}){3,}[^\W_](?!\w)")
STRETCHED = re.compile(r"(.)\1\1+")
PUNCTUATION = re.compile(r"[\W_]+")
SYMBOL_TAIL = re.compile(r"([$!@+|])\1+$")


def stems(word: str) -> list[str]:
    """The word's beginnings, marked by a dash."""
    return [word[:n] + "-" for n in STEMS if len(word) >= n]


def plain_words(text: str) -> set[str]:
    return {word for raw in set(text.lower().split()) if (word := raw.strip(EDGES + "!")).isalpha()}


@dataclass
class ToxicityModel:
    """Feature weights, the character model of plain words, and how evidence turns into probability."""

    weights: dict[str, float]
    trigrams: dict[str, int]
    pairs: dict[str, int]
    intercept: float = -3.0
    slope: float = 1.0
    memo: dict[str, float] = field(default_factory=dict, repr=False)
    harmless: set[str] = field(default_factory=set, repr=False)  # tokens met before that have no weight

    def __post_init__(self) -> None:
        self.starts = {feature.rstrip("-")[: STEMS[0]] for feature in self.weights}
        self.longest = max([SPELLED_LETTERS, *map(len, self.weights)])

    def letter_cost(self, before: str, letter: str) -> float:
        """Log probability of ``letter`` after the two characters ``before``."""
        return math.log((self.trigrams.get(before + min(letter, OTHER_LETTER), 0) + 0.02) / (self.pairs.get(before, 0) + 1.0))

    def restore(self, token: str, breaks: bool = False) -> str:
        """The likeliest plain word behind ``token``; symbols between letters may mean nothing.

        With ``breaks`` they may also end a word, and the result is words with spaces between them.
        """
        paths: dict[str, tuple[float, tuple]] = {"  ": (0.0, ())}  # by the last two letters: cost, and the letters as a linked list
        for k, char in enumerate(token):
            letters = [(c, 0.0 if c == char else REPLACED) for c in (char if char.isalpha() else STANDS_FOR.get(char, ""))]
            if k and char == token[k - 1]:
                letters.append(("", REPEATED))
            elif not char.isalpha():
                letters.append(("", INSERTED if char in STANDS_FOR else SEPARATOR))
            if breaks and not char.isalnum():
                letters.append((" ", 0.0))
            grown: dict[str, tuple[float, tuple]] = {}
            for last, (cost, word) in paths.items():
                for letter, channel in letters:
                    if letter == " " and last == "  ":
                        continue
                    total = cost + channel + (self.letter_cost(last, letter) if letter else 0.0)
                    state = "  " if letter == " " else (last + min(letter, OTHER_LETTER))[-2:]
                    if state not in grown or total > grown[state][0]:
                        grown[state] = (total, (letter, word) if letter else word)
            paths = grown
        _, word = max(((cost + self.letter_cost(last, " "), word) for last, (cost, word) in paths.items()), key=lambda x: x[0], default=(0.0, ()))
        found = []
        while word:
            letter, word = word
            found.append(letter)
        return "".join(reversed(found))

    def split(self, letters: str) -> list[str]:
        """The likeliest words behind ``letters``, which were spelled out one by one without word breaks."""
        best = [(0.0, 0)] + [(-math.inf, 0)] * len(letters)
        for start in range(len(letters)):
            cost, last = best[start][0], "  "
            for end in range(start + 1, min(len(letters), start + self.longest) + 1):
                cost += self.letter_cost(last, letters[end - 1])
                last = last[1] + min(letters[end - 1], OTHER_LETTER)
                whole = cost + self.letter_cost(last, " ")
                if letters[start:end] in self.weights:
                    whole = max(whole, best[start][0] + KNOWN_WORD)
                best[end] = max(best[end], (whole, start))
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def readings(self, token: str) -> list[list[str]]:
        """The plain words that a lower-case token may be read as, one list for each way to read it."""
        bare = token.strip(EDGES)
        plain = bare.strip("!")
        if plain.isalpha() and not STRETCHED.search(plain):
            return [[plain]]
        if len(bare) < 3 or not any(c.isalpha() or c in STANDS_FOR for c in bare) or bare.isdecimal():
            return []
        tail = SYMBOL_TAIL.sub("", bare)  # decoration such as word$$$ rather than letters
        found = [[self.restore(x)] for x in {STRETCHED.sub(r"\1\1\1", x) for x in (bare, tail)} if x]
        parts = [part for part in PUNCTUATION.split(tail) if part]
        if len(parts) > 1:
            found.append(self.restore(STRETCHED.sub(r"\1\1\1", tail), breaks=True).split())
            words: list[str] = []
            for spelled, group in groupby(parts, lambda part: len(part) == 1):
                if spelled:
                    letters = "".join(group)
                    words += self.split(letters if letters.isalpha() else self.restore(letters))
                else:
                    words += [word for part in group for reading in self.readings(part)[:1] for word in reading]
            found.append(words)
        return found

    def word_weight(self, word: str) -> float:
        """The largest weight of a plain word's features."""
        if word[: STEMS[0]] not in self.starts:
            return 0.0
        return max(self.weights.get(f, 0.0) for f in (word, *stems(word)))

    def weight(self, token: str) -> float:
        """How strongly a token speaks for the label, 0 if it doesn't."""
        known = self.memo.get(token)
        if known is None:
            known = max((math.fsum(map(self.word_weight, set(words))) for words in self.readings(token)), default=0.0)
            if len(self.memo) + len(self.harmless) > MEMO_WORDS:
                self.memo.clear()
                self.harmless.clear()
            if known:
                self.memo[token] = known
            else:
                self.harmless.add(token)
        return known

    def evidence(self, text: str | None) -> float:
        """Sum of the weights of a whole text's different tokens."""
        low = (text or "").lower()
        tokens = set(low.split())
        tokens.update(SPACED.findall(low))  # a run may hold several words, and one-letter words beside them
        return math.fsum(map(self.weight, tokens - self.harmless))

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * self.evidence(text)))))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on every row of ``labelled`` (doc_id, text, toxic) with a label.

    Tasks count the documents that hold each word, and letter sequences.  A stem's evidence leaves out
    its most frequent toxic word, so one bad word does not taint the words that begin like it.  Only
    words and stems that ``MIN_DOCS`` toxic documents hold and that are more frequent there, and the
    letter counts reach the driver.
    """
    rows = labelled.where("toxic is not null").select("text", "toxic")

    def table(kind: str, keys: list[str], toxic: Counter, clean: Counter) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(keys), 50_000):
            part = keys[at : at + 50_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(part)), pa.array(part, pa.string()), pa.array([toxic[k] for k in part], pa.int64()), pa.array([clean[k] for k in part], pa.int64())],
                ["kind", "key", "toxic", "clean"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        letters: Counter = Counter()

        def words_so_far() -> Iterator[pa.RecordBatch]:
            for count in counts:
                for word, docs in count.items():
                    padded = f"  {BEYOND_LATIN.sub(OTHER_LETTER, word)} "
                    for k in range(len(padded) - 2 if word else 0):
                        letters[padded[k : k + 3]] += docs
            yield from table("word", sorted(counts[0].keys() | counts[1].keys()), counts[1], counts[0])
            for count in counts:
                count.clear()

        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                count = counts[toxic == 1]
                count.update(plain_words(text or ""))
                count[""] += 1
                if len(count) > COUNTED_WORDS:
                    yield from words_so_far()
        yield from words_so_far()
        yield from table("letters", sorted(letters), letters, Counter())

    counted = rows.mapInArrow(run, "kind string, key string, toxic long, clean long")
    summed = stage(counted.groupBy("kind", "key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity_counts")
    words = summed.where("kind = 'word'")
    begun = words.withColumn("key", F.explode(F.array(*(F.when(F.length("key") >= n, F.concat(F.substring("key", 1, n), F.lit("-"))) for n in STEMS))))
    begun = begun.where("key is not null").groupBy("kind", "key").agg((F.sum("toxic") - F.max("toxic")).alias("toxic"), F.sum("clean").alias("clean"))
    totals = [tuple(r) for r in words.where("key = ''").collect()]
    toxic, clean = totals[0][2:] if totals else (0, 0)
    frequent = (F.col("toxic") + 0.5) / (toxic + 1) > MIN_RATIO * (F.col("clean") + 0.5) / (clean + 1)
    found = words.where("key != ''").unionByName(begun).where(F.col("toxic") >= MIN_DOCS).where(frequent)
    letters = summed.where("kind = 'letters'")
    model = _weigh([*totals, *(tuple(r) for part in (found, letters) for r in part.collect())])
    model.intercept, model.slope = _calibrate(rows, model)
    return model


def _calibrate(labelled: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Logistic regression of the label on the evidence, from a histogram of the evidence of all labelled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([min(60.0, round(model.evidence(text.as_py()), 1)) for text in batch.column(0)], pa.float64())
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["evidence", "toxic"])

    rows = labelled.select("text", (F.col("toxic") == 1).cast("int").alias("toxic")).mapInArrow(run, "evidence double, toxic int")
    table = np.array([tuple(r) for r in rows.groupBy("evidence", "toxic").count().collect()], dtype=float).reshape(-1, 3)
    x, y, n = np.column_stack([np.ones(len(table)), table[:, 0]]), table[:, 1], table[:, 2]
    if not 0 < (n * y).sum() < n.sum():
        return -3.0, 1.0
    found, ridge = np.array([-3.0, 1.0]), np.diag([0.01, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (n * (y - p)) - ridge @ (found - [-3.0, 1.0]))
        found = found + np.clip(step, -1, 1)
    return float(found[0]), max(0.05, float(found[1]))


def _weigh(held: list[tuple[str, str, int, int]]) -> ToxicityModel:
    toxic, clean = next(((t, c) for kind, key, t, c in held if kind == "word" and key == ""), (0, 0))
    weights = {}
    for kind, key, t, c in held:
        if kind == "word" and key and toxic and clean:
            rate, other = (t + 0.5) / (toxic + 1), (c + 0.5) / (clean + 1)
            everywhere = (t + c) / (toxic + clean)
            evidence = 2 * (t * math.log(t / toxic / everywhere) + (c * math.log(c / clean / everywhere) if c else 0.0))
            if rate > MIN_RATIO * other and evidence >= MIN_EVIDENCE:
                weights[key] = math.log(rate / other)
    trigrams = {key: n for kind, key, n, _ in held if kind == "letters"}
    pairs: Counter = Counter()
    for key, n in trigrams.items():
        pairs[key[:2]] += n
    return ToxicityModel(weights, trigrams, dict(pairs))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs`` (doc_id, text); null and empty texts have no evidence and score low."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column(1)]
            predicted = pa.array([int(s >= 0.5) for s in scores], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), predicted], ["doc_id", "score", "predicted"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return source.mapInArrow(run, "doc_id long, score double, predicted int")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").hint("merge")  # they grow with the documents: no broadcast
    model = fit_toxicity(docs.select("doc_id", "text").where(~held_out(5, 0)).join(labels, "doc_id"))
    return score_toxicity(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
