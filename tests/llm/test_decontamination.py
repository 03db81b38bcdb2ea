"""Benchmark passages in documents, against a search that compares every stretch of words.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest

from exchflow.llm import decontamination

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def split(text):
    return WORD.findall((text or "").encode().lower())


def compare_all(docs, items):
    stretches = {}
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            stretches.setdefault(tuple(words[at : at + n]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for n in {len(s) for s in stretches}:
            for at in range(len(words) - n + 1):
                if tuple(words[at : at + n]) in stretches:
                    hit.update(range(at, at + n))
                    found |= stretches[tuple(words[at : at + n])]
        out.append((doc, len(words), len(hit), sorted(str(i) for i in found if i is not None), bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(3)

    def draw(n):
        return rng.choices("ab cd Ef gh É2 x k9 the of".split(), k=n)

    passages = [" ".join(draw(n)) for n in (1, 3, 4, 9, 10, 11, 40, 40)]
    items = [*enumerate(passages), (2, "x"), (9, passages[6]), (6, passages[6]), (None, passages[7]), (11, None), (12, " .,")]
    docs = [(k, " ".join([*draw(k), rng.choice(passages).upper().replace(" ", ", "), *draw(30)])) for k in range(60)]
    docs += [(70, None), (71, ""), (72, "--- \n"), (73, passages[6]), (73, passages[6]), (None, passages[7]), (74, " ".join(draw(4000)))]
    return docs, items


def test_long_texts_are_read_in_overlapping_runs(monkeypatch, tables):
    monkeypatch.setattr(decontamination, "STRETCH_BYTES", 64)
    for _, text in tables[0]:
        runs = list(decontamination.word_runs(text))
        assert all(run == split(text)[first : first + len(run)] for first, run in runs)
        assert max((first + len(run) for first, run in runs), default=0) == len(split(text))


def test_passages_equal_a_full_comparison(spark, tables):
    docs, items = tables
    left = spark.createDataFrame([(d, t, 1, 2) for d, t in docs], "doc_id long, text string, row_id int, found int")
    right = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, length int")
    found = decontamination.find_benchmark_passages(left, right).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((d, n, hit, len(ids), ids, bad) for d, n, hit, ids, bad in compare_all(docs, items)), key=str
    )


def test_empty_tables(spark, tables):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(tables, ("doc_id long, text string", "item_id long, text string")))
    assert decontamination.find_benchmark_passages(docs.limit(0), items).count() == 0
    clean = decontamination.find_benchmark_passages(docs, items.limit(0))
    assert clean.where("n_hit = 0 and n_items = 0 and not contaminated").count() == len(tables[0])
