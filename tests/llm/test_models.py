"""Trained models against plain calculations, and the corpus pipeline stage by stage.

All texts are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest
import zstandard
from tokenizers import Tokenizer

import corpus_pipeline
from exchflow.llm import language, mixing, packing, quality, toxicity
from exchflow.llm.tokens import vocabulary_path
from exchflow.session import read_table, stage, work_folder

PARTS = {"en": "the ing and ion er", "de": "sch ein ung der keit", "fr": "eau que ent les oir"}


def words(rng, n, parts):
    return " ".join("".join(rng.choices(parts.split(), k=rng.randint(1, 4))) for _ in range(n))


def test_losses_equal_plain_counting(spark):
    texts = [("the cat sat on the mat", True), ("the cat ran", True), ("a dog sat", None), ("on the mat the dog sat on the cat", None), ("", True)]
    encode = Tokenizer.from_file(vocabulary_path()).encode
    ids = [encode(t, add_special_tokens=False).ids for t, _ in texts]
    size = len({token for doc in ids for token in doc})
    rows = [(k, t, good) for k, (t, good) in enumerate(texts)]
    got = {r["doc_id"]: r for r in quality.cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()}
    for k, own in enumerate(ids[:4]):
        losses = []
        for members in ([j for j, (_, good) in enumerate(texts) if good and j != k], [j for j in range(len(texts)) if j != k]):
            pairs = Counter(pair for j in members for pair in zip([None, *ids[j]], ids[j]))
            before = Counter(last for j in members for last in [None, *ids[j]][: len(ids[j])])
            tokens = Counter(token for j in members for token in ids[j])
            losses.append(-sum(
                math.log(0.7 * pairs[last, token] / max(before[last], 1) + 0.25 * tokens[token] / max(tokens.total(), 1) + 0.05 / size)
                for last, token in zip([None, *own], own)
            ) / len(own))
        assert (got[k]["target_loss"], got[k]["background_loss"]) == pytest.approx(tuple(losses))
        assert got[k]["score"] == pytest.approx(losses[1] - losses[0])


def test_languages_behind_a_shared_notice(spark):
    rng = random.Random(7)
    notice = words(rng, 100, "zor mak pil tun")  # every document opens with it
    rows = [(k, f"{notice}. {words(rng, 60, PARTS[x])}.", x, 1) for k, x in enumerate(list(PARTS) * 40)]
    model = language.fit_languages(spark.createDataFrame(rows[:90], "doc_id long, text string, lang string, count int"))
    assert [name for name, _ in model.dictionaries] == sorted(PARTS)
    for _, text, name, _ in rows[90:]:
        found, lead = model.predict(text)
        sizes = {}
        for other, content in model.dictionaries:  # the same choice with one compressor call after another
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters.from_level(
                language.LEVEL, min_match=language.MIN_MATCH, source_size=language.CHUNK_BYTES, dict_size=len(content), write_content_size=False
            )
            data = language.letters(text)
            sizes[other] = sum(
                len(zstandard.ZstdCompressor(dict_data=held, compression_params=settings).compress(data[at : at + language.CHUNK_BYTES]))
                for at in range(0, len(data), language.CHUNK_BYTES)
            )
        assert found == name == min(sizes, key=sizes.get)
        least, second = sorted(sizes.values())[:2]
        assert lead == pytest.approx(1 - least / second)
    assert {model.predict(text)[0] for text in (None, "", " 12 ", "½ ² Ⅷ", "$")} == {"und"}


def test_restored_words_are_the_likeliest_in_the_lattice():
    rng = random.Random(2)
    letters = Counter(f"  {word} "[k : k + 3] for word in words(rng, 300, "vex lord ol ix za ge").split() for k in range(len(word) + 1))
    pairs = Counter()
    for key, n in letters.items():
        pairs[key[:2]] += n
    model = toxicity.ToxicityModel({}, dict(letters), dict(pairs))
    for _ in range(150):
        token = "".join(rng.choices("vexlordiagz013$!.ж", k=rng.randint(1, 6)))
        choices = []
        for k, char in enumerate(token):
            kept = [(c, 0.0 if c == char else toxicity.REPLACED) for c in (char if char.isalpha() else toxicity.STANDS_FOR.get(char, ""))]
            if k and char == token[k - 1]:
                kept.append(("", toxicity.REPEATED))
            elif not char.isalpha():
                kept.append(("", toxicity.INSERTED if char in toxicity.STANDS_FOR else toxicity.SEPARATOR))
            choices.append(kept)

        def cost(path):
            word = "".join(c for c, _ in path)
            padded = f"  {word} "
            return sum(x for _, x in path) + sum(model.letter_cost(padded[k : k + 2].replace("ж", toxicity.OTHER_LETTER), padded[k + 2]) for k in range(len(word) + 1))

        best = max(map(cost, itertools.product(*choices)))
        found = model.restore(token)
        assert max(cost(path) for path in itertools.product(*choices) if "".join(c for c, _ in path) == found) == pytest.approx(best)


def test_repeated_rows_of_a_join_are_packed_apart(spark):
    docs = stage(spark.createDataFrame([(1, "one two three"), (2, "four")], "doc_id long, text string"), "docs")
    twice = docs.join(spark.createDataFrame([(1,), (1,), (2,)], "doc_id long"), "doc_id")
    packed = packing.packed_sequences(twice, 64).collect()
    assert sorted(r["doc_id"] for r in packed) == [1, 1, 2]
    assert len({(r["sequence_id"], r["offset"]) for r in packed}) == 3


def test_pipeline_stages_keep_what_they_should(spark):
    rng = random.Random(4)
    rows = [(k, words(rng, 60, PARTS[x]) + (" vexlord. " if k % 6 == 0 else ". "), x, ["a", "a", "b"][k % 3]) for k, x in enumerate(list(PARTS) * 80)]
    copies = [(1000 + k, rows[k][1], rows[k][2], "b") for k in range(1, 30)]
    odd = [(2000, None, None, None), (2001, "", "en", "a"), (2002, "123 $", None, "a")]
    root = work_folder(spark, "pipeline")
    spark.createDataFrame(rows + copies + odd, "doc_id long, text string, lang string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k % 6 == 0)) for k in range(200)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, kept = read_table(spark, root, "documents"), {}
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, root), name)
        kept[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert name == "packing" or docs.columns == columns
    everything = {r[0] for r in rows + copies}
    assert set(kept["language-id"]) == everything
    clean = {k for k in everything if k % 1000 % 6}
    assert set(kept["toxicity"]) == clean
    assert sorted(kept["near-duplicates"]) == sorted(k for k in clean if k < 1000)
    assert sorted(kept["source-mix"]) == sorted(kept["near-duplicates"])
    assert set(kept["packing"]) == set(kept["near-duplicates"])


def test_block_numbers_do_not_grow_with_the_documents(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS", 100)
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 10 < 7, 'a', 'b') AS source")
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights).orderBy("mix_block", "mix_offset").collect()
    assert len(mixed) == 5000 and mixed[-1]["mix_block"] == 99
    seen = 0
    for at, row in enumerate(mixed[:3000], 1):
        seen += row["source"] == "a"
        assert abs(seen - at / 2) < 50
