"""Training-text operators against brute force, exact round trips and held-out accuracy.

All texts and vectors are made up for these tests.  The rows hold nulls, empty and long texts,
repeated rows and extra columns whose names the operators use inside.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from exchflow.llm import language, mixing, neighbours, packing, quality, simhash, token_store, toxicity, vector_copies, warc
from exchflow.llm.tokens import WordTokenizer, vocabulary_path
from exchflow.session import stage, work_folder

DOCS = "doc_id long, text string, lang string, source string, block int, rank int, score double"


def words(rng: random.Random, n: int, parts: str = "th er on an re he in ed nd ha") -> str:
    return " ".join("".join(rng.choices(parts.split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    plain = [words(rng, rng.randint(1, 120)) for _ in range(60)]
    return [None, "", " \n", "One", "x's 12 <|endoftext|> ÀÉ. ΑΣ.", words(rng, 9000), *plain, *plain[:5], plain[7] + " more"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, [None, "a", "a", "b"][k % 4], 1, 2, 0.5) for k, t in enumerate(texts)]
    return stage(spark.createDataFrame(rows, DOCS), "docs")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_archives_round_trip(spark):
    page = "<html>" + "é" * 100
    rows = [(1, "u", None, "x"), (5, None, page, "x"), (3, "http://a\r\nb", page, "x"), (4, "v", "short", "x"), (6, "v", "short", "x"), (None, "n", page, "x")]
    folder = work_folder(spark, "warc")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"), folder)
    got = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert {k: r["refers_to"] for k, r in got.items()} == {1: None, 3: None, 4: None, 6: None, 5: 3, None: 3}
    only = warc.read_records(index.where("page_id = 4"), folder).collect()
    assert [bytes(r["payload"]) for r in only] == [b"short"]


def test_packing_places_every_token_once(docs, texts, encode):
    sequences = defaultdict(list)
    for r in packing.packed_sequences(docs, 512).collect():
        ids = (encode(texts[r["doc_id"]]) + [1])[r["start"] : r["start"] + 512]
        assert (r["ids"], r["length"], r["ids_crc32"], r["piece"]) == (ids, len(ids), crc(ids), r["start"] // 512)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = list(itertools.accumulate((n for _, n in sorted(placed)), initial=0))
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 512
    total = sum(len(encode(t)) + 1 for t in texts)
    assert len(sequences) <= 1.05 * total / 512 + 1


def test_sequences_keep_the_stored_mix(spark):
    rng = random.Random(4)
    rows = [(k, words(rng, rng.randint(5, 60)), "b" if k < 1000 and k % 2 else "a") for k in range(2000)]
    mixed = stage(spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id"), "mixed")
    packed = packing.packed_sequences(mixed, 512).collect()
    last, seen = max(r["sequence_id"] for r in packed) + 1, defaultdict(Counter)
    for r in packed:
        seen[r["sequence_id"] * 10 // last][rows[r["doc_id"]][2]] += r["length"]
    shares = [seen[part]["b"] / seen[part].total() for part in range(10)]
    assert all(abs(share - 0.5) < 0.15 for share in shares[:4]) and max(shares[6:]) < 0.1, shares


def test_pattern_plan_is_close_to_the_bound():
    rng = np.random.default_rng(0)
    lengths = Counter(map(int, np.minimum(4096, rng.lognormal(6, 1, 20000) + 1)))
    runs = packing.plan(lengths)
    assert sum(count for _, _, count, _, _ in runs) == 20000
    assert max(first + count for _, _, count, first, _ in runs) <= 1.01 * sum(n * c for n, c in lengths.items()) / 4096


def test_near_duplicates_match_brute_force(docs, texts):
    prints = [simhash.simhash(t) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {k: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert {r["doc_id"] for r in simhash.keep_first(docs).collect()} == set(group)


def test_trie_finds_all_close_codes(spark):
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(40)}
    codes |= {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in codes} | {c ^ 7 for c in codes}
    signed = {c - (1 << 64) if c >> 63 else c for c in codes}
    found = {(r["a"], r["b"]) for r in simhash.hamming_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}


def test_token_store_round_trip(docs, texts, encode):
    folder = work_folder(docs.sparkSession, "tokens")
    token_store.write_tokens(docs, folder)
    rows = token_store.with_checksum(token_store.read_tokens(docs.sparkSession, folder)).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = encode(text) + [2]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)


def test_remembered_words_have_the_tokenizers_ids(encode):
    texts = ["Word... wörd!!! İ< ẞa$$$ don't dogs' ΑΣ. <|endoftext|>, a1b2? e\u0301t\u00e9.", "word, WORD wörd... x_y_ ¾ ªº İ.", "", None]
    tokenizer = WordTokenizer(vocabulary_path())
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(texts)] == [encode(text) for text in texts]


def test_words_are_remembered_once_for_all_punctuation():
    stems, marks = [a + b + c for a, b, c in itertools.product("abcdefgh", repeat=3)], [",", ".", "!", "...", ")", '"', ";", "?"]
    tokenizer = WordTokenizer(vocabulary_path())
    tokenizer.encode([" ".join(form(stem) + mark for stem in stems for form in (str, str.title)) for mark in marks])
    assert len(tokenizer._ids) <= len(stems) + len(marks) + 1


def test_odd_characters_have_the_tokenizers_ids(encode):
    rng = random.Random(6)
    parts = [*"aBc  \n\t\x0b\x1c\x85\xa0.,!'|<>ßẞéÿİıΣσς1²ªſﬁ漢😀\u0301\u0338\u212a", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", "'T"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000))]
    tokenizer = WordTokenizer(vocabulary_path(), 500)  # forgets words on the way
    for at in range(0, len(texts), 500):
        some = texts[at : at + 500]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(pa.array(some))] == [encode(text) for text in some]


def test_scores_prefer_the_target(spark):
    rng = random.Random(5)
    good, bad = "th er on an re", "zu ung keit sch ver"
    rows = [(k, words(rng, 80, good if k % 2 else bad), True if k % 2 and k < 100 else None) for k in range(200)] + [(200, None, None), (201, "", True)]
    scores = {r["doc_id"]: r["score"] for r in quality.cross_entropy_difference(spark.createDataFrame(rows, "doc_id long, text string, target boolean")).collect()}
    assert len(scores) == 202 and scores[200] == scores[201] == 0
    assert min(scores[k] for k in range(101, 200, 2)) > max(scores[k] for k in range(100, 200, 2))


def test_mix_stays_within_a_block_of_the_weights(spark):
    rows = [(k, "a" if k < 600 else "b" if k < 900 else None, 1) for k in range(1000)]
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), ("", 0.2)], "source string, weight double")
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, mix_block int"), weights, 1, 100).orderBy("mix_block").collect()
    assert [r["mix_block"] for r in mixed] == list(range(1000)) and {r["doc_id"] for r in mixed} == set(range(1000))
    seen, share = Counter(), {"a": 0.5, "b": 0.3, None: 0.2}
    for at, row in enumerate(mixed[:500], 1):
        seen[row["source"]] += 1
        assert all(abs(seen[s] - at * w) < 1 for s, w in share.items())


def test_mix_carries_fractions_of_blocks_over(spark):
    share = {"a": 0.5004, "b": 0.3104} | {f"s{k}": 0.1892 / 40 for k in range(40)}
    rows = [(k, source) for k, source in enumerate(s for s, w in share.items() for _ in range(int(3000 * w) + 2))]
    weights = spark.createDataFrame(list(share.items()), "source string, weight double")
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, 1, 100).orderBy("mix_block").collect()
    assert [r["mix_block"] for r in mixed] == list(range(len(rows)))
    seen = Counter()
    for at, row in enumerate(mixed[:2900], 1):
        seen[row["source"]] += 1
        assert all(abs(seen[s] - at * w) < 1 for s, w in share.items()), at


def test_languages_are_told_apart(spark):
    rng = random.Random(7)
    parts = {"en": "the ing and ion", "de": "sch ein ung der", "fr": "eau que ent les"}
    rows = [(k, words(rng, 40, parts[x]), x) for k, x in enumerate(list(parts) * 40)]
    model = language.fit_languages(spark.createDataFrame(rows[:90], "doc_id long, text string, lang string"))
    held = spark.createDataFrame([*rows[90:], (900, None, "en"), (901, "12 $", None)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["lang_pred"], r["accepted"]) for r in language.identify(held, model).collect()}
    assert got == {**{k: (x, True) for k, _, x in rows[90:]}, 900: ("und", False), 901: ("und", False)}


def test_toxicity_learns_from_every_labelled_text(spark):
    docs = spark.range(0, 50_000, 1, 4).selectExpr("id AS doc_id", "concat('plain w', repeat('x', int(id % 7))) AS text", "int(id % 10 = 0) AS toxic")
    model = toxicity.fit_toxicity(docs)
    assert model.trigrams["pla"] == 50_000
    assert model.trigrams["  w"] == 50_000


def test_disguised_words_are_restored(spark):
    rng = random.Random(9)
    rows = [(k, words(rng, 30) + (" vexlord " if k % 5 == 0 else " plain ") + words(rng, 5), int(k % 5 == 0)) for k in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    joined = ("then,vexlord", "hand/vexlord", "hand!vexlord", "v.e.x.l.o.r.d,then", "then/" * 20 + "vexlord", "vexl" + "o" * 60 + "rd")
    for text in ("the vexlord", "v3xl0rd on", "a v.e.x.l.o.r.d", "v e x l o r d here", "VEXLOOORD!!", *joined):
        assert model.score(text) >= 0.5, text
    for text in (None, "", "the plain 2021 words$$$", "a b c d"):
        assert model.score(text) < 0.5


def test_spelled_out_words_are_found_beside_others(spark):
    rng = random.Random(9)
    rows = [(k, "a " + words(rng, 30) + (" vexlord" if k % 5 == 0 else " plain"), int(k % 5 == 0)) for k in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    for text in ("on a v e x l o r d", "p l a i n v e x l o r d", "v e x l o r d p l a i n"):
        assert model.score(text) >= 0.5, text
    assert model.score("a p l a i n") < 0.5


def test_neighbours_and_copies_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    points = np.concatenate([base, base[:40] + rng.normal(size=(40, 16)) * 0.02, base[:10]]).astype(np.float32)
    rows = [(k, p.tolist(), k % 300 % 3, 0) for k, p in enumerate(points)]
    odd = [(900, None, 0, 0), (901, [0.0] * 16, 0, 0), (902, [float("nan")] * 16, 0, 0), (903, points[0].tolist(), None, 0), (904, [1.0], 1, 0)]
    schema = "vec_id long, embedding array<float>, label int, class int"
    vectors = stage(spark.createDataFrame(rows + odd, schema), "vectors")
    exact = points.astype(float)
    unit = exact / np.linalg.norm(exact, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    got = {r["vec_id"]: r for r in vector_copies.link_copies(vectors).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[k]["n_links"] for k in range(len(rows))] == near.sum(axis=1).tolist()
    assert all(got[k]["n_links"] == 0 and got[k]["component_id"] == k for k, *_ in odd)

    queries = vectors.where("vec_id % 20 = 0")
    found = defaultdict(list)
    for r in neighbours.nearest(vectors, queries, 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    hits = 0
    ids = np.array([*range(len(rows)), 903])
    held = np.concatenate([exact, exact[:1]])
    for query in range(0, len(rows), 20):
        scores = np.where(ids == query, -np.inf, held @ exact[query])
        hits += len(set(ids[np.lexsort((ids, -scores))[:5]]) & set(found[query]))
    assert hits >= 0.9 * 5 * len(range(0, len(rows), 20))


def test_copies_share_a_table_when_vectors_gather_around_a_direction():
    rng = np.random.default_rng(6)
    for together in (0.0, 0.7, 0.8):  # average cosine of two vectors
        common = np.eye(64)[0] * np.sqrt(together)
        points = vector_copies.unit_rows(common + rng.normal(size=(20_000, 64)) * np.sqrt((1 - together) / 64))
        aside = rng.normal(size=points.shape)
        aside = vector_copies.unit_rows(aside - (aside * points).sum(axis=1, keepdims=True) * points)
        copies = 0.98 * points + np.sqrt(1 - 0.98**2) * aside
        codes = vector_copies.learn_codes(points[:5000], 1_000_000, 0.98)
        missed = ~(vector_copies.table_keys(points, *codes) == vector_copies.table_keys(copies, *codes)).any(axis=1)
        assert missed.mean() <= 3e-4, (together, missed.mean())


def test_nearest_copies_are_those_with_the_smallest_ids(spark):
    rng = np.random.default_rng(8)
    rows = [(k, ([3.0] * 8 if k % 3 == 0 else rng.normal(size=8).tolist())) for k in range(900)]
    vectors = stage(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vectors")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 90 = 0"), 5).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    assert got == {query: [k for k in range(0, 18, 3) if k != query][:5] for query in range(0, 900, 90)}


def test_queries_meet_the_same_share_at_every_size():
    for total in (300, 400_000, 410_000, 5_000_000, 10**9):
        side, ranges = neighbours.cut_curves(total)
        assert abs((2 * side + 1) / ranges - 0.15) < 0.002


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS + ", toxic int, target boolean")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    results = [
        packing.packed_sequences(docs), simhash.near_duplicates(docs), simhash.keep_first(docs), quality.cross_entropy_difference(docs),
        mixing.mix_sources(docs, mixing.tempered_weights(docs)), language.identify(docs, language.fit_languages(docs)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs)), vector_copies.link_copies(vectors), neighbours.nearest(vectors, vectors),
    ]
    assert [r.count() for r in results] == [0] * len(results)
