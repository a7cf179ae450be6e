"""Fingerprints against exact comparison of word runs, on small invented texts."""

import hashlib
import random

import numpy as np

from fleetcube.llm import fingerprints

SCHEMA = "doc_id long, text string, n_chars string, next string"


def runs(text):
    words = text.lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def invented_texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(500)]
    return [" ".join(draw.choices(words, k=draw.choice([1, 3, 8, 60, 400, 2000]))) for _ in range(150)]


def test_likeness_is_near_the_share_of_common_runs():
    texts = invented_texts()
    draw = random.Random(2)
    others = [fingerprints.edited(t, draw.choice(texts)) for t in texts]
    found = fingerprints.likeness(fingerprints.fingerprints(texts), fingerprints.fingerprints(others))
    exact = np.array([len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a, b in zip(texts, others)])
    assert np.abs(found - exact).max() < 0.16 and abs((found - exact).mean()) < 0.01
    strange = fingerprints.likeness(fingerprints.fingerprints(texts[:-1]), fingerprints.fingerprints(texts[1:]))
    assert strange.max() < 0.1
    empty, word = fingerprints.fingerprints([None, " \n"]), fingerprints.fingerprints(["a", "A"])
    assert fingerprints.likeness(empty, empty[::-1]).tolist() == [1, 1]
    assert fingerprints.likeness(empty, word).tolist() == [0, 0]
    assert fingerprints.likeness(word[:1], word[1:]).tolist() == [1]


def compared(spark, texts, ids, parts):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts)], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        return fingerprints.compare_with_next(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_every_text_meets_the_next_one(spark):
    texts = [*invented_texts(), None, "", "漢字 ß é", "漢字 ß é"]
    ids = [*random.Random(1).sample(range(1000), len(texts) - 1), None]
    order = sorted(range(len(ids)), key=lambda k: -1 if ids[k] is None else ids[k], reverse=True)
    want = {}
    for k, j in zip(order, order[1:] + order[:1]):
        text = texts[k] or ""
        changed = text[:len(text) - len(text) // 3] + (texts[j] or "")[:len(text) // 3]
        want[ids[k]] = len(text), hashlib.sha256(changed.encode()).hexdigest()
    prints = {i: p.tobytes().hex() for i, p in zip(ids, fingerprints.fingerprints(texts))}
    for parts in (1, 40):
        found = compared(spark, texts, ids, parts)
        assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == want and len(found) == len(ids)
        assert all(r.fingerprint == prints[r.doc_id].replace("0" * 512, "") for r in found)


def test_small_and_repeated_tables(spark):
    assert compared(spark, [], [], 4) == []
    alone, = compared(spark, ["a b c d e f g h i"], [5], 4)
    assert alone.near_next == 1 and alone.n_chars == 17
    assert len(compared(spark, ["a b c"] * 7 + ["c"], [3] * 8, 4)) == 8
