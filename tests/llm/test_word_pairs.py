"""The word-pair model against plain counting, and what it tells apart."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetcube.llm import word_pairs
from fleetcube.llm.storage import stored

SCHEMA = "text string, doc_id long"


def scored(docs):
    def describe(batch):
        return pa.RecordBatch.from_arrays([batch.column(1)], ["doc_id"])

    found = word_pairs.score(docs, word_pairs.learn(docs.select("text")), describe, "doc_id long").collect()
    return {r.doc_id: (r.n_pairs, r.logs) for r in found}


def plainly(texts):
    """Each text's pairs and log probability, counted pair by pair."""
    pairs = [Counter(zip(w, w[1:])) for w in (re.findall(r"[^\x20\x09-\x0D]+", t.lower()) for t in texts)]
    every = sum(pairs, Counter())
    have = Counter(every.values())
    off = word_pairs.discounts([have[k] for k in (1, 2, 3, 4)])
    total, spared, before = Counter(), Counter(), Counter()
    for (a, b), n in every.items():
        total[a] += n
        spared[a] += off[min(n, 3)]
        before[b] += 1
    result = []
    for own in pairs:
        logs = 0.0
        for (a, b), n in own.items():
            left = every[a, b] - n
            follows = (before[b] - (left == 0) + 0.5) / (len(every) + 0.5 * word_pairs.WORDS)
            if total[a] > n:
                chance = (left - off[min(left, 3)] + spared[a] * follows) / max(total[a] - n + off[1] * (left == 0), 1)
            else:
                chance = follows
            logs += n * math.log(min(chance, 1))
        result.append((sum(own.values()), logs))
    return result


@pytest.mark.parametrize("part_words, common", [(150, 0), (150, 20), (word_pairs.PART_WORDS, word_pairs.COMMON)])
def test_equals_plain_counting(spark, monkeypatch, part_words, common):
    # Many parts, of which frequent pairs make some so large that several tasks answer for them.
    monkeypatch.setattr(word_pairs, "PART_WORDS", part_words)
    monkeypatch.setattr(word_pairs, "COMMON", common)
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(draw.choices(words, [1 / (k + 1) for k in range(60)], k=draw.randint(0, 90))) for _ in range(80)]
    texts += ["of the " * 700, "", "one", "A a\tA\n a", texts[0], texts[0]]
    rows = [*((t, k) for k, t in enumerate(texts)), (None, len(texts))]
    found = scored(stored(spark.createDataFrame(rows, SCHEMA).repartition(3), "test"))
    assert len(found) == len(rows)
    for k, (n, logs) in enumerate([*plainly(texts), (0, 0.0)]):
        assert found[k][0] == n and found[k][1] == pytest.approx(logs, rel=1e-5, abs=1e-6)


def test_no_rows(spark):
    assert scored(spark.createDataFrame([], SCHEMA)) == {}


def test_words_in_no_order_score_worse(spark, data_root):
    texts = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("length(text) > 600").select("text", "doc_id")
    # Made-up noise: one in twenty of these texts again with its words in another order.
    mixed = texts.where("doc_id % 20 = 0").select(F.array_join(F.shuffle(F.split("text", " "), F.lit(5)), " ").alias("text"), -1 - F.col("doc_id"))
    found = scored(stored(texts.union(mixed), "test"))
    worse = [found[-1 - k][1] / found[-1 - k][0] < logs / n for k, (n, logs) in found.items()
             if -1 - k in found and k >= 0]
    assert len(worse) > 100 and sum(worse) > 0.98 * len(worse)
