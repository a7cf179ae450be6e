"""Corpus operators against plain computations on small invented texts, with odd rows among them."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetcube.llm import (exact_copies, languages, licences, mixing, packing, personal_data, quality,
                           sections, token_files)
from fleetcube.llm.storage import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, row string"


def invented_texts() -> list[str | None]:
    """Made-up texts: word salad with near copies, a long text, and texts that are null, empty or hardly words."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 120, 300]))) for _ in range(60)]
    for text in texts[:20]:
        copy = text.split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return [*texts, *texts[:5], None, "", " \n\t", "a", "A", "two  spaces\n\n and lines. ", "ß é 漢字 " * 5,
            " ".join(draw.choices(words, k=9000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 7 else None, "x") for k, t in enumerate(invented_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text, width):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_exact_copies(docs, empty):
    rows = docs.collect()
    groups = defaultdict(list)
    for r in rows:
        content = (r.text or "").encode().translate(None, b" \t\n\v\f\r")
        groups[content].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    found = exact_copies.copy_groups(docs, table_bytes=20_000).collect()
    assert len(found) == len(rows)
    assert sum(r.kept for r in found) == len(groups)
    best = {hashlib.sha256(c).hexdigest(): (min(g)[2], len(g)) for c, g in groups.items()}
    assert all(best[r.text_sha256] == (r.keep_id, r.group_size) for r in found)
    assert exact_copies.copy_groups(empty).count() == 0


def test_packing_round_trip(docs, empty):
    encode = Tokenizer.from_file(tokenizer("word_bpe_49k.json")).encode
    found = packing.pack(docs, tokenizer("word_bpe_49k.json"), length=256).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        texts[r.row, r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = sorted(np.array(encode(r.text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
                  for r in docs.collect())
    assert sorted(b"".join(ids for _, ids in sorted(parts)) for parts in texts.values()) == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_token_files_round_trip(spark, docs):
    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode
    path = new_folder(spark, "test")
    token_files.write_token_files(docs, path, tokenizer("byte_bpe_50k.json"), 2)
    found = sorted(token_files.token_index(spark, path).collect(), key=lambda r: r.start)
    at = 0
    texts = defaultdict(set)
    for r in docs.collect():
        texts[r.doc_id].add(zlib.crc32(np.array(encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")))
    for r in found:
        assert r.start == at and r.ids_crc32 in texts[r.doc_id]
        at += r.n_tokens
    assert len(found) == docs.count()


def test_section_tokens_add_up(docs):
    encode = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")).encode
    total = sections.section_tokens(docs, tokenizer("byte_bpe_50k.json")).groupBy().sum("n_tokens").first()[0]
    assert total == sum(len(encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())


def test_best_path_reaches_the_largest_sum():
    draw = np.random.default_rng(1)
    for n, k in [(1, 3), (127, 3), (128, 3), (129, 3), (400, 3), (1, 300), (128, 300), (700, 300)]:
        scores = draw.normal(size=(n, k)).astype(np.float32) * 5
        path = languages.best_path(scores, np.zeros(n, int), 6.0)
        best = np.zeros(k)
        for step in scores:
            best = np.maximum(best, best.max() - 6) + step
        assert abs(scores[np.arange(n), path].sum() - 6 * (np.diff(path) != 0).sum() - best.max()) < 1e-2


def test_languages_of_held_out_documents(spark, data_root):
    found = languages.document_languages(spark, f"{data_root}/sf0.01").where("held_out").toPandas()
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang").toPandas()
    both = found.merge(labels, on="doc_id")
    assert (both["lang"] == both["lang_pred"]).mean() > 0.97


def test_quality_bands_tell_labelled_texts_apart(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    # Made-up mixed texts: a good English one, then a good French one.
    good = table.join(labels.where("quality = 1"), "doc_id").where("length(text) between 600 and 3000").orderBy("doc_id")
    pairs = zip(*(good.where(f"lang = '{lang}'").limit(40).collect() for lang in ("en", "fr")))
    mixed = spark.createDataFrame([(-1 - k, f"{a.text}\n{b.text}", "en") for k, (a, b) in enumerate(pairs)], table.schema)
    found = quality.judge(table.union(mixed)).where("not base_failed").select("doc_id", "kept")
    kept = found.join(labels, "doc_id").groupBy("quality").agg({"kept": "count_if", "*": "count"}).collect()
    share = {r.quality: r["count_if(kept)"] / r["count(1)"] for r in kept}
    assert share[1] > 0.99 and share[0] < 0.6
    assert found.where("doc_id < 0 and kept").count() >= 38


def test_hundreds_of_languages(spark):
    # Made-up languages: each has words of its own two letters.
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = [(k, " ".join([letters[k // 26] + letters[k % 26] * 3] * 30), f"lang{k:03}", None, None) for k in range(300)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = languages.identify(docs, languages.train(docs)).collect()
    assert all(r.lang_pred == f"lang{r.doc_id:03}" for r in found) and len(found) == 300


def test_quality_of_languages_without_text(spark):
    text = "The quick brown fox jumps over the lazy dog. "
    rows = [(1, text * 3, "en", None, None), (2, None, "fr", None, None), (3, "", None, None, None)]
    found = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_words) for r in found) == [(1, 27), (2, 0), (3, 0)]


def test_texts_without_any_language_label_stay(spark, docs):
    path = new_folder(spark, "test")
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(path)
    table = spark.read.parquet(path)
    left = languages.keep_identified(table, languages.train(table)).collect()
    assert len(left) == sum(any(map(str.isalpha, r.text or "")) for r in docs.collect()) > 0


def test_other_operators_take_odd_rows(docs, empty):
    for scan in (licences.scan, personal_data.find, quality.judge):
        assert scan(docs).count() == docs.count()
        assert scan(empty).count() == 0
    assert languages.identify(docs, languages.train(docs)).where("lang_pred = 'und'").count() == 3
    assert mixing.mix_sources(docs).columns == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_personal_data_without_a_fixed_form(spark, data_root):
    # All names, numbers and credentials here are made up for the test.
    cases = [
        ("The password: hunter2 works.", "secret", "hunter2"), ('passphrase = "correct horse staple"', "secret",
                                                                "correct horse staple"),
        ("passphrase: correct horse staple", "secret", "correct horse staple"),
        ("Please contact Alice Johnson today.", "name", "Alice Johnson"), ("I saw Dr. Miller.", "name", "Miller"),
        ("She lives at 12 Baker Street now.", "address", "12 Baker Street"),
        ("Er wohnt in Hauptstraße 7, 10115 Berlin.", "address", "Hauptstraße 7"),
        ("My account number is 1234 5678 9012.", "account", "1234 5678 9012"),
        ("IBAN GB29 NWBK 6016 1331 9268 19", "account", "GB29 NWBK 6016 1331 9268 19"),
    ]
    plain = ["The key to success is work.", "Note: the door is open.", "We flew to New York in May 12 years ago."]
    made_up = [(-1 - k, text) for k, text in enumerate([*(c[0] for c in cases), *plain])]
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    rows = personal_data.find(table.union(spark.createDataFrame(made_up, table.schema))).where("doc_id < 0").collect()
    found = {r.doc_id: [(k, made_up[-1 - r.doc_id][1][int(a):int(b)]) for k, a, b in (
        x.split(":") for x in r.spans.split(",") if x)] for r in rows}
    assert [c[1:] in found[-1 - k] for k, c in enumerate(cases)] == [True] * len(cases), found
    assert [found[-1 - len(cases) - k] for k in range(len(plain))] == [[]] * len(plain)


def test_licence_expressions():
    assert licences.evaluate("MIT OR Apache-2.0 AND GPL-2.0 WITH X") == [
        frozenset({"mit"}), frozenset({"apache-2.0", "gpl-2.0 with x"})]
    assert licences.evaluate("(MIT OR BSD) AND X") == [frozenset({"mit", "x"}), frozenset({"bsd", "x"})]
    assert [licences.evaluate(x) for x in ("", "MIT OR", "(MIT", "MIT)", "OR MIT")] == [None] * 5


def test_licence_names_in_common_lines():
    automaton = licences._automaton()
    lines = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Licensed under CC BY 4.0.": "cc-by", "CC-BY-SA": "cc-by-sa",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd", "Released under CC0 1.0": "cc0",
        "BSD 3-Clause License": "bsd", "The 2-clause BSD licence": "bsd", "ISC License": "isc",
        "Eclipse Public License - v 2.0": "epl", "This is free and unencumbered software released into the public "
        "domain.": "unlicense", "Released under the MIT Licence": "mit", "Released under the MIT License": "mit",
        "GNU Lesser General Public License": "gpl,lgpl", "I will cc by mail, unlicensed.": "",
    }
    assert {line: licences.scan_text(line, automaton)[5] for line in lines} == lines
    assert licences.scan_text("Licensed under CC BY-NC 4.0.", automaton)[6] == 0.5


def test_inverse_poisson_has_its_mean():
    numbers = (np.arange(20_000) + 0.5) / 20_000
    for mean in (0.3, 2.0, 900.0):
        assert abs(mixing.inverse_poisson(numbers, np.full(20_000, mean)).mean() - mean) < 0.01 * mean + 0.001


def test_quality_reads_large_blocks_in_pieces():
    texts = pa.array(["Ça va? ", None, "", "a" * 700_000, *["Buses run late on rainy days. "] * 60_000])
    whole, pieces = list(quality._triples(texts)), list(quality._triples(texts, quality.JUDGED))
    assert max(len(codes) for codes, _ in pieces) <= 700_000 < max(len(codes) for codes, _ in whole)
    assert (np.concatenate([c for c, _ in pieces]) == np.concatenate([c for c, _ in whole])).all()
    assert sum(len(begins) - 1 for _, begins in pieces) == len(texts)
