"""Quality rules for whole texts, ending with perplexity under a language model of the corpus.

Two modified Kneser-Ney models judge a text. That of word pairs, counted over all
documents, tells prose from words in no order, see ``word_pairs``. That of character
triples tells words from noise; it has a model for each language, which scores the
passages in that language. A text is rejected when either perplexity lies above its
language's upper band (noise), or that of its characters below the lower one
(repetition). Each band comes from how far the perplexities of the language's texts
spread on its side.
"""

from __future__ import annotations

from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import languages, word_pairs
from .languages import _letters
from .storage import stored
from .words import BLOCK_BYTES, SPACES, hash_spans, spans, text_blocks, windows, word_spans

CLASSES = 128
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Bytes of text judged at once. Each takes up to some hundred bytes of arrays, in every task.
JUDGED = 500_000
# How many standard deviations a text may lie from its language's median, and how many a quartile does.
BAND, QUARTILE = 4.0, 0.6745


@cache
def _classes() -> np.ndarray:
    """Characters as 128 classes: white space, letters a-z, digits, each ASCII sign, and 67 for all others."""
    points = np.where(_letters()[0] > 0, _letters()[0], np.arange(0x110000))
    classes = (61 + points % 67).astype(np.uint8)
    signs = iter(range(28, 61))
    for point in range(128):
        char = chr(point).lower()
        classes[point] = (0 if char <= " " else 1 + ord(char) - 97 if char.isalpha() else 27 if char.isdigit()
                          else next(signs))
    return classes


def _triples(column: pa.Array, piece_bytes: int = BLOCK_BYTES):
    """Triple codes of blocks of documents in pieces, and where each document begins in them."""
    for block in text_blocks(column):
        first, before = 0, np.zeros(2, np.int32)
        while first < len(block):
            last = int(np.searchsorted(block.offsets, block.offsets[first] + piece_bytes, "right")) - 1
            offsets = block.offsets[first:max(last, first + 1) + 1]
            data = block.data[offsets[0]:offsets[-1]]
            begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets - offsets[0]]
            text = np.frombuffer(bytes(data).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            classes = np.zeros(len(text) + 2, np.int32)
            classes[:2], classes[2:] = before, _classes()[text]
            yield classes[:-2] << 14 | classes[1:-1] << 7 | classes[2:], begins
            first, before = first + len(offsets) - 1, classes[-2:]


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 1, 2 and more."""
    n = [max(1, int((counts == k).sum())) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    off = [k + 1 - (k + 2) * y * n[k + 1] / n[k] if k else 1 - 2 * y * n[1] / n[0] for k in range(3)]
    return np.array([0, *(min(max(d, 0.05), k + 0.95) for k, d in enumerate(off))])


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the last character given those before, and the weight left to ``lower``."""
    off = _discounts(counts)[np.minimum(counts, 3).astype(int)]
    total = counts.sum(-1, keepdims=True)
    left = np.where(total > 0, off.sum(-1, keepdims=True) / np.maximum(total, 1), 1)
    return (counts - off) / np.maximum(total, 1) + left * lower, left


def kneser_ney(codes: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """The model of one language: sorted codes of seen triples with log probabilities, and what backs others."""
    full = np.zeros(CLASSES ** 3)
    full[codes] = counts
    full = full.reshape([CLASSES] * 3)
    pairs = (full > 0).sum(0).astype(float)
    singles = (pairs > 0).sum(0).astype(float)
    one, _ = _smoothed(singles, np.full(CLASSES, 1 / CLASSES))
    two, _ = _smoothed(pairs, one)
    three, left = _smoothed(full, two)
    order = np.sort(codes).astype(np.int32)
    logs = np.log(three.reshape(-1)[order])
    return {"codes": order, "logs": logs.astype(np.float32), "mean": logs @ full.reshape(-1)[order] / counts.sum(),
            "left": np.log(left[..., 0]).astype(np.float32), "pairs": np.log(two).astype(np.float32)}


def _table(model: dict[str, np.ndarray]) -> np.ndarray:
    """Log probability of every triple: the seen ones from the arrays, the others by backing off."""
    table = (model["left"][:, :, None] + model["pairs"][None]).reshape(-1)
    table[model["codes"]] = model["logs"]
    return table


def train(docs: DataFrame) -> dict[str, dict[str, np.ndarray]]:
    """A model for each ``lang`` of ``docs``, from all its rows; null is a language of its own, named ''."""
    def counted(batches):
        for batch in batches:
            for lang in batch.column(1).unique():
                for codes, _ in _triples(batch.column(0).filter(pc.equal(batch.column(1), lang))):
                    counts = np.bincount(codes, minlength=1)
                    seen = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                        ["lang", "code", "n"])

    rows = (docs.select(F.col("text").cast("string"), _lang()).mapInArrow(counted, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow())
    models = {}
    for lang in rows["lang"].unique().to_pylist():
        own = rows.filter(pc.equal(rows["lang"], lang))
        models[lang] = kneser_ney(own["code"].to_numpy(), own["n"].to_numpy())
    return models


def _lang():
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])[offsets[1:]] - np.concatenate([[0], np.cumsum(flags)])[offsets[:-1]]


def _repeated(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one anywhere in their document, and which have an earlier one."""
    order = np.lexsort((keys, documents))
    same = (keys[order][1:] == keys[order][:-1]) & (documents[order][1:] == documents[order][:-1])
    earlier, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def text_counts(column: pa.Array) -> np.ndarray:
    """Rows of: words, characters in words, symbols, repeated lines, words in repeated runs of three."""
    found = [np.empty((0, 5), np.int64)]
    for block in text_blocks(column, block_bytes=JUDGED):
        n, size = len(block), int(block.offsets[-1])
        data = block.data[:size]
        starts, ends, owner = word_spans(block)
        hashes = hash_spans(block.data, starts, ends)
        keys, first = windows(hashes, owner, 3)
        again, _ = _repeated(keys, owner[first])
        covered = np.zeros(len(starts), bool)
        for k in range(3):
            covered[first[again] + k] = True
        begin, end, line_owner = spans(block.data != 10, block.offsets)
        with_word = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
        begin, end, line_owner = begin[with_word], end[with_word], line_owner[with_word]
        _, copies = _repeated(hash_spans(block.data, begin, end), line_owner)
        found.append(np.stack([
            np.bincount(owner, minlength=n), _sums(~SPACES[data] & ((data & 0xC0) != 0x80), block.offsets),
            _sums(SYMBOLS[data], block.offsets), np.bincount(line_owner[copies], minlength=n),
            np.bincount(owner[covered], minlength=n)], 1))
    return np.concatenate(found)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _passages(found: list[tuple], own: list[str], begins: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The language of each character as an index into a list: that of its passage, or ``own`` in texts without any."""
    names, starts, at = {}, [], []
    for (_, _, spans), lang, begin in zip(found, own, begins.tolist()):
        at.append(names.setdefault(spans[0]["lang"] if spans else lang, len(names)))
        starts.append(begin)
        for span in spans[1:]:
            at.append(names.setdefault(span["lang"], len(names)))
            starts.append(begin + span["start"])
    return np.repeat(np.array(at, np.int32), np.diff(starts, append=begins[-1])), list(names)


def judge(docs: DataFrame) -> DataFrame:
    """Counts, perplexities and verdict of every row of ``docs``, by models of its own words and languages.

    ``base_failed`` texts have fewer than 50 words or over half their words in
    repeated runs of three; others are ``kept`` within their language's bands. Bands
    are set for what a text's characters and word pairs differ from the mean of their
    languages, times the root of their number, as chance differences shrink with it.
    ``perplexity`` is that of a word after the one before it, ``char_perplexity`` that of a character.
    Null text has no words; a null lang is judged among its like. Repeated rows are judged alike. Columns besides
    doc_id, text and lang are not read. ``docs`` must give the same rows in the same order when read again,
    as written tables do.
    """
    texts = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), _lang())
    known = docs.sparkSession.sparkContext.broadcast((train(docs), languages.train(docs)))
    tables = {}

    def describe(batch):
        models, spoken = known.value
        langs = batch.column(2).to_pylist()
        logs, means = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
        chars = np.zeros(batch.num_rows, np.int64)
        found = languages._identified(batch.column(0), spoken)
        at = 0
        for codes, begins in _triples(batch.column(0), JUDGED):
            here = slice(at, at + len(begins) - 1)
            at = here.stop
            passage, names = _passages(list(islice(found, len(begins) - 1)), langs[here], begins)
            score, mean = np.zeros(len(codes)), np.zeros(len(names))
            for k, lang in enumerate(names):
                own = np.flatnonzero(passage == k)
                if not len(own):  # a language may have no text at all, and then has no model
                    continue
                if lang not in tables:
                    if len(tables) >= 8:
                        tables.clear()
                    tables[lang] = _table(models[lang])
                score[own], mean[k] = tables[lang][codes[own]], models[lang]["mean"]
            logs[here], means[here] = (np.diff(np.concatenate([[0], np.cumsum(x)])[begins])
                                       for x in (score, mean[passage]))
            chars[here] = np.diff(begins)
        counts = text_counts(batch.column(0))
        return pa.RecordBatch.from_arrays(
            [batch.column(1), batch.column(2), *(pa.array(counts[:, k]) for k in range(5)),
             pa.array(-logs / np.maximum(chars, 1)), pa.array((means - logs) / np.sqrt(np.maximum(chars, 1)))],
            ["doc_id", "lang", *COUNTS, "log_perplexity", "excess"])

    fields = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", log_perplexity double, excess double"
    scored = stored(word_pairs.score(texts, word_pairs.learn(texts.select("text")), describe, fields), "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = scored.where(~failed).groupBy("lang").agg((F.sum("logs") / F.sum("n_pairs")).alias("usual"))
    # A row for each language, as in the models.
    scored = scored.join(F.broadcast(usual), "lang", "left").withColumn(
        "pair_excess", (F.col("usual") * F.col("n_pairs") - F.col("logs")) / F.sqrt(F.greatest("n_pairs", F.lit(1))))
    # Copies count once, so that many of one text do not narrow the bands.
    measures = ["excess", "pair_excess"]
    quartiles = scored.where(~failed).select("lang", *measures).distinct().groupBy("lang").agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"{c}_quartiles") for c in measures))

    def within(measure, sides):
        low, middle, high = (F.col(f"{measure}_quartiles")[k] for k in range(3))
        above = F.col(measure) >= middle - BAND / QUARTILE * (middle - low)
        return (F.col(measure) <= middle + BAND / QUARTILE * (high - middle)) & (above if sides == 2 else F.lit(True))

    # Pairs that are all too usual mark a copy of other texts, which may be a good one.
    kept = ~failed & F.coalesce(within("excess", 2) & within("pair_excess", 1), F.lit(False))
    return scored.join(F.broadcast(quartiles), "lang", "left").select(
        "doc_id", *COUNTS, failed.alias("base_failed"), kept.alias("kept"),
        F.exp(-F.col("logs") / F.greatest("n_pairs", F.lit(1))).alias("perplexity"),
        F.exp("log_perplexity").alias("char_perplexity"))


def document_quality(spark, folder: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
