"""Language identification of whole texts, also where the language changes.

Each word is scored for every language by its letter triples. The script of a
word's first letter narrows the languages it can be in to those seen with that
script. Viterbi's algorithm then labels the words of a document so that the sum
of scores, less a penalty for each change of language, is largest; runs of
equal labels are the document's language spans.

The model is two tables counted over all training documents with Spark: letter
triples hashed to 16 bits, and scripts. Its size depends only on the number of
languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workers import kept

UNDETERMINED = "und"
BITS = 16
SWITCH_PENALTY = 12.0
PIECE = 128
FEW = 32  # languages for which each piece of a long document is solved for every label it could begin with
BLOCK_CHARS = 2_000_000
LARGEST = 16_000_000  # scores that are held at a time, but for a single longer text

# First and last code points of the scripts told apart; letters elsewhere count as one more script.
SCRIPT_RANGES = [
    (0x0041, 0x024F), (0x0370, 0x03FF), (0x0400, 0x052F), (0x0530, 0x058F), (0x0590, 0x05FF), (0x0600, 0x077F),
    (0x0900, 0x097F), (0x0980, 0x09FF), (0x0E00, 0x0E7F), (0x10A0, 0x10FF), (0x1100, 0x11FF), (0x1E00, 0x1EFF),
    (0x1F00, 0x1FFF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xAC00, 0xD7AF), (0x20000, 0x323AF),
]
# Ranges that continue the script of an earlier one: more Latin, Greek, Hangul and Han.
SAME_SCRIPT = {11: 0, 12: 1, 15: 10, 16: 14}


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter, or 0 if it is none; and its script's number."""
    lower = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            small = char.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    scripts = np.full(0x110000, len(SCRIPT_RANGES), np.uint8)
    for k, (first, last) in enumerate(SCRIPT_RANGES):
        scripts[first:last + 1] = SAME_SCRIPT.get(k, k)
    return lower, scripts


@dataclass
class _Block:
    """The letters of consecutive documents: hashed triples, words, and where they are."""

    first: int
    starts: np.ndarray  # of documents, in code points of the block, and of its end
    triples: np.ndarray  # of each letter with its neighbours
    words: np.ndarray  # index of each word's first letter in ``triples``
    places: np.ndarray  # code point of each letter
    scripts: np.ndarray  # of each word's first letter
    documents: np.ndarray  # of each word


def _blocks(column: pa.Array, chars: int = BLOCK_CHARS):
    kept("plain text", dict)
    lower, scripts = _letters()
    column = column.fill_null("")
    ends = np.cumsum(pc.utf8_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    first = 0
    while first < len(column):
        base = ends[first - 1] if first else 0
        last = min(max(int(np.searchsorted(ends, base + chars, "right")), first + 1), len(column))
        text = "\n".join([*column.slice(first, last - first).to_pylist(), ""])
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = np.zeros(len(points) + 2, np.uint32)
        letters[1:-1] = lower[points]
        places = np.flatnonzero(letters[1:-1])
        triples = (letters[places] * np.uint32(0x9E3779B1) + letters[places + 1] * np.uint32(0x85EBCA77)
                   + letters[places + 2] * np.uint32(0xC2B2AE3D))
        triples = ((triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BITS)
        words = np.flatnonzero(letters[places] == 0)
        starts = np.concatenate([[0], ends[first:last] - base])
        yield _Block(first, starts, triples, words, places, scripts[points[places[words]]],
                     np.searchsorted(starts, places[words], "right") - 1)
        first = last


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # triple, language: log probability, less the mean of all languages
    allowed: np.ndarray  # script, language


def train(docs: DataFrame) -> LanguageModel:
    """Count the letter triples and scripts of each ``lang`` over all rows of ``docs`` with text and lang."""
    n_scripts = len(SCRIPT_RANGES) + 1

    def counted(batches):
        for batch in batches:
            for lang in batch.column(1).unique():
                own = batch.column(0).filter(pc.equal(batch.column(1), lang))
                counts = np.zeros((1 << BITS) + n_scripts, np.int64)
                for block in _blocks(own):
                    counts[:1 << BITS] += np.bincount(block.triples, minlength=1 << BITS)
                    counts[1 << BITS:] += np.bincount(block.scripts, minlength=n_scripts)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                    ["lang", "feature", "n"])

    rows = (docs.where("text is not null and lang is not null")
            .select(F.col("text").cast("string"), F.col("lang").cast("string"))
            .mapInArrow(counted, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
            .toArrow())
    languages = sorted(rows["lang"].unique().to_pylist())
    counts = np.zeros(((1 << BITS) + n_scripts, len(languages)))
    column = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[rows["feature"].to_numpy(), column] = rows["n"].to_numpy()
    triples, scripts = counts[:1 << BITS] + 0.1, counts[1 << BITS:]
    scores = np.log(triples / triples.sum(0))
    # A thousandth of a language's words: less is quotations and names.
    allowed = scripts >= np.maximum(1, scripts.sum(0) / 1000)
    return LanguageModel(languages, (scores - scores.mean(1, keepdims=True)).astype(np.float32) if languages
                         else scores.astype(np.float32), allowed)


def best_path(scores: np.ndarray, documents: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Label each word so that its document's scores, less ``penalty`` a change of label, are largest.

    ``scores`` has a row for each word; ``documents`` numbers their documents in
    ascending order. Documents are cut into pieces of ``PIECE`` words. With up to
    ``FEW`` labels, pieces are solved side by side for every label they could begin with,
    then chained; with more, the first pieces of all documents are solved, then the second ones, and so on.
    """
    n, k = scores.shape
    if not n:
        return np.empty(0, np.int64)
    new = np.flatnonzero(np.diff(documents, prepend=documents[0] - 1))
    lengths = np.diff(new, append=n)
    pieces = -(-lengths // PIECE)
    if pieces.sum() * PIECE * k > LARGEST and len(new) > 1:
        half = new[len(new) // 2]
        return np.concatenate([best_path(scores[:half], documents[:half], penalty),
                               best_path(scores[half:], documents[half:], penalty)])
    owner = np.repeat(np.arange(len(new)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    inside = np.arange(n) - np.repeat(new, lengths)
    piece = np.repeat(np.cumsum(pieces) - pieces, lengths) + inside // PIECE
    padded = np.zeros((PIECE, len(owner), k), np.float32)
    padded[inside % PIECE, piece] = scores

    # Only pieces that another one follows need to be known before the last pass.
    followed = np.flatnonzero(np.append(number[1:] > 0, False))
    through = np.zeros((len(owner), 0, 0), np.float32)
    if k <= FEW:
        through = np.where(np.eye(k, dtype=bool), 0, -np.inf).astype(np.float32)[None].repeat(len(followed), 0)
        for step in padded[:, followed]:
            through = np.maximum(through, through.max(2, keepdims=True) - penalty) + step[:, None, :]
    at = np.cumsum(np.append(number[1:] > 0, False)) - 1
    entry = np.zeros((len(owner), k), np.float32)
    order = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[order], np.arange(int(pieces.max()) + 1))
    leave = np.zeros((len(owner), k), np.float32)
    for i, j in zip(cuts, cuts[1:]):
        own = order[i:j]
        if i:
            entry[own] = leave[own - 1] - leave[own - 1].max(1, keepdims=True)
        own = own[np.isin(own, followed)]
        if k <= FEW:
            leave[own] = (entry[own][:, :, None] + through[at[own]]).max(1)
        elif len(own):
            value = entry[own]
            for step in padded[:, own]:
                value = np.maximum(value, value.max(1, keepdims=True) - penalty) + step
            leave[own] = value

    label_type = np.min_scalar_type(k - 1)
    came = np.empty(padded.shape, label_type)
    value, labels = entry, np.arange(k, dtype=label_type)
    for t, step in enumerate(padded):
        top = value.argmax(1)
        switched = value.max(1, keepdims=True) - penalty
        came[t] = np.where(value >= switched, labels, top[:, None])
        value = np.maximum(value, switched) + step
    label = np.broadcast_to(labels, value.shape)
    leave = value
    paths = np.empty(padded.shape, label_type)
    for t in range(PIECE - 1, -1, -1):
        paths[t] = label
        label = np.take_along_axis(came[t], label.astype(np.int64), 1)
    leaving = leave.argmax(1)
    for i, j in reversed(list(zip(cuts[1:], cuts[2:]))):
        own = order[i:j]
        leaving[own - 1] = label[own, leaving[own]]
    return paths[inside % PIECE, piece, leaving[piece]].astype(np.int64)


SPANS = "array<struct<start:int,end:int,lang:string>>"


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each row's main language, its share of the letters, and its language spans.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans`` (code points, end
    exclusive) for every row. Texts that are null or have no letter are ``und``
    with score 0. Letters in a script that no learned language uses get the label
    of what stands around them. Of languages with equal shares the first by name wins.
    Columns besides doc_id and text are not read.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        for batch in batches:
            names, shares, spans = [], [], []
            for found in _identified(batch.column(1), known.value):
                names.append(found[0])
                shares.append(found[1])
                spans.append(found[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id long, lang_pred string, score double, spans {SPANS}")


def _identified(column: pa.Array, model: LanguageModel):
    languages = model.languages
    for block in _blocks(column, min(BLOCK_CHARS, LARGEST // max(1, len(languages)))):
        n = len(block.starts) - 1
        if not len(block.words) or not languages:
            yield from [(UNDETERMINED, 0.0, [])] * n
            continue
        scores = np.add.reduceat(model.scores[block.triples], block.words, axis=0)
        allowed = model.allowed[block.scripts]
        scores = np.where(allowed, scores, scores.min(1, keepdims=True) - 20) * allowed.any(1)[:, None]
        labels = best_path(scores, block.documents)
        sizes = np.diff(block.words, append=len(block.triples))
        letters = np.bincount(block.documents * len(languages) + labels, sizes, n * len(languages))
        letters = letters.reshape(n, len(languages))
        main, total = letters.argmax(1), letters.sum(1)
        change = np.ones(len(labels), bool)
        change[1:] = (labels[1:] != labels[:-1]) | (block.documents[1:] != block.documents[:-1])
        begins = np.flatnonzero(change)
        lasts = np.append(begins[1:], len(labels)) - 1
        owners = block.documents[begins]
        base = block.starts[owners]
        starts = (block.places[block.words[begins]] - base).tolist()
        ends = (block.places[block.words[lasts] + sizes[lasts] - 1] + 1 - base).tolist()
        names = [languages[k] for k in labels[begins]]
        cuts = np.searchsorted(owners, np.arange(n + 1))
        for k in range(n):
            if total[k]:
                spans = [{"start": starts[j], "end": ends[j], "lang": names[j]} for j in range(cuts[k], cuts[k + 1])]
                yield languages[main[k]], float(letters[k, main[k]] / total[k]), spans
            else:
                yield UNDETERMINED, 0.0, []


def held_out(doc_id="doc_id"):
    """Whether a document is kept from training, to measure accuracy on it: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` of which one language covers at least the share ``least``, with all columns as they were.

    A model that has learned no language cannot tell texts apart, so every text with
    a letter stays. Rows are judged where they are read, so no text is shuffled.
    """
    if not model.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    known, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def rows(batches):
        for batch in batches:
            found = _identified(batch.column(text).cast(pa.string()), known.value)
            yield batch.filter(pa.array([lang != UNDETERMINED and score >= least for lang, score, _ in found], pa.bool_()))

    return docs.mapInArrow(rows, docs.schema)
