"""Which tokens of two tokenizers stand for the same stretch of text.

One tokenizer is byte-level, the other a sentencepiece model with byte fallback.
Both tell which characters a token comes from. That is enough to cut a
text, except where a character takes several tokens; there the
bytes that the tokens decode to set the cuts. Bytes after which tokens of
both end divide the text into groups, and every token of one tokenizer is linked
to all tokens of the other in its group.

Neither tokenizer has tokens across a single space between words, so groups end
there. Texts are taken apart at such spaces, and each part is encoded and aligned once.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored
from .tokens import tokenizer_file

ID_BITS = 20  # of a token id in the number of an id pair
BLOCK_CHARS = 2_000_000
JOINED_CHARS = 100_000  # of parts that are encoded in one go
REMEMBERED_CHARS = 20_000_000  # of parts and what is kept about them, for each Python process
WIDEST = 4_000_000  # id pairs whose counts every task gets, 12 bytes each
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive slices, given where each begins and where the last one ends."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start``, ``start + 1`` and so on of slices of the given sizes."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns the parts of texts and remembers them by number."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=pieces)
        # Byte-level tokens spell a byte as the character of that number; bytes that do not print follow from 256 on.
        printing = set(ByteLevel.alphabet())
        spelled = {chr(b): b for b in range(256) if chr(b) in printing}
        spelled |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if chr(b) not in printing)}
        self.first_bytes = [bytes(spelled[c] for c in self.first.id_to_token(k)) for k in range(self.first.get_vocab_size())]
        size = self.second.vocab_size()
        self.is_byte = np.array([self.second.is_byte(k) for k in range(size)])
        self.second_bytes = [bytes([int(p[3:5], 16)]) if b else p.replace("\u2581", " ").encode()
                             for p, b in zip(map(self.second.id_to_piece, range(size)), self.is_byte)]
        self.first_sizes, self.second_sizes = (np.array(list(map(len, x))) for x in (self.first_bytes, self.second_bytes))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[str] = []  # of each part, as text
        self.counts = np.empty((0, 5), np.int64)  # tokens of both, groups, links, and whether bytes are lost
        self.starts = np.zeros(1, np.int64)  # of each part's id pairs
        self.pairs, self.times = np.empty(0, np.int64), np.empty(0, np.int64)
        self.chars = 0

    def learn(self, parts: list[str]) -> None:
        """Align parts that are not known yet."""
        new = [p for p in dict.fromkeys(parts) if p not in self.numbers]
        # Parts with white space at an end only open or close a text; they can't be joined by spaces.
        joined, size, results = [], 0, []
        for part in new:
            if not part or part[0].isspace() or part[-1].isspace():
                results.append(self._aligned([part]))
            else:
                joined.append(part)
                size += len(part)
                continue
            self.numbers[part] = len(self.numbers)
        while joined:
            taken, size = 0, 0
            while taken < len(joined) and size < JOINED_CHARS:
                size += len(joined[taken])
                taken += 1
            results.append(self._aligned(joined[:taken]))
            self.numbers.update(zip(joined[:taken], range(len(self.numbers), len(self.numbers) + taken)))
            joined = joined[taken:]
        for texts, *_ in results:
            self.groups += texts
        self.counts = np.concatenate([self.counts, *(r[1] for r in results)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(
            np.concatenate([np.empty(0, np.int64), *(r[2] for r in results)]))])
        self.pairs = np.concatenate([self.pairs, *(r[3] for r in results)])
        self.times = np.concatenate([self.times, *(r[4] for r in results)])
        self.chars += sum(map(len, new)) + 40 * len(new)

    def _tokens(self, text: str) -> tuple | None:
        """Ids and ends in bytes of both tokenizers' tokens of a space and ``text``; None if bytes are lost."""
        text_bytes = (" " + text).encode()
        own = self.first.encode(" " + text, add_special_tokens=False)
        ids = np.array(own.ids, np.int64)
        if b"".join(map(self.first_bytes.__getitem__, own.ids)) != text_bytes:
            return None
        at = np.append(np.flatnonzero((np.frombuffer(text_bytes, np.uint8) & 0xC0) != 0x80), len(text_bytes))
        spans = np.fromiter(chain.from_iterable(own.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        ends = at[spans[:, 1]]
        # Where the next token begins within this one's last character, its bytes tell where this one ends.
        shared = np.flatnonzero(spans[1:, 0] < spans[:-1, 1])
        ends[shared] = np.cumsum(self.first_sizes[ids])[shared]

        pieces = self.second.encode(text, return_type="proto").pieces
        found = np.array([x for piece in pieces for x in (piece.id, piece.end)], np.int64).reshape(-1, 2)
        other = found[:, 0]
        if b"".join(map(self.second_bytes.__getitem__, other.tolist())) != text_bytes:
            return None
        # Spans are in bytes, without the space put before the text.
        other_ends = found[:, 1] + 1
        single = np.flatnonzero(self.is_byte[other])
        other_ends[single] = np.cumsum(self.second_sizes[other])[single]
        return ids, ends, other, other_ends

    def _aligned(self, parts: list[str]) -> tuple:
        """For each part its groups as text, its counts and how many id pairs it has; then the pairs and their times."""
        tokens = self._tokens(" ".join(parts))
        if tokens is None:
            if len(parts) == 1:
                return [""], np.array([[0, 0, 0, 0, 1]]), np.zeros(1, np.int64), self.pairs[:0], self.times[:0]
            found = [self._aligned([p]) for p in parts]
            return sum((f[0] for f in found), []), *(np.concatenate([f[k] for f in found]) for k in range(1, 5))
        a, a_ends, b, b_ends = tokens
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        part_ends = np.cumsum([len(p.encode()) + 1 for p in parts])
        part = np.searchsorted(part_ends, cuts)
        group = np.concatenate([np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)])

        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(group * 2 + side, kind="stable")
        # A comma within a tokenizer's ids, a bar between both, a semicolon between groups, a line break between parts.
        place = np.stack([part[group], group, side], 1)[order]
        change = np.argmax(np.append(place[1:] != place[:-1], [[True, True, True]], 0), 1)
        same = np.append((place[1:] == place[:-1]).all(1), False)
        marks = np.where(same, 3, change)
        ids = np.concatenate([a, b])
        text = "".join(chain.from_iterable(zip(map(str, ids[order].tolist()), map("\n;|,".__getitem__, marks.tolist()))))

        n = len(parts)
        n_a, n_b = (np.bincount(group[side == k], minlength=len(cuts)) for k in (0, 1))
        counts = np.stack([*(np.bincount(part, x, n) for x in (n_a, n_b, np.ones(len(cuts)), n_a * n_b)),
                           np.zeros(n)], 1).astype(np.int64)
        # Equal ids of a group count together, so a long run of one character makes few pairs.
        keys, times = np.unique(group << ID_BITS | ids | side << 62, return_counts=True)
        split = np.searchsorted(keys, 1 << 62)
        (a_keys, b_keys), (a_times, b_times) = np.split(keys, [split]), np.split(times, [split])
        a_group, b_group = a_keys >> ID_BITS, (b_keys ^ 1 << 62) >> ID_BITS
        begin = np.searchsorted(b_group, a_group)
        sizes = np.searchsorted(b_group, a_group, "right") - begin
        left, right = np.repeat(np.arange(len(a_keys)), sizes), _expand(begin, sizes)
        low = (1 << ID_BITS) - 1
        owner, pairs, times = _added(part[a_group[left]], (a_keys[left] & low) << ID_BITS | b_keys[right] & low,
                                     a_times[left] * b_times[right])
        return text.split("\n")[:-1], counts, np.bincount(owner, minlength=n), pairs, times


def _added(owners: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up ``times`` for equal owner and pair; both come back in ascending order."""
    keys = owners.astype(np.int64) << 2 * ID_BITS | pairs
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.add.reduceat(times[order], first) if len(first) else times
    return keys[first] >> 2 * ID_BITS, keys[first] & (1 << 2 * ID_BITS) - 1, times


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"


def _blocks(texts: list[str | None]):
    """Slices of a list that hold about ``BLOCK_CHARS`` characters."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield slice(first, k + 1)
            first, size = k + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def align(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """Token groups of every row: the columns of ``ALIGNED``, and its distinct id pairs with how often each is linked.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``, or is its SHA-256 with ``digest``. Texts that are null,
    empty, or changed by a tokenizer have no tokens: counts are 0 and ``groups`` is empty.
    ``row`` numbers the rows. Repeated rows are all returned; other columns are not read.
    """
    def rows(batches):
        aligner, number = Aligner(byte_level, pieces), TaskContext.get().partitionId() << 33
        for batch in batches:
            for block in _blocks(texts := batch.column(1).to_pylist()):
                own = texts[block]
                found = _aligned_texts(aligner, own, digest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + len(own))), batch.column(0)[block], *found],
                    ["row", *(c.split()[0] for c in ALIGNED.split(", ")), "pairs", "times"])
                number += len(own)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, f"row long, {ALIGNED}, pairs binary, times binary")


def _aligned_texts(aligner: Aligner, texts: list[str | None], digest: bool) -> list[pa.Array]:
    if aligner.chars > REMEMBERED_CHARS:
        aligner.forget()
    parts = [_BETWEEN.split(text) if text else [] for text in texts]
    aligner.learn(list(chain.from_iterable(parts)))
    sizes = np.array([len(p) for p in parts])
    used = np.fromiter(map(aligner.numbers.__getitem__, chain.from_iterable(parts)), np.int64, int(sizes.sum()))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    counts = np.stack([_sums(aligner.counts[used, k], ends) for k in range(5)], 1)
    whole = counts[:, 4] == 0
    counts[~whole] = 0
    groups = []
    for own, i, j in zip(whole.tolist(), ends.tolist(), ends[1:].tolist()):
        text = ";".join([aligner.groups[k] for k in used[i:j].tolist()]) if own else ""
        groups.append(hashlib.sha256(text.encode()).hexdigest() if digest and text else text)

    # The pairs of each part count as often as the part occurs.
    owner, part, often = _added(np.repeat(np.arange(len(texts)), sizes), used, np.ones(len(used), np.int64))
    part = part[whole[owner]], often[whole[owner]], owner[whole[owner]]
    many = aligner.starts[part[0] + 1] - aligner.starts[part[0]]
    at = _expand(aligner.starts[part[0]], many)
    owner, pairs, times = _added(np.repeat(part[2], many), aligner.pairs[at], aligner.times[at] * np.repeat(part[1], many))
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).tolist()
    return [*(pa.array(counts[:, k]) for k in range(4)), pa.array(groups, pa.string()),
            *(pa.array([x[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary()) for x in (pairs, times))]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each id pair is linked: ``(pair, n, best)``.

    ``best`` tells whether no other pair with the same first id is in more rows.
    """
    def counted(batches):
        for batch in batches:
            found = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["pair", "n"])

    counts = aligned.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    # As many rows for each first id as the second tokenizer has ids.
    same = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("n") == F.max("n").over(same))


def score(aligned: DataFrame, counts: DataFrame, widest: int = WIDEST) -> DataFrame:
    """Add to stored ``aligned`` rows how many of their links are ``best``, and the sum of their counts.

    Common pairs are looked up in a table of at most ``widest`` pairs that every task
    gets. Where there are more, the rare ones are joined; being rare, none of them is a hot key.
    """
    spark = aligned.sparkSession
    # Pairs by the power of two of their count: at most 64 rows.
    sizes = dict(counts.groupBy(F.length(F.bin("n")).alias("bits")).count().collect())
    least, total = 65, 0
    while least > 1 and total + sizes.get(least - 1, 0) <= widest:
        least -= 1
        total += sizes.get(least, 0)
    common = F.length(F.bin("n")) >= least
    head = counts.where(common).select("pair", "n", "best").toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("pair", "n", "best")))

    def rows(batches):
        keys, n, best = known.value
        for batch in batches:
            pairs, times = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.int64) for k in (6, 7))
            sizes = np.array([len(x.as_py()) // 8 for x in batch.column(6)], np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
            met = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            value, top = (np.where(met, x[at], 0) if len(keys) else np.zeros(len(pairs), np.int64) for x in (n, best))
            rest = pa.StructArray.from_arrays([pa.array(pairs[~met]), pa.array(times[~met])], ["pair", "times"])
            cuts = np.concatenate([[0], np.cumsum(~met)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(6)), batch.column(8), pa.array(_sums(top * times, ends)),
                 pa.array(_sums(value * times, ends)), pa.ListArray.from_arrays(pa.array(cuts), rest)],
                [*names, "row", "n_best", "count_sum", "rest"])

    names = [c.split()[0] for c in ALIGNED.split(", ")]
    scored = aligned.select(*names, "pairs", "times", "row").mapInArrow(
        rows, f"{ALIGNED}, row long, n_best long, count_sum long, rest array<struct<pair:long,times:long>>")
    if least > 1:
        scored = stored(scored, "scored-links")
        rare = (scored.select("row", F.inline("rest")).join(counts.where(~common), "pair").groupBy("row")
                .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
                     F.sum(F.col("times") * F.col("n")).alias("more_sum")))
        scored = (scored.join(rare, "row", "left")
                  .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
                  .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_sum", F.lit(0))))
    return scored.select(*names[:-1], "n_best", "count_sum", "groups")


def align_and_score(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False, widest: int = WIDEST) -> DataFrame:
    """Token groups of every row, and how common its links are in all rows of ``docs``."""
    aligned = stored(align(docs, byte_level, pieces, digest), "token-groups")
    return score(aligned, stored(pair_counts(aligned), "token-pairs"), widest)


def document_alignment(spark, folder: str) -> DataFrame:
    """Links between the tokens of a byte-level and a sentencepiece tokenizer in all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = align_and_score(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
