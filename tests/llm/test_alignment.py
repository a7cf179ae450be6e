"""Aligned tokens against a plain computation over whole texts."""

import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetcube.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_a string, row string"
ODD = [
    None, "", " ", "a", "  two  spaces ", "\n\nlines \n and\ttabs\n", "漢字とかな 한국어 ไทย", "naïve café — “quotes”",
    "emoji 😀👩‍👩‍👧 in text", "zero \x00 byte", "a ▁ b", "▁", "<|endoftext|> </s> <0x41>", "=" * 300 + " " * 70 + "=" * 65,
    "no break   wide", "it's  they'll don 't", "ﬁ ligature ½ Å ́", "1234567 89 1,000.00", "x" * 500, "a a a a b b",
]


def plain(text, byte_level, pieces):
    """Groups of one text, from the bytes of its tokens."""
    whole = (" " + text).encode()
    spelling = {c: b for b, c in enumerate(alphabet())}
    a = [(k, bytes(spelling[c] for c in byte_level.id_to_token(k)))
         for k in byte_level.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
          else pieces.id_to_piece(k).replace("▁", " ").encode()) for k in pieces.encode(text)]
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return []
    ends = []
    for side in (a, b):
        at, own = 0, {}
        for k, t in side:
            at += len(t)
            own[at] = k
        ends.append(own)
    groups, now = [], ([], [])
    for at in sorted({*ends[0], *ends[1]}):
        for side in (0, 1):
            if at in ends[side]:
                now[side].append(ends[side][at])
        if at in ends[0] and at in ends[1]:
            groups.append(now)
            now = ([], [])
    return groups


def alphabet():
    """The characters that stand for the bytes 0 to 255 in byte-level tokens."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@pytest.mark.parametrize("widest", [alignment.WIDEST, 300, 0])
def test_groups_and_links(spark, data_root, widest):
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").limit(60)
    texts = [*ODD, *(r.text for r in table.collect()), "a a a a b b"]
    byte_level, pieces = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True
    groups = [plain(t or "", byte_level, pieces) for t in texts]
    links = [Counter((a, b) for own in g for a in own[0] for b in own[1]) for g in groups]
    counts = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    want = [(sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), own.total(),
             sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]]),
             sum(n * counts[pair] for pair, n in own.items()),
             ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)) for g, own in zip(groups, links)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    found = sorted(alignment.align_and_score(docs, *FILES, widest=widest).collect())
    assert [tuple(r)[1:] for r in found] == want


def test_empty_table(spark):
    assert alignment.align_and_score(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
