"""Token counts of the sections of texts, from one encoding of each whole text.

Encoding sections by themselves gives other tokens than the text they are part
of. Here a text is encoded once, and each token goes to a section by its place.
The rule for tokens across a boundary: a token belongs to the section that
holds its last character, so the space before a word counts with the word.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import LONGEST, MARKS, Remembered, TextEncoder, Uneven, tokenizer_file
from .workers import kept

_PARTS = re.compile(r"(?<=\S)(?=[ \n])")


def _moved(ends: bytes, by: int) -> bytes:
    return (np.frombuffer(ends, np.int32) + np.int32(by)).tobytes()


class _Ends(Remembered):
    """Where the tokens of a space and the word behind it end, as 32-bit integers counted from the space.

    ``lead`` is what stands before each word: a space, or a line break for words that open a line.
    """

    def __init__(self, encoder: TextEncoder, lead: str = " "):
        super().__init__()
        self.encoder, self.lead = encoder, lead
        before, self.joined = encoder.opening(lead)
        # A token of its own for the lead ends behind it.
        self.before = [1] * (len(before) // 4)
        self.shift = 1 - len(self.joined.encode())
        self.openers = _Ends(encoder, "\n") if lead == " " else self
        self.marks = lru_cache(10_000)(self.plain)

    def plain(self, text: str) -> bytes:
        """The ends in ``text`` as the tokenizer gives them."""
        offsets = self.encoder.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array([end for _, end in offsets], np.int32).tobytes()

    def __missing__(self, part: str) -> bytes:
        if ends := self.older.get(part):
            return self.remember(part, ends)
        if not part or part[-1].isspace():
            raise Uneven
        line, broken, rest = part.partition("\n")
        if broken:
            if not line or line[-1].isspace() or rest[0].isspace():
                return self.plain(self.lead + part)
            return self[line] + _moved(self.openers[rest], len(line) + 1)
        word = part.rstrip(MARKS)
        if len(part) > LONGEST or not (word.isascii() and word.isalpha()):
            ends = self.plain(self.lead + part)
        elif word != part:
            ends = self[word] + _moved(self.marks(part[len(word):]), len(word) + 1)
        else:
            # The model counts in bytes: one for each letter, behind those of a lead that is joined to the word.
            tokens = self.encoder.model.tokenize(self.joined + word.translate(self.encoder.ascii_letters))
            ends = array("i", [*self.before, *(token.offsets[1] + self.shift for token in tokens)]).tobytes()
        return ends if len(part) > LONGEST else self.remember(part, ends)


def token_ends(text: str, path: str) -> np.ndarray:
    """The place after each token's last character; words are remembered between calls."""
    known = kept(("ends", path), lambda: _Ends(TextEncoder(path)))
    first, *parts = text.split(" ")
    try:
        if not first or first[-1].isspace():
            raise Uneven
        found = [known.plain(first), *map(known.__getitem__, parts)]
        sizes = [len(first), *(len(part) + 1 for part in parts)]
    except Uneven:
        parts = _PARTS.split(text)
        found, sizes = [known.plain(part) for part in parts], [len(part) for part in parts]
    starts = np.cumsum([0, *sizes[:-1]])
    return np.frombuffer(b"".join(found), np.int32) + np.repeat(starts, [len(ends) // 4 for ends in found])


def section_tokens(docs: DataFrame, tokenizer: str, boundary: str = "\n") -> DataFrame:
    """Tokens of each section of each row: ``(doc_id, section, start, end, n_tokens)``.

    Sections are numbered from 0 and end with ``boundary``, which counts with the
    section it closes; they cover the text, so their counts add up to the text's.
    ``start`` and ``end`` are code points. Null and empty texts have one empty
    section. Columns besides doc_id and text are not read.
    """
    names = ["doc_id", "section", "start", "end", "n_tokens"]

    def rows(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part, found = batch.slice(k, 500), []
                for text in part.column(1).to_pylist():
                    text = text or ""
                    cuts = [m.end() for m in re.finditer(re.escape(boundary), text)]
                    cuts = np.array([0, *(c for c in cuts if c < len(text)), len(text)], np.int64)
                    placed = np.searchsorted(token_ends(text, tokenizer), cuts, "right")
                    found.append((cuts[:-1], cuts[1:], np.diff(placed)))
                sizes = [len(f[0]) for f in found]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
                numbers = np.concatenate([np.arange(n) for n in sizes])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(numbers), *(pa.array(np.concatenate(c)) for c in zip(*found))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, ", ".join(f"{n} long" for n in names))


def document_line_tokens(spark, folder: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return section_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
