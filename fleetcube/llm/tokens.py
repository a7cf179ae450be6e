"""Token ids of whole texts, fast where words repeat.

A byte-pair tokenizer first splits a text into words and never merges across
them, so a text's ids are those of its words in order. Words are encoded once
and remembered, which leaves a dictionary lookup for most words of a corpus.
"""

from __future__ import annotations

import os
import re
import string
import struct
from functools import lru_cache

import numpy as np

from .workers import kept

REMEMBERED = 250_000
LONGEST = 32  # characters of a word with digits or symbols that is worth remembering
# Symbols that stand behind a word as a piece of their own, and belong to no special token.
MARKS = "!\"#$%&()*+,-./:;=?@[]^_`{}~"
_SPLIT = re.compile(r"(?<=\S) ")


class Uneven(Exception):
    """The text has several white-space characters in a row, so not every space begins a word."""


class Remembered(dict):
    """What was found for common words.

    When ``REMEMBERED`` words are held they become the older ones, which are forgotten at the next
    such time unless they are met again. So common words stay, and words met once do not.
    """

    def __init__(self):
        self.older = {}

    def remember(self, part: str, found: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[part] = found
        return found


class _Words(Remembered):
    """The ids, as little-endian 32-bit integers, of a space and what follows it up to the next space.

    ``lead`` is what stands before each word: a space, or a line break for words that open a line.
    """

    def __init__(self, encoder: TextEncoder, lead: str = " "):
        super().__init__()
        self.encoder, self.lead = encoder, lead
        self.before, self.joined = encoder.opening(lead)
        self.openers = _Words(encoder, "\n") if lead == " " else self

    def __missing__(self, part: str) -> bytes:
        if ids := self.older.get(part):
            return self.remember(part, ids)
        if part.isalpha():
            letters = self.encoder.letters(self.joined, part)
            return self.remember(part, self.encoder.plain(self.lead + part) if letters is None else self.before + letters)
        if not part or part[-1].isspace():
            raise Uneven
        line, broken, rest = part.partition("\n")
        if broken:
            if not line or line[-1].isspace() or rest[0].isspace():
                return self.encoder.plain(self.lead + part)
            return self[line] + self.openers[rest]
        word = part.rstrip(MARKS)
        if len(part) <= LONGEST and word != part and word.isalpha() and (word.isascii() or self.encoder.normal(word[-1])[-1:].isalpha()):
            ids = self[word] + self.encoder.short(part[len(word):])
        else:
            ids = self.encoder.plain(self.lead + part)
        if len(part) > LONGEST:
            return ids
        return self.remember(part, ids)


class TextEncoder:
    """Encodes texts with a byte-level tokenizer file whose first step splits words at white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        # Byte-level models spell a byte as the character of that number; bytes that do not print follow from 256 on.
        printing = set(ByteLevel.alphabet())
        self.spelling = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if chr(b) not in printing)}
        self.ascii_letters = {ord(letter): self.normal(letter) for letter in string.ascii_letters
                              if self.normal(letter) != letter}
        self.packed = [struct.pack("<I", k) for k in range(self.tokenizer.get_vocab_size())]
        self.short = lru_cache(10_000)(self.plain)
        self.words = _Words(self)

    def plain(self, text: str) -> bytes:
        """The ids of ``text`` as the tokenizer gives them."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def normal(self, text: str) -> str:
        """``text`` as the tokenizer normalises it before splitting."""
        return self.normalizer.normalize_str(text) if self.normalizer else text

    def opening(self, lead: str) -> tuple[bytes, str]:
        """What the white space ``lead`` becomes before a word: ids of its own, and characters joined to the word."""
        *own, (word, _) = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normal(lead + "a"))
        return b"".join(self._merged(piece) for piece, _ in own), word[:-1]

    def letters(self, joined: str, word: str) -> bytes | None:
        """The ids of a word of letters behind ``joined``; None if normalising leaves more than letters.

        Such a word is never split before merging, so it goes straight to the
        model, which saves most of the time of a whole call.
        """
        if word.isascii():
            return self._merged(joined + (word.translate(self.ascii_letters) if self.ascii_letters else word))
        word = self.normal(word)
        if not word.isalpha():
            return None
        word = word.encode().decode("latin-1").translate(self.spelling)
        return self._merged(joined + word)

    def _merged(self, piece: str) -> bytes:
        return b"".join([self.packed[token.id] for token in self.model.tokenize(piece)])

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; null has none."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        if first and not first[-1].isspace():
            try:
                opening = self.short(first) if len(first) <= LONGEST else self.plain(first)
                return b"".join([opening, *map(self.words.__getitem__, rest)])
            except Uneven:
                pass
        first, *rest = _SPLIT.split(text)
        return b"".join([self.plain(first), *(self.plain(" " + part) for part in rest)])


def text_encoder(path: str) -> TextEncoder:
    """The encoder that this Python process keeps, so that later tasks find words remembered."""
    return kept(("encoder", path), lambda: TextEncoder(path))


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
