"""Token ids from remembered words against the tokenizer's own."""

import os

import pytest

from fleetcube.llm import tokens
from fleetcube.llm.sections import token_ends
from fleetcube.llm.tokens import TextEncoder

# Made-up texts: letters that change when lower-cased or composed, white space in a row, tags, marks, other scripts.
TEXTS = [
    "", " ", " x", "x ", "a b   c", "a\tb c\r\nd e", "\n a\n\nb  c ", "One line.\nThe next, one.\nTHE last",
    "İstanbul İİ x", "ß ẞ ŉ İ. İ, a.", "ΣΑΣ ΣΑΣ, a\nΣΑΣ\n b",
    "don't DON'T 's a", "<|endoftext|> a <|endoftext|>", "é é ﬁx Å a ́b",
    "中文 字, 한국어.", "62.93.76.175 !! the&&& (415) 555-0990 | |", "word " * 50 + "w" * 5000,
    "the%%% end,### (so) a.b!? it's*** x<|endoftext|>! é,** é!\nNext?? one",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in TEXTS * 2:
        assert encoder.encode(text) == encoder.plain(text), text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_end_where_the_tokenizer_says(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encode = TextEncoder(path).tokenizer.encode
    for text in TEXTS * 2:
        expected = [end for _, end in encode(text, add_special_tokens=False).offsets]
        assert token_ends(text, path).tolist() == expected, text


def test_common_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 2)
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tried = []
    monkeypatch.setattr(encoder, "letters", lambda joined, word, find=encoder.letters: tried.append(word) or find(joined, word))
    # Made-up text: one word again and again, the others once.
    encoder.encode("x the one the two the three the four the five.%% the six")
    assert tried == ["the", "one", "two", "three", "four", "five", "six"]
