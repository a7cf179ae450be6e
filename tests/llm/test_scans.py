"""Licence phrases and personal data against plain searches, and in very long texts."""

import random
import re
import time

from fleetcube.llm import licences, personal_data


def plain_places(text):
    """Word places of the phrases that are always reported, by comparing words at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), sorted((k, label) for phrase, label in licences.PHRASES.items() for k in range(len(words))
                              if words[k:k + len(phrase.split())] == phrase.split())


def test_licence_phrases_equal_a_plain_search():
    draw = random.Random(5)
    parts = ["MIT", "mit", "License", "license", "apache", "Apache", "general", "public", "general public license",
             "é", "漢字", "x1", "under", "cc by"]
    automaton = licences._automaton()
    for _ in range(3000):
        text = "".join(draw.choice(parts) + draw.choice([" ", "\n", "-", ", ", "  ", ""]) for _ in range(draw.randint(0, 25)))
        n_words, places = plain_places(text)
        found = licences.scan_text(text, automaton)
        assert found[:5] == (n_words, len(places), places[0][0] if places else None, places[-1][0] if places else None,
                             ",".join(sorted({label for _, label in places}))), text


def plain_spans(text):
    """The fixed patterns, each searched from left to right as written."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits[::-1])]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def test_fixed_patterns_equal_a_plain_search():
    # All addresses and numbers are made up for the test.
    draw = random.Random(6)
    parts = ["a@b.c", "@", ".", "x.y", "10.0.0.1", "256", "1.2.3.4.5", "+49 30 1234567", "+", "4111 1111 1111 1111", "7",
             "0", "-", " ", "(", ")", "é", "\n", "4111111111111111", "12"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        spans = personal_data.fixed_spans(text)
        assert spans == plain_spans(text), text
        for start, end, _ in personal_data.candidates(text, spans):
            assert not any(a < end and start < b for _, a, b in spans)


def test_very_long_texts_take_seconds():
    began = time.process_time()
    found = licences.scan_text("the MIT License, " * 100_000, licences._automaton())
    assert found[:4] == (300_000, 100_000, 1, 299_998)
    for text in ("7" * 1_000_000, "10.0.0.1 and 12 Baker Street, " * 20_000):
        spans = personal_data.fixed_spans(text)
        assert len(spans) in (0, 20_000)
        list(personal_data.candidates(text, spans))
    assert time.process_time() - began < 60
