"""Licence statements in whole texts: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds all phrases in a single pass over a text's
lower-cased words. Where it meets an identifier tag, the expression behind the
tag is parsed with the shunting-yard algorithm and evaluated.
"""

from __future__ import annotations

import re
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that are always reported, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Phrases of common notices, and names of licences, that add labels.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "permission to use copy modify and distribute this software for any purpose": "isc",
    "free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
    "mit licensed": "mit",
    "apache licensed": "apache", "apache software license": "apache", "under apache 2 0": "apache",
    "gnu gpl": "gpl", "gplv2": "gpl", "gplv3": "gpl", "gpl 2 0": "gpl", "gpl 3 0": "gpl",
    "lesser general public license": "lgpl", "library general public license": "lgpl", "gnu lgpl": "lgpl",
    "lgplv2": "lgpl", "lgplv3": "lgpl", "lgpl 2 1": "lgpl", "lgpl 3 0": "lgpl",
    "affero general public license": "agpl", "gnu agpl": "agpl", "agplv3": "agpl", "agpl 3 0": "agpl",
    "mozilla public license": "mpl", "mpl 1 1": "mpl", "mpl 2 0": "mpl",
    "bsd license": "bsd", "bsd licensed": "bsd", "bsd style license": "bsd", "0bsd": "0bsd",
    **{f"{name} clause{bsd}": "bsd" for n, word in ((2, "two"), (3, "three"), (4, "four"))
       for name, bsd in ((f"bsd {n}", ""), (n, " bsd"), (f"bsd {word}", ""), (word, " bsd"))},
    "isc license": "isc", "isc licensed": "isc",
    "eclipse public license": "epl", "epl 1 0": "epl", "epl 2 0": "epl",
    "unlicense": "unlicense",
    "cc0": "cc0", "cc zero": "cc0", "creative commons zero": "cc0", "creativecommons org publicdomain zero": "cc0",
    "creative commons attribution": "cc-by", "creativecommons org licenses by": "cc-by",
    # Alone, "cc by" also stands in mails.
    **{phrase: "cc-by" for phrase in ("under cc by", "under a cc by", "under the cc by", "license cc by", "cc by license",
                                      *(f"cc by {v}" for v in ("1 0", "2 0", "2 5", "3 0", "4 0")))},
}
# Conditions that Creative Commons adds to attribution, and how they are written out.
CONDITIONS = {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"],
              "nd": ["noderivatives", "no derivatives", "noderivs", "no derivs"]}
for terms in ("nc", "sa", "nd", "nc sa", "nc nd"):
    written = [f"cc by {terms}", f"creativecommons org licenses by {terms}",
               *(" ".join(["creative commons attribution", *w]) for w in product(*map(CONDITIONS.get, terms.split())))]
    NOTICES |= dict.fromkeys(written, f"cc by {terms}".replace(" ", "-"))
# British spelling, also of the phrases that are always reported.
NOTICES |= {phrase.replace("license", "licence"): label for phrase, label in (PHRASES | NOTICES).items()
            if "license" in phrase.split()}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx[\W_]license[\W_]identifier\s*:?\s*([^\n]*)", re.IGNORECASE)
SYMBOL = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*")
BINDING = {"or": 1, "and": 2, "with": 3}
# Bytes that end a word become spaces, and A-Z become lower case; letters, digits and all non-ASCII bytes stay.
WORD_BYTES = bytes(c if c >= 0x80 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32
                   for c in range(256))


def evaluate(expression: str) -> list[frozenset] | None:
    """The ways to satisfy a licence expression, each a set of licences that apply together.

    ``with`` binds closest and joins an exception to its licence, then ``and``,
    then ``or``. Reading ends where the expression does; None if it is malformed.
    """
    values, waiting, operand = [], [], True

    def apply():
        name = waiting.pop()
        right, left = values.pop(), values.pop()
        if name == "or":
            values.append(list(dict.fromkeys(left + right)))
        elif name == "and":
            values.append(list(dict.fromkeys(a | b for a in left for b in right)))
        else:
            values.append([frozenset(f"{a} with {b}" for a in x for b in y) for x in left for y in right])

    for symbol in SYMBOL.findall(expression):
        name = symbol.lower()
        if operand:
            if name == "(":
                waiting.append(name)
            elif name == ")" or name in BINDING:
                return None
            else:
                values.append([frozenset([name])])
                operand = False
        elif name in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[name]:
                apply()
            waiting.append(name)
            operand = True
        elif name == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        else:
            break
    while waiting:
        if operand or waiting[-1] == "(":
            return None
        apply()
    return values[0] if values and not operand else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**PHRASES, **NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    words = text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    # One character a byte, so that the automaton can run over any text.
    line = f" {b' '.join(words).decode('latin-1')} " if words else ""
    base, labels, places, proof, tagged = set(), [], [], 0, False
    reached = at = word = 0
    for end, phrase in automaton.iter(line):
        if phrase in PHRASES:
            base.add(PHRASES[phrase])
            # Words are counted on from the last phrase, or back where a longer phrase began earlier.
            start = end - len(phrase) - 1
            word += line.count(" ", at, start) - line.count(" ", start, at)
            at = start
            places.append(word)
            proof += 1
        elif phrase == TAG:
            tagged = True
        elif end - len(phrase) < reached and NOTICES[phrase].startswith(labels[-1]):
            # The same name goes on, as from "cc by" to "cc by nc".
            labels[-1], reached = NOTICES[phrase], end
        elif end - len(phrase) >= reached or not labels[-1].startswith(NOTICES[phrase]):
            labels.append(NOTICES[phrase])
            reached = end
            proof += 1
    labels = set(labels)
    if tagged:
        for match in TAG_LINE.finditer(text):
            ways = evaluate(match[1])
            if ways:
                labels.update(name for way in ways for name in way)
                proof += 4
    score = 1 - 0.5 ** proof
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | labels)), score)


FIELDS = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, " \
         "labels string, score double"


def scan(docs: DataFrame) -> DataFrame:
    """Licence labels of every row: those of ``PHRASES`` with their word places, and all found.

    ``score`` nears 1 with the number of statements; a valid tag counts as four.
    Null and empty texts have no words and labels. Columns besides doc_id and
    text are not read.
    """
    def rows(batches):
        automaton = _automaton()
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = zip(*(scan_text(text or "", automaton) for text in batch.column(1).to_pylist()))
            columns = list(found) or [[]] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             [f.split()[0] for f in FIELDS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, FIELDS)


def document_licences(spark, folder: str) -> DataFrame:
    """Licence statements of all documents."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"))
