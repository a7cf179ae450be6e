"""Personal data and secrets in whole texts, by weak supervision.

Fixed patterns find e-mail and IP addresses, card and phone numbers. Secrets
have no fixed form, and neither have names, street addresses and account numbers, so
three labelers vote on each candidate: a pattern, a gazetteer of words such as
"password", first names or "street", and the context. How
far each can be trusted is estimated from their agreement over all documents,
by expectation maximisation. Its probabilities then train a logistic span
classifier on the candidates' features. Only counts of the few possible votes
and features reach the driver.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Where a run of digits begins no address, none begins within it.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
CANDIDATE = re.compile(r"[A-Za-z0-9_/+-]*[0-9][A-Za-z0-9_/+-]*")
LONG_RUN = re.compile(r"[A-Za-z0-9_/+-]{12,}")
DIGIT = re.compile(r"[0-9]")
KEY_FORM = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{20,}|sk-[0-9A-Za-z_-]{16,}|[0-9a-f]{16,}")
SECRET_WORD = r"(?:password|passwd|passphrase|passcode|pwd|secret|token|key|credential)s?"
# One of these stands in every text where TOLD matches.
TOLD_SIGNS = ["=", ":", "passw", "passphrase", "passcode", "pwd", "secret", "token", "key", "credential"]
SECRET_WORDS = re.compile(SECRET_WORD + r"\W{1,5}(?:(?:is|was)\W{1,3})?$", re.IGNORECASE)
# What is told after such a word or an assignment: a quotation, the rest of a passphrase's line, or a word.
TOLD = re.compile(
    rf"""passphrase\s?[=:][ ]?([^\s"'][^\n]*)|(?:{SECRET_WORD}[\s"'=:>-]{{1,5}}(?:(?:is|was)[\s"':]{{1,3}})?|[=:]\s?["']?)"""
    r"""(?:(?<=")([^"\n]+)"|(?<=')([^'\n]+)'|([^\s"'=:][^\s"']*))""", re.IGNORECASE)
ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
ACCOUNT = re.compile(r"\b(?:[A-Z]{2}[0-9]{2}|[0-9]{2,})(?:[ -]?[0-9A-Z]{2,6}\b){0,8}")
ACCOUNT_WORDS = re.compile(r"(?:account|acct|iban|routing|ssn|social security|passport|konto|kontonummer|compte|cuenta)\b"
                           r"[^\n]{0,12}$", re.IGNORECASE)
NUMBERED = re.compile(r"(?:[:=#]|\bno\.?|\bnumber|\bnr\.?|nummer|\bnúmero|\bnuméro)(?: is)?\s?$", re.IGNORECASE)
CAPITAL = r"[A-ZÀ-ÖØ-ÞΑ-ΩЀ-Я][\w'’-]+"
NAME = re.compile(rf"\b{CAPITAL}(?: (?:[A-Z]\. )?(?:(?:van|von|der|de|del|la|di|da) ){{0,2}}{CAPITAL}){{0,3}}")
TITLE = re.compile(r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Herrn|Frau|Mme|M|Monsieur|Madame|Señor|Señora|Sr|Sra)\.? $")
NAME_CUE = re.compile(r"(?:\bname(?: is|:)|\bcontact:?|\bdear|\bsigned:?|\bregards,|\bsincerely,|\bi am|\bi'm|\bheiße|"
                      r"\bm'appelle|\bme llamo|\bpatient:?|\bcustomer:?|\bfrom:|\bto:)\s$", re.IGNORECASE)
# The last words of all titles and cues above.
BEFORE_NAMES = tuple("""
    mr mrs ms miss dr prof herr herrn frau mme m monsieur madame señor señora sr sra
    is name contact dear signed regards sincerely am i'm heiße m'appelle llamo patient customer from to
""".split())
FIRST_NAMES = frozenset("""
    james john robert michael william david richard joseph thomas charles christopher daniel matthew anthony mark steven
    paul andrew joshua kenneth kevin brian george edward peter henry jack oliver harry alice mary patricia jennifer linda
    elizabeth barbara susan jessica sarah karen nancy lisa betty margaret sandra ashley emily anna emma olivia sophia laura
    hans klaus jürgen wolfgang stefan andreas martin lukas felix jonas ursula monika petra sabine claudia katrin heike
    jean pierre michel philippe alain nicolas antoine luc marie isabelle sophie camille claire julie nathalie chloé
    josé juan antonio manuel francisco carlos javier miguel pedro luis maría carmen ana isabel lucía elena pilar rosa
    mohamed muhammad ahmed ali fatima omar wei li ming yuki hiroshi priya raj amit ivan sergei olga natalia giovanni marco
""".split())
STREET = re.compile(r"\b(?:street|st|road|rd|avenue|ave|lane|ln|drive|dr|boulevard|blvd|court|ct|way|square|terrace|rue|"
                    r"quai|calle|plaza|avenida|paseo|\w*(?:straße|strasse|str|weg|platz|allee|gasse))\b", re.IGNORECASE)
JOINED = rf"(?:{CAPITAL}|rue|quai|avenue|boulevard|calle|de|la|le|du|des|del)"
ADDRESS = re.compile(rf"\b[0-9]{{1,5}}[A-Za-z]?,?(?: {JOINED}){{1,5}}|"
                     rf"\b{CAPITAL}(?: {JOINED}){{0,4}},? [0-9]{{1,4}}[a-z]?\b")
ADDRESS_CUE = re.compile(r"(?:\baddress(?: is)?:?|\blives? (?:at|in)|\bliving at|\bship to:?|\bdeliver to:?|\bwohnt in|"
                         r"\badresse:?|\bdirección:?|\bhabite(?: au)?)\s$", re.IGNORECASE)
POSTCODE = re.compile(rf",?\s(?:{CAPITAL},? ){{0,2}}(?:[A-Z]{{2}} )?[0-9]{{4,5}}\b")
# Kinds that are voted on; each has its own classifier. Short secrets are reported as secrets.
WEAK = ["secret", "short secret", "account", "name", "address"]


def _emails(text: str):
    """Leftmost addresses; the local part is the longest run before an @ that no earlier address holds."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and then start."""
    found = [("email", *span) for span in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return found


def _secrets(text: str):
    """Longer runs with digits, and what follows a word such as "password" or an assignment.

    Of overlapping spans the longest stays.
    """
    spans = [m.span() for m in LONG_RUN.finditer(text) if DIGIT.search(m[0])]
    lower = text.lower()
    for match in TOLD.finditer(text) if any(sign in lower for sign in TOLD_SIGNS) else ():
        start, end = match.span(match.lastindex)
        spans.append((start, start + len(text[start:end].rstrip(" \t\r.,;)"))))
    last = (0, 0)
    for span in sorted(spans):
        if span[0] >= last[1]:
            if last[1]:
                yield last
            last = span
        elif span[1] - span[0] > last[1] - last[0]:
            last = span
    if last[1]:
        yield last


def _secret_votes(text: str, start: int, end: int) -> tuple[str, tuple]:
    word, before = text[start:end], text[max(0, start - 24):start]
    letters = [c.isalpha() for c in word]
    mixed = any(letters) and not all(letters)
    changes = sum(a != b for a, b in zip(letters, letters[1:]))
    long = end - start >= 12 and bool(CANDIDATE.fullmatch(word))
    form = bool(KEY_FORM.fullmatch(word)) if long else any(map(str.isdigit, word)) and any(letters)
    return "secret" if long else "short secret", (
        form, bool(SECRET_WORDS.search(before)), bool(ASSIGNED.search(before)) or (changes >= 4 and mixed),
        end - start >= 16, mixed, changes >= 4)


def _account_votes(text: str, start: int, end: int) -> tuple[str, tuple]:
    groups, before = re.split("[ -]", text[start:end]), text[max(0, start - 24):start]
    number = "".join(groups)
    iban = number[:2].isalpha() and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1
    even = len(groups) > 1 and len(set(map(len, groups[:-1]))) == 1 and len(groups[-1]) <= len(groups[0])
    return "account", (iban or even, bool(ACCOUNT_WORDS.search(before)), iban or bool(NUMBERED.search(before)),
                       iban, len(groups) > 1, len(number) >= 12)


def _may_be_name(text: str, match: re.Match) -> bool:
    """Whether a single word can get a vote: most only begin a sentence, which this sees quickly."""
    before = text[max(0, match.start() - 24):match.start()].lower().rstrip(" \n.:,")
    return match[0].lower() in FIRST_NAMES or before.endswith(BEFORE_NAMES)


def _name_votes(text: str, start: int, end: int) -> tuple[str, tuple]:
    words, before = text[start:end].split(), text[max(0, start - 24):start]
    title = bool(TITLE.search(before))
    return "name", (len(words) > 1, title or not FIRST_NAMES.isdisjoint(w.lower() for w in words),
                    title or bool(NAME_CUE.search(before)), title, len(words) in (2, 3), before[-2:-1].isalpha())


def _address_votes(text: str, start: int, end: int) -> tuple[str, tuple]:
    before, after = text[max(0, start - 24):start], text[end:end + 40]
    return "address", (True, bool(STREET.search(text, start, end)),
                       bool(ADDRESS_CUE.search(before)) or bool(POSTCODE.match(after)),
                       text[start].isdigit(), bool(POSTCODE.match(after)), end - start >= 12)


def candidates(text: str, taken: list[tuple[str, int, int]]):
    """What may be personal outside ``taken`` spans: start, end, and kind, votes and features as one number.

    Bits 0 to 2 are the votes of pattern, gazetteer and context, bits 3 to 5 features
    of the kind, and the bits above them its place in ``WEAK``. Spans without a vote are left out.
    """
    found = [(_secret_votes, span) for span in _secrets(text)]
    found += [(_name_votes, m.span()) for m in NAME.finditer(text) if " " in m[0] or _may_be_name(text, m)]
    if DIGIT.search(text):
        found += [(_account_votes, m.span()) for m in ACCOUNT.finditer(text) if sum(map(str.isdigit, m[0])) >= 8]
        found += [(_address_votes, m.span()) for m in ADDRESS.finditer(text)]
    # Fixed spans joined where they overlap, so that the first one ending behind a start is the only one to look at.
    starts, ends = [], []
    for a, b in sorted((a, b) for _, a, b in taken):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    for votes, (start, end) in found:
        near = bisect_right(ends, start)
        if end > start and (near == len(ends) or starts[near] >= end):
            kind, bits = votes(text, start, end)
            if any(bits[:3]):
                yield start, end, WEAK.index(kind) << 6 | sum(bool(bit) << k for k, bit in enumerate(bits))


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation maximisation over the patterns' counts.

    A tenth as many made-up candidates, on which a labeler is right four times in five, keep the two sides apart.
    """
    prior = 1 + 0.1 * counts.sum()
    likely = np.clip(votes.mean(1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for share, right in ((likely, 0.8), (1 - likely, 0.2)):
            weight = share * counts
            rate = (weight @ votes + prior * right) / (weight.sum() + prior)
            logs.append(np.log(weight.sum() + prior) + votes @ np.log(rate) + (1 - votes) @ np.log(1 - rate))
        likely = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return likely


def span_classifier(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier of the six features, and its bias last."""
    bits = (patterns[:, None] >> np.arange(6) & 1).astype(float)
    if not len(bits):
        return np.zeros(7)
    target = estimate(bits[:, :3], counts)
    # Rare patterns weigh as much as common ones, as personal data is rare.
    inputs, share = np.hstack([bits, np.ones((len(bits), 1))]), 1 / len(bits)
    weights = np.zeros(7)
    for _ in range(3000):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= inputs.T @ (share * (guess - target)) + 1e-3 * weights
    return weights


FIELDS = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def find(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``.

    Counts by kind, a checksum of the fixed patterns' spans, and all spans as
    ``kind:start:end`` (code points, end exclusive), those found by votes last. Null
    and empty texts have none. Columns besides doc_id and text are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def counted(batches):
        for batch in batches:
            seen = np.zeros(64 * len(WEAK), np.int64)
            for text in batch.column(1).to_pylist():
                for _, _, pattern in candidates(text or "", fixed_spans(text or "")):
                    seen[pattern] += 1
            own = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(seen[own])], ["pattern", "n"])

    votes = texts.mapInArrow(counted, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    patterns, counts = votes["pattern"].to_numpy(), votes["n"].to_numpy()
    personal = []
    for kind in range(len(WEAK)):
        own = patterns >> 6 == kind
        weights = span_classifier(patterns[own] & 63, counts[own])
        personal += [float((p >> np.arange(6) & 1) @ weights[:6] + weights[6]) > 0 for p in range(64)]

    def rows(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                spans = fixed_spans(text or "")
                base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
                more = [f"{WEAK[p >> 6].split()[-1]}:{a}:{b}" for a, b, p in candidates(text or "", spans) if personal[p]]
                kinds = [k for k, _, _ in spans]
                found.append((doc_id, *(kinds.count(k) for k in KINDS), hashlib.sha256(base.encode()).hexdigest(),
                              ",".join([base] * bool(base) + more)))
            columns = list(zip(*found)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if k < 5 else pa.string()) for k, c in enumerate(columns)],
                [f.split()[0] for f in FIELDS.split(", ")])

    return texts.mapInArrow(rows, FIELDS)


def document_personal_data(spark, folder: str) -> DataFrame:
    """Personal data and secrets in all documents."""
    return find(spark.read.parquet(f"{folder}/documents.parquet"))
