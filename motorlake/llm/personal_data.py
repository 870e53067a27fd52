"""Personal data in texts: cues found with one automaton, then expanded by small parsers.

An Aho-Corasick automaton passes over each text once and reports at-signs,
address schemes, plus signs, digits and words that announce an account.  At
each cue a parser for that kind of data reads outwards to the boundaries and
checks the result.  Parsers work from left to right and never read a span of
their own kind twice, so the spans of a kind don't overlap.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from motorlake.llm.texts import measure_texts

#: The kinds every text is searched for, in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a cue in words or a scheme.
CUED_KINDS = ("account", "iban", "url_login")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?: (?:number|no\.?))?[ :#]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)
IBAN = re.compile(r"[ :]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


def at_most_255(digits: str) -> bool:
    """Leading zeros don't count, however many there are."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def passes_luhn(digits: str) -> bool:
    """The check of card numbers: from the right, every second digit doubled and its digits added."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_iban(text: str) -> bool:
    """The check of international account numbers: 1 modulo 97 with the first four characters moved to the end."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


@cache
def cues() -> ahocorasick.Automaton:
    """The automaton of all cues with the parser each one calls."""
    words = {"@": "at", "+": "plus", "://": "scheme"} | {str(d): "digit" for d in range(10)}
    for word, kind in (("account", "account"), ("acct", "account"), ("iban", "iban")):
        words |= {word: kind, word.title(): kind, word.upper(): kind}
    automaton = ahocorasick.Automaton()
    for word, kind in words.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """All spans as ``(kind, start, end)`` in characters, by kind and then by start."""
    spans: list[tuple[str, int, int]] = []
    email_end = numbers_end = card_end = phone_end = 0
    for last, (cue, length) in cues().iter(text):
        at = last + 1 - length
        if cue == "digit":
            if at >= numbers_end:
                found = DOTTED_NUMBERS.match(text, at)
                numbers_end = found.end()
                parts = list(re.finditer("[0-9]+", found.group())) if "." in found.group() else []
                for i in range(0, len(parts) - 3, 4):
                    if all(at_most_255(p.group()) for p in parts[i : i + 4]):
                        spans.append(("ip", at + parts[i].start(), at + parts[i + 3].end()))
            if at >= card_end and (found := SPACED_DIGITS.match(text, at)):
                card_end = found.end()
                digits = found.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", at, card_end))
        elif cue == "at":
            start = at
            while start > email_end and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (found := DOMAIN.match(text, at + 1)):
                email_end = found.end()
                spans.append(("email", start, email_end))
        elif cue == "plus":
            if at >= phone_end and (found := PHONE.match(text, at)):
                phone_end = found.end()
                if 9 <= sum(c.isdigit() for c in found.group()) <= 15:
                    spans.append(("phone", at, phone_end))
        elif cue == "scheme":
            if found := LOGIN.match(text, at + length):
                spans.append(("url_login", *found.span()))
        elif found := (IBAN if cue == "iban" else ACCOUNT).match(text, at + length):
            if cue == "account" or passes_iban(found.group(1)):
                spans.append((cue, *found.span(1)))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, *CUED_KINDS))}
    return sorted(spans, key=lambda s: (order[s[0]], s[1]))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first stands."""
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += text[end:start], f"<{kind}>"
            end = stop
    return "".join([*parts, text[end:]])


def scan_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every row's whole text.

    Counts per kind, ``spans`` as comma-joined ``kind:start:end`` in characters,
    a SHA-256 of those of the base kinds, and the text with all spans replaced.
    NULL and empty texts have none; each repeated row gets its own result.
    """

    def measure(texts: list[str]) -> tuple:
        rows = []
        for text in texts:
            spans = find_personal_data(text)
            written = [f"{k}:{a}:{b}" for k, a, b in spans]
            counts = [sum(k == kind for k, _, _ in spans) for kind in BASE_KINDS]
            base = ",".join(written[: sum(counts)])
            redacted = redact(text, spans) if spans else text
            rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(written), redacted))
        return tuple(zip(*rows))

    columns = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, redacted string"
    return measure_texts(docs, columns, measure, id_column, text_column, as_bytes=False)
