from __future__ import annotations

import random
import re

from motorlake.llm import licenses, personal_data


def test_base_spans_equal_plain_patterns():
    # Made-up strings of the characters that addresses and numbers consist of.
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    rng = random.Random(1)
    for _ in range(20000):
        letters = rng.choice(["a@.b-1", "12.3 4-", "+1 ().-23", "0123456789 -", "1.25é@+ -"])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 45)))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m.group())]
        found = personal_data.find_personal_data(text)
        assert [s for s in found if s[0] in personal_data.BASE_KINDS] == want


def test_numbers_of_any_length():
    zeros = "0" * 5000
    assert personal_data.find_personal_data(f"{zeros}1.2.3.{zeros}255") == [("ip", 0, 10009)]
    assert personal_data.find_personal_data(f"1.2.3.{zeros}256") == []


def test_cued_kinds_and_redaction(spark):
    # The account numbers, addresses and logins are made up or published examples.
    text = "é Account no: 1234 5678, IBAN GB82 WEST 1234 5698 7654 32. ftp://me:pass@host.example, a.b@c.example"
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (None, "nothing at 3 accounts", "x"), (1, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = personal_data.scan_personal_data(docs).collect()
    assert len(found) == 5
    first = next(r for r in found if r.doc_id == 1)
    kinds = {kind: text[int(a) : int(b)] for kind, a, b in (s.split(":") for s in first.spans.split(","))}
    assert kinds["account"] == "1234 5678" and kinds["iban"] == "GB82 WEST 1234 5698 7654 32"
    assert kinds["url_login"] == "me:pass@host.example"
    assert first.redacted == "é Account no: <account>, IBAN <iban>. ftp://<url_login>, <email>"
    assert all(r.spans == "" and r.n_email == 0 for r in found if r.doc_id != 1)
    assert personal_data.scan_personal_data(docs.limit(0)).count() == 0


def test_names_equal_plain_search(spark):
    names = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    rng = random.Random(2)
    words = "gnu general public license apache cc by mit é".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += ["Released under the MIT-License.", "cc BY, cc-by", "", None]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    for row in licenses.scan_licenses(docs).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").lower())
        starts = {k: [i for i in range(len(found)) if found[i : i + len(p.split())] == p.split()] for k, p in names.items()}
        places = sorted(x for s in starts.values() for x in s)
        assert (row.n_words, row.n_base) == (len(found), len(places))
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert row.base_labels == ",".join(sorted(k for k, s in starts.items() if s))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_notices_need_their_key_phrase(spark):
    granted = next(t.text for t in licenses.NOTICES if t.label == "mit")
    rows = [
        (1, f"Copyright (c)\n{granted.title()}."),
        (2, granted.replace("software", "thing", 1)),
        (3, granted.replace("hereby", "now")),
        (4, "Licensed under CC BY-NC 4.0."),
    ]
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert labels == {1: "mit", 2: "mit", 3: "", 4: "cc-by,cc-by-nc"}
