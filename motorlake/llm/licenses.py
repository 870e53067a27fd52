"""Finding licence notices with a positional index of the rarest template words.

Templates are licence names and sentences.  The index lists, for the rarest
words of each template, the template and the word's place in it.  A document
looks up only those of its words that the index holds; each hit proposes where
the template would begin, and hits that agree on a beginning add up.  A
proposal counts once the template's key phrases stand at their places.
How rare a word is comes from its document frequency in the scanned corpus.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.texts import measure_texts, slices, words_of


@dataclass(frozen=True)
class Template:
    """A notice in lower-case words; ``keys`` must stand in it word for word."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    #: Share of the words that must stand at their places.
    least: float = 0.7


#: Names that identify a licence by themselves.
NAMES = (
    Template("gpl", "gnu general public license", least=1.0),
    Template("apache", "apache license", least=1.0),
    Template("cc-by", "cc by", least=1.0),
    Template("mit", "mit license", least=1.0),
)

#: Further names, and sentences that licence texts and file headers begin with.
NOTICES = (
    Template("agpl", "gnu affero general public license", least=1.0),
    Template("lgpl", "gnu lesser general public license", least=1.0),
    Template("mpl", "mozilla public license", least=1.0),
    Template("cc0", "cc0 1 0 universal", least=1.0),
    Template("cc-by-sa", "cc by sa", least=1.0),
    Template("cc-by-nc", "cc by nc", least=1.0),
    Template("cc-by-nd", "cc by nd", least=1.0),
    Template("cc-by", "creative commons attribution 4 0 international license", ("creative commons attribution",)),
    Template("bsd", "bsd 3 clause license", ("bsd",)),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge",),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        ("except in compliance with the license",),
    ),
    Template(
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation",
        ("redistribute it and or modify it under the terms of",),
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        ("free and unencumbered software",),
    ),
)


class LicenseIndex:
    """Postings ``word -> (template, place)`` of the ``rarest`` distinct words of each template."""

    def __init__(self, frequency: dict[bytes, int], documents: int, rarest: int = 3):
        self.templates = [(t, t.text.encode().split()) for t in (*NAMES, *NOTICES)]
        self.idf = {w: math.log((1 + documents) / (1 + frequency.get(w, 0))) for w in template_words()}
        self.keys: list[list[tuple[int, list[bytes]]]] = []
        self.anchors: list[int] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (template, words) in enumerate(self.templates):
            self.keys.append([(places_of(words, k)[0], k) for k in (key.encode().split() for key in template.keys)])
            chosen = sorted(set(words), key=lambda w: (-self.idf[w], w))[:rarest]
            self.anchors.append(sum(words.count(w) for w in chosen))
            for place, word in enumerate(words):
                if word in chosen:
                    self.postings[word].append((number, place))

    def find(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """Each template found in a document: its number, its first word's place, the share of its words there."""
        votes: dict[tuple[int, int], int] = defaultdict(int)
        postings = self.postings
        for at in [i for i, word in enumerate(words) if word in postings]:
            for number, place in postings[words[at]]:
                votes[number, at - place] += 1
        found = []
        for (number, start), agreeing in votes.items():
            template, wanted = self.templates[number]
            # A sentence may have lost words, so one rare word in two may be missing; a name may not lose any.
            if start < 0 or agreeing < self.anchors[number] * (1 if template.least == 1 else 0.5):
                continue
            if any(words[start + at : start + at + len(key)] != key for at, key in self.keys[number]):
                continue
            share = sum(a == b for a, b in zip(wanted, words[start : start + len(wanted)])) / len(wanted)
            if share >= template.least:
                found.append((number, start, share))
        return found


def places_of(words: list[bytes], phrase: list[bytes]) -> list[int]:
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def template_words() -> set[bytes]:
    return {w for t in (*NAMES, *NOTICES) for w in t.text.encode().split()}


def document_frequency(docs: DataFrame, text_column: str = "text") -> tuple[dict[bytes, int], int]:
    """In how many documents each template word occurs, and how many documents there are.

    Only template words reach the driver, so the result's size doesn't depend on the corpus.
    """
    vocabulary = template_words()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    rows += 1
                    for word in vocabulary.intersection(words_of(text or b"")):
                        found[word] += 1
        words = [None, *found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.binary()), pa.array([rows, *found.values()], pa.int64())], names=["word", "n"]
        )

    texts = docs.select(F.col(f"`{text_column}`").cast("string").cast("binary"))
    totals = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {bytes(r.word) if r.word is not None else None: r.n for r in totals}
    return counts, counts.pop(None, 0)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every row's whole text.

    ``n_base`` counts the places where a licence name stands, ``first_word``
    and ``last_word`` are its first and last place in words from 0, and
    ``base_labels`` are the names' labels; ``labels`` also holds those of
    longer notices.  ``score`` is the largest share of a template's words found
    in place.  NULL, empty and other texts without notices get 0, NULL places
    and empty labels; each repeated row gets its own result.
    """
    index = LicenseIndex(*document_frequency(docs, text_column))

    def measure(texts: list[bytes]) -> tuple:
        rows = []
        for text in texts:
            words = words_of(text)
            found = index.find(words)
            base = [start for number, start, _ in found if number < len(NAMES)]
            base_labels = {index.templates[n][0].label for n, _, _ in found if n < len(NAMES)}
            labels = {index.templates[n][0].label for n, _, _ in found}
            rows.append(
                (
                    len(words),
                    len(base),
                    min(base, default=None),
                    max(base, default=None),
                    ",".join(sorted(base_labels)),
                    ",".join(sorted(labels)),
                    max((share for _, _, share in found), default=0.0),
                )
            )
        return tuple(zip(*rows))

    columns = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return measure_texts(docs, columns, measure, id_column, text_column)
