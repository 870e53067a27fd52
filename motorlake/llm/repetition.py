"""Quality rules on repetition inside a text, found with a suffix array of its words.

The suffix array of a batch of texts is built by prefix doubling: suffixes
that still share their first h words are ordered by the h words after them,
and suffixes that are already unique are left alone.  Neighbours in the array
give the longest common prefixes.  Long texts are cut into words piece by
piece, so memory is a small multiple of the text however often it repeats.  A run of neighbours with a common prefix is
one repeated passage, so the words that repeated passages cover are those from
each suffix start up to its longer common prefix with a neighbour.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motorlake.llm.texts import measure_texts, slices

SYMBOLS = b"#*$%&|<>"
#: Words that suffixes are compared by for all pairs at once; longer prefixes are compared pair by pair.
SINGLE_STEPS = 64
#: Bytes of a text that are cut into words at once.
PIECE_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")


@dataclass(frozen=True)
class RepetitionLimits:
    """A text is kept while it stays within all of these."""

    min_words: int = 20
    #: Words of the shortest passage that counts as repeated.
    window: int = 8
    #: Largest percentage of the words that repeated passages may cover.
    covered_percent: int = 30
    #: Words of the longest passage that may occur twice ...
    longest_words: int = 50
    #: ... unless it makes up less than this percentage of the text.
    longest_percent: int = 10


def _suffix_array(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, text by text and in the order of their words.

    ``words`` are word numbers of texts that lie one after another, ``ends``
    the end of each word's own text, where its suffix ends too.
    """
    n = len(words)
    rank = np.empty(n, np.int32)
    active = np.lexsort((words, ends)).astype(np.int32)
    new = np.r_[True, (np.diff(words[active]) != 0) | (np.diff(ends[active]) != 0)]
    first = np.flatnonzero(new)
    sizes = np.diff(np.r_[first, n])
    rank[active] = np.repeat(first, sizes)
    active, width = active[np.repeat(sizes > 1, sizes)], 1
    while len(active):
        after = active + np.int32(width)
        inside = after < ends[active]
        key = rank[active].astype(np.int64) * (n + 1)
        key[inside] += rank[after[inside]] + 1
        del after, inside
        by = np.argsort(key, kind="stable")
        active, key = active[by], key[by]
        del by
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        group = key[first] // (n + 1)
        del key
        sizes = np.diff(np.r_[first, len(active)])
        groups = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        opening = np.repeat(first[groups], np.diff(np.r_[groups, len(first)]))
        rank[active] = np.repeat((group + first - opening).astype(np.int32), sizes)
        active = active[np.repeat(sizes > 1, sizes)]
        width *= 2
    array = np.empty(n, np.int32)
    array[rank] = np.arange(n, dtype=np.int32)
    return array


def _common_lengths(words: np.ndarray, left: np.ndarray, right: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many words, at most ``room``, are equal from each ``left`` and its ``right`` on."""
    length = np.zeros(len(left), np.int32)
    active = np.arange(len(left))
    for step in range(SINGLE_STEPS):
        active = active[room[active] > step]
        active = active[words[left[active] + step] == words[right[active] + step]]
        length[active] = step + 1
    for i in active.tolist():
        a, b, at, limit, size = int(left[i]), int(right[i]), SINGLE_STEPS, int(room[i]), SINGLE_STEPS
        while at < limit:
            size = min(2 * size, 1 << 20, limit - at)
            differ = words[a + at : a + at + size] != words[b + at : b + at + size]
            if differ.any():
                at += int(differ.argmax())
                break
            at += size
        length[i] = at
    return length


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and occurs elsewhere in its text.

    Where a suffix and its neighbour in the suffix array follow equal words,
    their common prefix is that of the suffixes one word earlier less one
    word.  Only the others are compared; their prefixes have at most
    ``2 n log n`` words together, and memory stays linear in ``n``.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int32)
    array = _suffix_array(words, ends)
    near = ends[array[:-1]] == ends[array[1:]]
    before = np.full(n, -1, np.int32)
    before[array[1:][near]] = array[:-1][near]
    del array, near
    opens = np.r_[True, ends[1:] != ends[:-1]]
    compared = opens | (before < 0) | opens[before] | (words[np.arange(n) - 1] != words[before - 1])
    places = np.flatnonzero(compared & (before >= 0))
    common = np.zeros(n, np.int32)
    room = ends[places] - np.maximum(places, before[places])
    common[places] = _common_lengths(words, places, before[places], room)
    at = np.arange(n, dtype=np.int32)
    source = np.maximum.accumulate(np.where(compared, at, 0))
    common = common[source] - (at - source)
    del source, at
    later = np.flatnonzero(before >= 0)
    found = common.copy()
    found[before[later]] = np.maximum(common[before[later]], common[later])
    return found


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any span ``[start, start + length)``."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:n], dtype=np.int32) > 0


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, one list per piece."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + PIECE_BYTES)
        stop = space.end() if space else len(text)
        yield text[start:stop].split()
        start = stop


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    seen, written = set(), 0
    for line in io.BytesIO(text):
        if not line.isspace():
            written += 1
            seen.add(line.removesuffix(b"\n"))
    return written - len(seen)


def measure_repetition(texts: list[bytes], limits: RepetitionLimits = RepetitionLimits()) -> tuple:
    """Counts and verdicts for UTF-8 texts; see :func:`score_repetition`."""
    number: dict[bytes, int] = {}
    n_words, word_chars, n_symbols, dup_lines, ids = [], [], [], [], []
    for text in texts:
        chars, parts = 0, [np.zeros(0, np.int32)]
        for words in _word_lists(text):
            chars += len(b"".join(words).decode("utf-8", "replace"))
            parts.append(np.fromiter((number.setdefault(w, len(number)) for w in words), np.int32, len(words)))
        ids.append(np.concatenate(parts))
        n_words.append(len(ids[-1]))
        word_chars.append(chars)
        n_symbols.append(len(text) - len(text.translate(None, SYMBOLS)))
        dup_lines.append(_repeated_lines(text))
    counts = np.array(n_words, np.int64)
    bounds = np.r_[0, np.cumsum(counts)]
    total = int(bounds[-1])
    ends = np.repeat(bounds[1:].astype(np.int32), counts)
    repeats = longest_repeats(np.concatenate(ids), ends) if total else np.zeros(0, np.int32)
    del ids, ends
    starts = np.flatnonzero(repeats >= limits.window)
    covered = np.r_[0, np.cumsum(covered_words(starts, repeats[starts], total))]
    n_repeat = covered[bounds[1:]] - covered[bounds[:-1]]
    longest = np.zeros(len(texts), np.int64)
    written = np.flatnonzero(counts)
    longest[written] = np.maximum.reduceat(repeats, bounds[written]) if total else 0
    failed = (counts < limits.min_words) | (100 * n_repeat > limits.covered_percent * counts)
    too_long = (longest > limits.longest_words) & (100 * longest >= limits.longest_percent * counts)
    return counts, word_chars, n_symbols, dup_lines, n_repeat, longest, failed, ~failed & ~too_long


def score_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Length and repetition counts per row, and whether the text is kept.

    Words are runs of characters other than space, tab and line breaks.
    ``n_repeat_words`` counts the words inside passages of at least
    ``limits.window`` words that occur twice or more in the same text, and
    ``longest_repeat`` is the longest such passage.  ``base_failed`` marks
    texts that are too short or too much covered; ``kept`` also rejects texts
    with one long repeated passage.  A NULL or empty text has no words and
    fails; repeated rows and NULL ids give one result row each.
    """
    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "longest_repeat long, base_failed boolean, kept boolean"
    )
    return measure_texts(docs, columns, lambda texts: measure_repetition(texts, limits), id_column, text_column)


def keep_unrepetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns, in one pass without a join."""
    source = docs.schema

    def run(batches):
        for batch in batches:
            for part in slices(batch, source.names.index("text")):
                texts = [x.encode() if x else b"" for x in part.column("text").to_pylist()]
                yield part.filter(pa.array(measure_repetition(texts, limits)[-1]))

    return docs.mapInArrow(run, source)
