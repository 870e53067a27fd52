"""Finding passages of many words that repeat across a corpus, wherever they begin and end.

A passage is a run of ``length`` words.  Storing every run of every text would
take several times the corpus, so runs are only looked at where one can repeat.
Of the shorter runs of :data:`ANCHOR` words inside each passage, the one with
the smallest hash is its anchor.  The choice depends on the passage alone, so
equal passages have equal anchors, and about one word in 16 begins one.  Only
passages around anchors that occur twice are then compared as a whole.

Texts are handled many at once: their words stand one after another, and
``owner`` is the number of the text that each word is from.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

#: Words of an anchor.
ANCHOR = 20
#: What stands between ASCII white space; ``bytes.split`` finds the same words.
WORD = re.compile(r"[^\t-\r ]+")
#: Odd factors for two independent hashes of a run.
FACTORS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the owner of every word."""
    words = [text.split() for text in texts]
    sizes = [len(x) for x in words]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sum(sizes))
    return hashes, np.repeat(np.arange(len(texts)), sizes)


def run_hashes(words: np.ndarray, length: int, factors: tuple[int, int] = FACTORS[0]) -> np.ndarray:
    """A hash of every ``length`` consecutive words, from those of two shorter runs that cover them."""
    left, right = (np.uint64(f) for f in factors)
    size = 1
    while size < length:
        step = min(size, length - size)
        words = words[:-step] * left + (words[step:] ^ (words[step:] >> np.uint64(29))) * right
        words ^= words >> np.uint64(32)
        size += step
    return words


def _sliding(pick: np.ufunc, values: np.ndarray, length: int) -> np.ndarray:
    size = 1
    while size < length:
        step = min(size, length - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def anchors(words: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all passages; equally small ones all count."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros((0, 1), np.uint64)
    short = min(ANCHOR, length)
    hashes, reach = run_hashes(words, short), length - short + 1
    least = _sliding(np.minimum, hashes, reach)
    least[owner[: len(least)] != owner[length - 1 :]] = 0
    # A run is an anchor if the largest of the minima around it is its own hash.
    places = np.flatnonzero(_sliding(np.maximum, np.pad(least, reach - 1), reach) == hashes)
    return places, hashes[places, None]


def passages_around(
    words: np.ndarray, owner: np.ndarray, length: int, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all passages that hold one of the anchors at ``places``."""
    if len(words) < length:
        return np.zeros(0, np.int64), np.zeros((0, 2), np.uint64)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.maximum(places - (length - min(ANCHOR, length)), 0), 1)
    np.add.at(change, places + 1, -1)
    near = np.cumsum(change)[: len(words) - length + 1] > 0
    starts = np.flatnonzero(near & (owner[: len(near)] == owner[length - 1 :]))
    return starts, np.stack([run_hashes(words, length, f)[starts] for f in FACTORS], axis=1)


def places_by_hash(owner: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """One row per text and hash: the text's number, the places in it in ascending order, and the hash as bytes."""
    texts = owner[places]
    order = np.lexsort((places, *hashes.T, texts))
    texts, places, hashes = texts[order], places[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    own = (places - np.searchsorted(owner, texts)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(order)].astype(np.int32)), pa.array(own))
    data, width = np.ascontiguousarray(hashes[first]), 8 * hashes.shape[1]
    ends = np.arange(len(first) + 1, dtype=np.int32) * width
    return texts[first], lists, pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def cut_words(line: str, gone: bytes) -> str:
    """The line without the words marked in ``gone`` and the white space after each."""
    starts = [m.start() for m in WORD.finditer(line)] + [len(line)]
    kept = line[: starts[0]] + "".join(line[a:b] for a, b, x in zip(starts, starts[1:], gone) if not x)
    return kept.rstrip() if gone[-1] else kept
