"""Turning whole texts into token ids with a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

RANK_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary for the slower library, which takes white space of any length.
TOKENIZER_FILE = "byte_bpe_50k.json"
#: How the vocabulary cuts a text into the pieces that it encodes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token, and its id.
END_OF_TEXT = ("<|endoftext|>", 50256)


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """One encoder for all tasks of a Python worker."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens=dict([END_OF_TEXT]))


@lru_cache(maxsize=2)
def _patient_encoder(description: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(description)


def token_encoder(spark: SparkSession, folder: str | None = None) -> Callable[[str], np.ndarray]:
    """A function for tasks that returns a text's token ids as 16-bit numbers.

    ``folder`` holds the vocabulary's two files and defaults to the
    ``TOKENIZER_DIR`` environment variable.  The driver reads them, about two
    megabytes, and sends them to the executors once.  Texts with a million
    white-space characters in a row exceed the fast encoder's stack and go to
    the slower one, which gives the same ids.
    """
    files = []
    for name in (RANK_FILE, TOKENIZER_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    vocabulary = spark.sparkContext.broadcast(files)

    def encode(text: str) -> np.ndarray:
        ranks, description = vocabulary.value
        try:
            ids = _encoder(ranks).encode(text, allowed_special="all")
        except ValueError:
            ids = _patient_encoder(description).encode(text, add_special_tokens=False).ids
        return np.array(ids, np.uint16)

    return encode
