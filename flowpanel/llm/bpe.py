"""Byte-level BPE encoding and decoding with a local rank file.

The driver reads the rank file (under 1 MB) once and every task gets its
bytes, so the executors need no copy of their own. Long texts are split
before encoding, only at places where the split pattern always ends a piece,
so the tokens are those of the whole text. A very long run of white space is
one piece of the pattern by rule and is encoded as such, without matching it.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# The public split pattern of the vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Characters after which a long text is split at the next safe boundary.
PART_CHARS = 1 << 16

# No piece of the split pattern holds white space after another character, so
# a piece always ends between the two, whatever follows.
_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")

# Characters with the Unicode property White_Space, as the split pattern sees them.
_WHITE_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_LONG_SPACE = re.compile(f"{_WHITE_SPACE}{{{PART_CHARS},}}")


def read_ranks(path: str | None = None) -> bytes:
    """Bytes of a rank file; by default that of the 50k vocabulary in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Encoding of a rank file's bytes, built once per process; no special tokens."""
    table = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token
    }
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def split_long(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """The text in parts of about ``part_chars``, cut at safe boundaries only.

    A text without such a boundary stays whole.
    """
    parts, start = [], 0
    while len(text) - start > part_chars:
        found = _BOUNDARY.search(text, start + part_chars)
        if not found:
            break
        parts.append(text[start : found.start()])
        start = found.start()
    parts.append(text[start:])
    return parts


def encode(ranks: bytes, text: str | None) -> np.ndarray:
    """Token ids of a text; None counts as the empty text."""
    own, text = encoding(ranks), text or ""
    ids, start = [], 0
    for run in _LONG_SPACE.finditer(text):
        # The last character of a run belongs to what follows, if anything does.
        end = run.end() - (run.end() < len(text))
        ids += [own.encode_ordinary(part) for part in split_long(text[start : run.start()])]
        ids.append(encoding(ranks, r"(?s:.+)").encode_ordinary(text[run.start() : end]))
        start = end
    ids += [own.encode_ordinary(part) for part in split_long(text[start:])]
    return np.concatenate([np.array(part, np.uint32) for part in ids])


def decode(ranks: bytes, ids: np.ndarray) -> bytes:
    """The bytes that token ids stand for; they need not be valid UTF-8."""
    return encoding(ranks).decode_bytes(ids.tolist())


def encoded(text: Column, ranks: bytes) -> Column:
    """Array of token ids of a text column; null and empty texts get an empty array."""

    def encode_all(texts: pd.Series) -> pd.Series:
        return pd.Series([encode(ranks, t).astype(np.int32) for t in texts], dtype=object)

    return F.pandas_udf(encode_all, "array<int>")(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """Raw bytes of a column of token ids; null where the ids are null."""

    def decode_all(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode(ranks, np.asarray(ids)) for ids in rows], dtype=object)

    return F.pandas_udf(decode_all, "binary")(ids)
