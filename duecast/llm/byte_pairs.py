"""Byte-pair encoding of whole texts with the rank file of a public tokenizer.

The splitting pattern is that of the vocabularies these rank files belong to. Marks of
special tokens inside a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Where a run of white space too long for the pattern's look-ahead ends; its last character belongs to the next word.
_LONG_GAP = re.compile(f"(?<=[{_SPACE}]{{1000}})(?=[{_SPACE}][^{_SPACE}])")


def default_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A file of the tokenizer folder that every Python process knows as TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """The bytes of every token and its identifier."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def encode(text: str, path: str) -> np.ndarray:
    """Token identifiers of a text."""
    encoding = _encoding(path)
    try:
        return np.array(encoding.encode_ordinary(text), np.int64)
    except ValueError:  # the pattern gives up on very long runs of white space
        return np.concatenate([np.array(encoding.encode_ordinary(part), np.int64) for part in _LONG_GAP.split(text)])
