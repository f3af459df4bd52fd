"""Token ids of whole texts under a byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

#: How the vocabulary's tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_vocabulary() -> str:
    """The byte-level 50k vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


@lru_cache(maxsize=2)
def _patient_encoding(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(text: str | None, path: str) -> np.ndarray:
    """The token ids of a whole text; null counts as empty. The vocabulary is read once per process.

    The faster encoder refuses very long white space. Such texts go to a slower one that
    gives the same ids from the same vocabulary, kept beside the first as JSON.
    """
    if not text:
        return np.zeros(0, np.uint32)
    try:
        return _encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_encoding(path).encode(text, add_special_tokens=False).ids, np.uint32)
