"""Token ids of whole texts with a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

#: Vocabulary file, within the folder of tokenizers: one token and its rank a line.
VOCABULARY = "byte_bpe_50k.tiktoken"

#: How this vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that are known by name; a text that holds such a name gets the token.
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def encoding(folder: str):
    """The vocabulary of ``folder``, loaded once a process."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's ids, unsigned 32-bit little-endian; names of special tokens become those tokens."""
    return np.array(encoding(folder).encode(text or "", allowed_special="all"), "<u4")
