"""Byte-level BPE token ids from a rank file of a public vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits text before merging, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
RANKS, WHOLE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"


@lru_cache(maxsize=4)
def encoding(folder: str | None = None, ranks: str = RANKS) -> tiktoken.Encoding:
    """The encoding of a rank file in ``folder``, by default the one that TOKENIZER_DIR names on this machine."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks), "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks, pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)


@lru_cache(maxsize=4)
def _slow_encoding(folder: str | None, control: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], WHOLE))
    tokenizer.encode_special_tokens = not control
    return tokenizer


def token_ids(text: str, folder: str | None = None, control: bool = True) -> np.ndarray:
    """The ids of any text. With ``control``, the special token's string becomes its id, else it is ordinary text."""
    try:
        return encoding(folder).encode_to_numpy(text, allowed_special="all" if control else set(), disallowed_special=())
    except ValueError:
        # The faster library gives up on runs of about a million white spaces.
        return np.array(_slow_encoding(folder, control).encode(text, add_special_tokens=False).ids, np.uint32)
