"""Token ids with a byte-level BPE vocabulary read from its JSON file.

The merges run in ``tiktoken``, about three times as fast as in ``tokenizers``
for one thread; both give the same ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How this family of vocabularies cuts a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE vocabulary file (JSON); its added tokens are found in any text that spells them out."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    added = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def cached_encoding(path: str) -> tiktoken.Encoding:
    """``load_encoding``, once for the life of a worker."""
    return load_encoding(path)


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """The ids of a text as little-endian unsigned 32-bit numbers; a null text has none."""
    return encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4")
