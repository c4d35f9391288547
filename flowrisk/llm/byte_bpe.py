"""Byte-level BPE vocabularies, read from a ``tokenizers`` file and run by the faster ``tiktoken`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

# How such vocabularies split a text before they join bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: a printable one for itself, the others in order from code point 256."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoding_of(vocabulary: str) -> tiktoken.Encoding:
    """The encoding that the text of a ``tokenizers`` file describes; its ids are those of that library.

    Vocabularies that change texts first, or whose ids don't follow the order
    in which pairs are joined, are refused.
    """
    content = json.loads(vocabulary)
    letters, tokens = byte_letters(), content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    joined = [tokens["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in content["model"]["merges"]]
    if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or joined != sorted(joined):
        raise ValueError("not a plain byte-level BPE vocabulary")
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in tokens.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
