"""Token ids of texts under a byte-level vocabulary file."""

from __future__ import annotations

import json
import os
from functools import cached_property

import numpy as np

#: How such vocabularies split a text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file, as the file format defines it.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteCoder:
    """Encodes texts by the vocabulary in a tokenizer's JSON file.

    The special tokens that it defines count as such where a text holds them. The
    ids equal those of the file's own library, which takes three times as long.
    """

    def __init__(self, file: bytes) -> None:
        self.file = file

    @classmethod
    def read(cls, tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> ByteCoder:
        """The coder of file ``name`` in ``tokenizer_dir`` (default: the environment's ``TOKENIZER_DIR``)."""
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return cls(file.read())

    @cached_property
    def _coding(self):
        import tiktoken

        found, letters = json.loads(self.file), byte_letters()
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in found["model"]["vocab"].items() if token not in special}
        return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @property
    def id_type(self) -> str:
        """The smallest little-endian type that holds every id."""
        return "<u2" if self._coding.max_token_value < 1 << 16 else "<u4"

    def encode(self, text: str) -> list[int]:
        if any(s in text for s in self._coding.special_tokens_set):
            return self._coding.encode(text, allowed_special="all")
        return self._coding.encode_ordinary(text)
