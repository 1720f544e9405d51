"""Fast exact tokenization: texts are cut where no token can cross, and each different piece is encoded once."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Pieces remembered per worker; beyond that the memory starts afresh.
REMEMBERED = 1 << 18
# How byte-level vocabularies split a text of the characters that UNUSUAL leaves.
PIECES = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
UNUSUAL = re.compile(r"[^\t\n\r -~À-ÿ]")


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, with truncation and padding off."""
    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


class PieceIds(dict):
    """Maps a piece of text to its token ids as bytes; unknown pieces are encoded when first met."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


def byte_letters() -> dict[int, str]:
    """The characters by which byte-level vocabularies spell bytes: printable ones stand for themselves."""
    own = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class SpacedEncoder:
    """Token ids of whole texts under a byte-level vocabulary that keeps white space.

    Such a vocabulary splits a text by PIECES before it merges anything, so each piece has its own ids.
    Texts with special tokens, or with characters whose classes libraries may see differently, are
    encoded whole.
    """

    def __init__(self, path: str, width: str = "<u4"):
        self.tokenizer, self.width = tokenizer(path), width
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger, self.letters = self.tokenizer.model, byte_letters()
        self.pieces = PieceIds(self.piece)

    def piece(self, text: str) -> bytes:
        spelled = text.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.merger.tokenize(spelled)], self.width).tobytes()

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.width).tobytes()

    def __call__(self, text: str) -> bytes:
        if UNUSUAL.search(text) or any(s in text for s in self.special):
            return self.whole(text)
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))


@lru_cache(maxsize=4)
def spaced_encoder(path: str, width: str = "<u4") -> SpacedEncoder:
    return SpacedEncoder(path, width)
