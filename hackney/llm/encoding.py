"""Fast byte-level BPE encoding of whole texts with the ``tokenizers`` library.

A byte-level BPE without normaliser never merges across the start of a run of
white space or the end of a run of letters, so a text can be cut there and each
piece encoded by itself with the same ids as the whole.  Pieces repeat, so each
task keeps the ids of those it has seen.  Tokenizers with another set-up encode
each text whole.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
from tokenizers import Tokenizer

# Unicode's White_Space characters, which the byte-level split pattern uses.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
LETTERS = "A-Za-zÀ-ÖØ-öø-ʯЀ-ҁ"
# ASCII characters that end a run of letters.
NO_LETTERS = "\\x00-@\\[-`{-\\x7f"
# White space with what follows it: letters up to the next other character, or all of it.
PIECES = re.compile(
    f"[{WHITE_SPACE}]*(?:[{LETTERS}]++(?=[{NO_LETTERS}]|\\Z)|[^{WHITE_SPACE}]+)|[{WHITE_SPACE}]+"
)
# A word that the split pattern keeps in one part, with at most one space before it.
WORD = re.compile(f" ?[{LETTERS}]+")
# The same after one other white-space character, which is a part of its own.
INDENTED = re.compile(f"[\t\n\r] ?[{LETTERS}]+")
LONGEST_KEPT = 64
MOST_KEPT = 400_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, and the other bytes take the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _PieceIds(dict):
    """Ids of each piece as bytes, encoded on first use."""

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        super().__init__()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        self._typecode = typecode
        self._characters = byte_characters()

    def __missing__(self, piece: str) -> bytes:
        if WORD.fullmatch(piece):
            # Nothing to split, so the merges are all that is left to do.
            spelled = piece.encode().decode("latin-1").translate(self._characters)
            encoded = self._pack([token.id for token in self._merge(spelled)])
        elif INDENTED.fullmatch(piece):
            encoded = self[piece[0]] + self[piece[1:]]
        else:
            encoded = self._pack(self._encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[piece] = encoded
        return encoded

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._typecode}", *ids)


class TextEncoder:
    """Encodes texts to little-endian token ids of the smallest fitting width."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        wide = self._tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self._ids = _PieceIds(self._tokenizer, "I" if wide else "H")
        self._separable = splits_at_white_space(json.loads(self._tokenizer.to_str()))

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; null counts as empty."""
        if not text:
            return b""
        if not self._separable:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=self.dtype).tobytes()
        return b"".join(map(self._ids.__getitem__, PIECES.findall(text)))


def splits_at_white_space(config: dict) -> bool:
    """Whether texts can be cut at white space and between a word and its punctuation."""
    before = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and config.get("truncation") is None
        and before.get("type") == "ByteLevel"
        and before.get("use_regex", True)
        and not before.get("add_prefix_space", True)
        and not any(
            re.search(f"[{WHITE_SPACE}]", token["content"])
            or not re.fullmatch("<.*>", token["content"])
            or token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )
